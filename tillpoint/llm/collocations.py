"""Collocations: phrases of two or three words that occur together more often than their parts would.

Every place in a text begins a suffix, of which only the first three words count. Suffixes are routed over the cluster
by their leading words, so one task has all that begin alike. It sorts pointers to them by a multikey three-way
quicksort: a partition is split by its suffixes' next word into smaller, equal and larger ones, and only the equal part
is split by the word after it. The size of an equal part is the count of the phrase so far. Partitions with fewer
suffixes than a phrase needs are abandoned unsorted.

Words travel as 64-bit hashes, packed in blocks with a count for equal suffixes of the same stretch of text. Where one
leading word, or one pair, begins very many suffixes, these are routed by one more word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import SavedTables, broadcast_if_small
from tillpoint.llm.text_hashing import SubstringHasher, mixed
from tillpoint.sources.tables import read_table

LEAST = 10
TOP = 2_000
#: Of a phrase's occurrences, the percentage inside one longer phrase from which on the longer phrase stands for it.
COVERED = 50
UNKNOWN = "und"
#: Bytes of text whose suffixes are packed together.
STRETCH = 1 << 21
#: Words whose suffixes one task sorts, on average.
WORDS_PER_TASK = 1_000_000
#: Leading words and pairs that begin more suffixes than a quarter of a task's are routed by one more word, if they
#: make at least this share of all. So there are at most a few times its inverse of them.
LEAST_SHARE = 1 / 20_000
#: Partitions of up to this size are sorted at once.
SMALL = 4_096

#: Capitals become small letters, and the characters that end a piece of text become line feeds.
_PLAIN = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_TWO_WORDS = re.compile(rb" *[^ \n]* *[^ \n]*")


def stretches(texts: list[str], size: int) -> Iterator[tuple[bytes, int]]:
    """The plain bytes of ``texts``, about ``size`` at a time, and where the stretch's own words end.

    Up to two words that follow in the same piece are added behind, so that no phrase is lost at a cut.
    """
    data = "\n".join(texts).encode().translate(_PLAIN)
    start = 0
    while start < len(data):
        cut = max(data.rfind(b" ", start, start + size), data.rfind(b"\n", start, start + size))
        if start + size >= len(data):
            cut = len(data)
        elif cut <= start:  # one very long word
            cut = min((i for i in (data.find(b" ", start + 1), data.find(b"\n", start + 1)) if i > 0), default=len(data))
        yield data[start : _TWO_WORDS.match(data, cut).end()], cut - start
        start = cut


class Suffixes:
    """The words of a stretch: distinct ones with their hashes and counts, and the suffixes that begin with each."""

    def __init__(self, data: bytes, own: int):
        self._data = data
        raw = np.frombuffer(data, np.uint8)
        in_word = (raw != 32) & (raw != 10)
        edges = np.flatnonzero(np.diff(in_word.astype(np.int8), prepend=0, append=0))
        self._starts, self._ends = edges[::2], edges[1::2]
        pieces = np.cumsum(raw == 10, dtype=np.int32)[self._starts]
        hashes = SubstringHasher(raw)(self._starts, self._ends) | np.uint64(1)  # 0 stands for no word
        n = np.searchsorted(self._starts, own)
        self.hashes, self._first, codes = np.unique(hashes, return_index=True, return_inverse=True)
        self.counts = np.bincount(codes[:n], minlength=len(self.hashes))
        following = np.zeros((3, n), np.int64)  # places in ``hashes``, from 1; 0 at the end of a piece
        for i in range(3):
            goes_on = np.flatnonzero(pieces[i:][:n] == pieces[: max(0, len(pieces) - i)][:n])
            following[i, goes_on] = codes[goes_on + i] + 1
        self._following = following[:, following[1] > 0]

    def words(self) -> list[bytes]:
        return [self._data[a:b] for a, b in zip(self._starts[self._first].tolist(), self._ends[self._first].tolist())]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The different suffixes of two or three words, as rows of hashes in their order, and their counts."""
        bits = np.int64(21)
        a, b, c = self._following
        if len(self.hashes) < (1 << 21) - 1:
            packed, counts = np.unique((a << 2 * bits) | (b << bits) | c, return_counts=True)
            places = np.stack([packed >> 2 * bits, (packed >> bits) & ((1 << 21) - 1), packed & ((1 << 21) - 1)])
        else:
            places, counts = np.unique(self._following, axis=1, return_counts=True)
        return np.concatenate([np.zeros(1, np.uint64), self.hashes])[places], counts


def _by_language(batches: Iterator[pa.RecordBatch], stretch: int) -> Iterator[tuple[str, Suffixes]]:
    """The suffixes of each language's texts, from about ``stretch`` characters of documents at a time."""
    texts: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            texts.setdefault(lang.as_py(), []).append(text.as_py())
            size += len(texts[lang.as_py()][-1])
            if size >= stretch:
                yield from ((lang, Suffixes(*s)) for lang, own in texts.items() for s in stretches(own, stretch))
                texts, size = {}, 0
    yield from ((lang, Suffixes(*s)) for lang, own in texts.items() for s in stretches(own, stretch))


def _pair(words: np.ndarray) -> np.ndarray:
    return mixed(words[0] * np.uint64(3) + mixed(words[1]))


def _count_words(stretch: int):
    """lang, hash, word and n for each stretch; also the hashes of pairs, without a word, that begin many suffixes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _by_language(batches, stretch):
            used = suffixes.counts > 0
            words = [word for word, u in zip(suffixes.words(), used) if u]
            rows, counts = suffixes.distinct()
            starts = _changes(rows[:2])
            of_pair = np.add.reduceat(counts, starts) if len(starts) else counts
            many = of_pair > LEAST_SHARE * suffixes.counts.sum() + 1
            hashes = np.concatenate([suffixes.hashes[used], _pair(rows[:, starts[many]])]).view(np.int64)
            n = np.concatenate([suffixes.counts[used], of_pair[many]])
            names = pa.array(words + [None] * int(many.sum()), pa.binary()).cast(pa.string())
            langs = pa.array([lang] * len(n), pa.string())
            yield pa.RecordBatch.from_arrays([langs, pa.array(hashes), names, pa.array(n, pa.int64())], ["lang", "hash", "word", "n"])

    return run


def _routed(stretch: int, tasks: int, heavy: np.ndarray):
    """lang, task, and a block of suffixes (three rows of hashes, one of counts) that this task sorts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _by_language(batches, stretch):
            rows, counts = suffixes.distinct()
            pair = _pair(rows)
            key = np.where(np.isin(rows[0], heavy), pair, mixed(rows[0]))
            key = np.where(np.isin(pair, heavy), mixed(pair + rows[2]), key)
            task = ((key >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            present, starts = np.unique(task[order], return_index=True)
            blocks = np.split(np.concatenate([rows, counts.astype(np.uint64)[None]])[:, order], starts[1:], axis=1) if len(order) else []
            packed = [np.ascontiguousarray(b).tobytes() for b in blocks]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(packed), pa.string()), pa.array(present), pa.array(packed, pa.binary())], ["lang", "task", "block"])

    return run


def _changes(rows: np.ndarray) -> np.ndarray:
    """Where columns differ from the one before; the first one does."""
    return np.flatnonzero((np.diff(rows, axis=1, prepend=~rows[:, :1]) != 0).any(axis=0))


def count_phrases(words: np.ndarray, counts: np.ndarray, least: int, split: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases (columns of three hashes, the last 0 for pairs) and their counts, by multikey three-way quicksort.

    ``words`` has one column for each suffix. Phrases with a count below ``least`` are left out, but for the parts of
    pairs in ``split``, whose suffixes are spread over several calls.
    """
    in_parts = np.isin(_pair(words), split)

    def found(pointers: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        total = np.add.reduceat(counts[pointers], starts)
        first = pointers[starts]
        wanted = (total >= least) | (in_parts[first] if length == 2 else False)
        phrases = words[:, first[wanted]].copy()
        phrases[length:] = 0
        return phrases, total[wanted]

    partitions = [(np.arange(words.shape[1]), 0)]
    while partitions:
        pointers, depth = partitions.pop()
        if counts[pointers].sum() < least and not in_parts[pointers].any():
            continue
        if len(pointers) <= SMALL:
            pointers = pointers[np.lexsort(words[::-1, pointers])]
            if depth < 2:
                yield found(pointers, _changes(words[:2, pointers]), 2)
            pointers = pointers[words[2, pointers] > 0]
            if len(pointers):
                yield found(pointers, _changes(words[:, pointers]), 3)
            continue
        next_word = words[depth, pointers]
        pivot = np.partition(next_word[:: len(next_word) // 64], 32)[32]
        partitions += [(pointers[next_word < pivot], depth), (pointers[next_word > pivot], depth)]
        equal = pointers[next_word == pivot]
        if depth and pivot:
            yield found(equal, np.zeros(1, np.int64), depth + 1)
        if depth < 2:
            partitions.append((equal, depth + 1))


def _sorted(least: int, heavy: np.ndarray):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        blocks = np.concatenate([np.frombuffer(b.as_py(), np.uint64).reshape(4, -1) for b in table.column("block")], axis=1)
        parts = list(count_phrases(blocks[:3], blocks[3].astype(np.int64), least, heavy))
        phrases = np.concatenate([p for p, _ in parts] or [np.zeros((3, 0), np.uint64)], axis=1).view(np.int64)
        n = np.concatenate([n for _, n in parts] or [np.zeros(0, np.int64)])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(n), pa.string()), "a": phrases[0], "b": phrases[1], "c": phrases[2], "n": n})

    return run


def find_collocations(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP,
    stretch: int = STRETCH, words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: each language's ``top`` phrases of two or three words.

    ``a`` is the number of times that a phrase occurs, at least ``least``; ``l`` and ``r`` are those of the two parts at
    the cut with the lowest ``score``, floor(1,000,000 * a * a / (l * r)); ``n`` is the number of the language's words.
    Phrases don't cross ``. , ; : ! ?`` or line breaks, and A to Z count as a to z. A pair is left out if a phrase of three
    words covers half of its occurrences. Ties in score go to the more frequent phrase, then to the first by its bytes.

    Null languages count as ``und``, null texts as empty. Whole texts are read and repeated rows all count. An empty table
    gives no rows; other columns aren't read. Words are told apart by hashes of 63 bits.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tables = SavedTables(docs.sparkSession)
    counted = texts.mapInArrow(_count_words(stretch), "lang string, hash long, word string, n long")
    counted = tables.save(counted.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n")))
    words = counted.where("word is not null")
    totals = tables.save(words.groupBy("lang").agg(F.sum("n").alias("n")))
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    many = max(words_per_task / 4, all_words * LEAST_SHARE)
    heavy = np.array([r.hash for r in counted.where(F.col("n") > many).select("hash").distinct().collect()], np.int64).view(np.uint64)
    routed = texts.mapInArrow(_routed(stretch, all_words // words_per_task + 1, heavy), "lang string, task long, block binary")
    found = routed.groupBy("lang", "task").applyInArrow(_sorted(least, heavy), "lang string, a long, b long, c long, n long")
    phrases = tables.save(found.groupBy("lang", "a", "b", "c").agg(F.sum("n").alias("f")).where(F.col("f") >= least))
    frequent = tables.save(words.where(F.col("n") >= least).select("lang", "hash", "word", F.col("n").alias("f")))
    tables.drop(counted)
    result = _ranked(phrases, frequent, top).join(broadcast_if_small(totals), "lang")
    return result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """lang, rank, phrase, a, l, r and score of the best phrases, from the counts of frequent phrases and words."""
    pairs, triples = phrases.where("c = 0"), phrases.where("c != 0")
    inside = triples.select("lang", "f", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"))
    longest = inside.groupBy("lang", "pair.a", "pair.b").agg(F.max("f").alias("longer"))
    pairs_left = pairs.join(longest, ["lang", "a", "b"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("f"), F.lit(True)))
    part = lambda a, b, name: pairs.select("lang", F.col("a").alias(a), F.col("b").alias(b), F.col("f").alias(name))
    cut = triples.join(part("a", "b", "ab"), ["lang", "a", "b"]).join(part("b", "c", "bc"), ["lang", "b", "c"])
    rows = cut.unionByName(pairs_left.drop("longer"), allowMissingColumns=True)
    for name in "abc":
        word = words.select("lang", F.col("hash").alias(name), F.col("word").alias(f"word_{name}"), F.col("f").alias(f"f_{name}"))
        rows = rows.join(word, ["lang", name], "left" if name == "c" else "inner")
    # Decimals of 15 digits keep all products exact. Cut 1 is after the first word, cut 2 before the third.
    exact = lambda x: f"cast({x} as decimal(15, 0))"
    score = lambda l, r: F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact('f')} * {exact('f')}) div ({exact(l)} * {exact(r)})").alias("score")
    first = F.struct(score("f_a", "coalesce(bc, f_b)"), F.lit(1).alias("cut"), F.col("f_a").alias("l"), F.coalesce("bc", "f_b").alias("r"))
    second = F.when(F.col("c") != 0, F.struct(score("ab", "f_c"), F.lit(2).alias("cut"), F.col("ab").alias("l"), F.col("f_c").alias("r")))
    phrase = F.concat_ws(" ", "word_a", "word_b", "word_c")
    scored = rows.select("lang", phrase.alias("phrase"), F.col("f").alias("a"), F.least(first, second).alias("at")).select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 closest phrases of each language in ``documents``."""
    return find_collocations(read_table(spark, base_dir, "documents"))
