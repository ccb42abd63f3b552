"""Byte-level BPE: encoding with a given file of ranks, and decoding.

Texts are split into pieces, and a task encodes each distinct piece once. All new pieces of a batch are merged together:
each round merges, in every piece, the neighbouring byte strings of lowest rank, until no merge is left. Then the ids of
whole texts are put together. So texts are neither shuffled nor held beyond their batch.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_BLANK = r"\t-\r\x85\p{Z}"  # Unicode white space, without the separators that Python adds to it
#: The split pattern of the rank files.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)
#: A pair of ids is one number, as is a rank with the place of its merge.
ID_BITS = 20
PLACE_BITS = 32
NO_MERGE = 1 << ID_BITS
#: Longer pieces are merged with a heap, in n log n steps.
LONGEST_TOGETHER = 48
PIECES_AT_ONCE = 20_000
#: Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 200_000
DOCS_AT_ONCE = 1_000


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, which are their ids, from a file of base64 strings and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """For every pair of tokens that make a third, the third's rank, which is also its id."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    found[(left << ID_BITS) + right] = rank
        self._pairs = np.array([*sorted(found), np.iinfo(np.int64).max])
        self._ranks = np.array([*(found[pair] for pair in self._pairs[:-1].tolist()), NO_MERGE])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the merges of two arrays of ids, NO_MERGE where there is none."""
        pairs = (left << ID_BITS) + right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._ranks[at], NO_MERGE)


def merge_pieces(ids: np.ndarray, piece: np.ndarray, pair_ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of many pieces and the piece of each id, from the ids of their bytes.

    ``piece`` ascends. A round merges the leftmost pair of lowest rank in every piece. Pieces without one are done.
    """

    def ranks_at(places: np.ndarray) -> np.ndarray:
        """The ranks of the merges of the parts at ``places`` with the next ones of their pieces."""
        following = np.minimum(places + 1, len(ids) - 1)
        inside = (piece[places] == piece[following]) & (places < following)
        return np.where(inside, pair_ranks(ids[places], ids[following]), NO_MERGE)

    ids, done = ids.copy(), []
    rank = ranks_at(np.arange(len(ids)))
    while len(ids):
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        least = np.minimum.reduceat((rank << PLACE_BITS) + np.arange(len(ids)), starts)
        merges = least < NO_MERGE << PLACE_BITS
        stays = np.repeat(merges, np.diff(starts, append=len(ids)))
        done.append((ids[~stays], piece[~stays]))
        at = least[merges] & ((1 << PLACE_BITS) - 1)
        ids[at] = rank[at]
        stays[at + 1] = False
        at = np.cumsum(stays)[at] - 1
        ids, piece, rank = ids[stays], piece[stays], rank[stays]
        changed = np.concatenate([at, at[at > 0] - 1])
        rank[changed] = ranks_at(changed)
    return tuple(np.concatenate(parts) for parts in zip(*done))


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: merges in order of rank, then place, from a heap over linked parts."""
    if piece in ranks:
        return [ranks[piece]]
    end = list(range(1, len(piece) + 1))
    previous = list(range(-1, len(piece) - 1))
    heap: list[tuple[int, int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < len(piece) and (rank := ranks.get(piece[start : end[middle]])) is not None:
            heapq.heappush(heap, (rank, start, middle, end[middle]))

    for i in range(len(piece)):
        offer(i)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if end[start] != middle or end[middle] != stop:
            continue  # one of the two parts has grown or gone
        end[start], end[middle] = stop, -1
        if stop < len(piece):
            previous[stop] = start
        offer(start)
        if previous[start] >= 0:
            offer(previous[start])
    out, i = [], 0
    while i < len(piece):
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class _Numbers(dict[str, int]):
    """Numbers pieces in the order in which they are first looked up."""

    def __init__(self) -> None:
        self._new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self._new.append(piece)
        return number

    def take_new(self) -> list[str]:
        """The pieces that were added since the last call."""
        new, self._new = self._new, []
        return new


def _encode_pieces(pieces: list[bytes], ranks: dict[bytes, int], pair_ranks: PairRanks, of_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pieces, one piece after the other, and how many ids each has."""
    whole = np.array([ranks.get(piece, -1) for piece in pieces], np.int64)
    found = [(whole[whole >= 0], np.flatnonzero(whole >= 0))]
    together = []
    for i in np.flatnonzero(whole < 0).tolist():
        if len(pieces[i]) <= LONGEST_TOGETHER:
            together.append(i)
        else:
            ids = merge_long_piece(pieces[i], ranks)
            found.append((np.array(ids, np.int64), np.full(len(ids), i)))
    for start in range(0, len(together), PIECES_AT_ONCE):
        some = together[start : start + PIECES_AT_ONCE]
        data = np.frombuffer(b"".join([pieces[i] for i in some]), np.uint8)
        found.append(merge_pieces(of_byte[data], np.repeat(some, [len(pieces[i]) for i in some]), pair_ranks))
    ids, piece = (np.concatenate(parts) for parts in zip(*found))
    return ids[np.argsort(piece, kind="stable")].astype("<u4"), np.bincount(piece, minlength=len(pieces))


def _encode(ranks: dict[bytes, int]):
    """Encode and decode batches of (id, text)."""
    pair_ranks = PairRanks(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in ranks.items()}
        of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        numbers, values, ends = _Numbers(), np.zeros(0, "<u4"), np.zeros(1, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                if len(numbers) > REMEMBERED:
                    numbers, values, ends = _Numbers(), values[:0], ends[:1]
                texts = [np.array([numbers[piece] for piece in PIECE.findall(text.as_py())], np.int32) for text in part.column(1)]
                new, counts = _encode_pieces([piece.encode() for piece in numbers.take_new()], ranks, pair_ranks, of_byte)
                values = np.concatenate([values, new])
                ends = np.concatenate([ends, ends[-1] + np.cumsum(counts)])
                pieces = np.concatenate(texts)
                sizes = ends[pieces + 1] - ends[pieces]
                upto = np.concatenate([[0], np.cumsum(sizes)])
                ids = values[np.repeat(ends[pieces] - upto[:-1], sizes) + np.arange(upto[-1])]
                stops = upto[np.cumsum([len(text) for text in texts])]
                encoded = np.split(ids, stops[:-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([t.tobytes() for t in encoded], pa.binary()),
                        pa.array([b"".join(map(tokens.__getitem__, t.tolist())) for t in encoded], pa.binary()),
                    ],
                    names=["id", "token_ids", "decoded"],
                )

    return run


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, token_ids (little-endian unsigned 32-bit integers) and decoded (bytes).

    ``decoded`` puts the byte strings of the ids together again, and equals the text. There are no special tokens: a
    text that spells one is ordinary text. Null texts count as empty and have no tokens. Other columns aren't read; an
    empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = texts.mapInArrow(_encode(read_ranks(ranks_path)), "id long, token_ids binary, decoded binary")
    return encoded.withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``: the number of tokens, and digests of the ids and decoded bytes.

    The folder of rank files defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_texts(read_table(spark, base_dir, "documents"), path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
