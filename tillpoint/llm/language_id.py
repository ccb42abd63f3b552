"""Language identification with error-correcting output codes over byte n-grams.

Every language has a codeword of bits. For each bit, a binary classifier tells the languages whose codewords hold it
from the others, by the log odds of a text's runs of three bytes. A text's language is the one whose codeword has the
least loss over all bits; a classifier's loss counts for a language as much as it was right about that language in
training. A few wrong bits don't change the answer, as codewords differ in many. Texts whose two nearest codewords have
nearly the same loss are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.storage import broadcast_if_small, saved
from tillpoint.sources.tables import read_table

#: The fit reads at most about so many labelled documents of each language, chosen by a hash of their texts.
DOCUMENTS_PER_LANGUAGE = 4_000
BUCKETS = 1 << 16
#: Bytes of a text that are looked at together; whole texts are read, slice by slice.
SLICE = 1 << 18
#: What a mean log odds of 1 counts for, and grams without odds that are added to every text, so that a few letters decide little.
SHARPNESS = 4
SMOOTHING = 10
#: A text is ambiguous if its second language is at least this likely, compared with its first.
AMBIGUOUS = 0.1
UNKNOWN = "und"
#: Only letters tell languages apart: all other ASCII characters count as blanks.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all runs of three bytes of the lower-cased text, slice by slice. Runs of blanks have bucket 0."""
    data = np.frombuffer(f" {text.lower()} ".encode().translate(_LETTERS), np.uint8)
    for i in range(0, len(data) - 2, SLICE):
        part = data[i : i + SLICE + 2].astype(np.uint32) - np.uint32(32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA77) + part[2:] * np.uint32(0xC2B2AE3D)
        yield mixed >> np.uint32(16)


def codewords(n: int) -> np.ndarray:
    """``n`` codewords of -1 and 1 that differ in many bits: all ways to split up to five languages, random ones beyond."""
    if n < 2:
        return np.ones((n, 0), np.int8)
    if n <= 5:
        splits = [c for size in range(n - 1) for c in combinations(range(1, n), size)]
        return np.array([[1 if i == 0 or i in c else -1 for c in splits] for i in range(n)], np.int8)
    rng = np.random.default_rng(n)
    bits = int(np.ceil(10 * np.log2(n)))

    def least_distance(code: np.ndarray) -> int:
        apart = (bits - code.astype(int) @ code.T) // 2
        return int(apart[~np.eye(n, dtype=bool)].min())

    codes = [rng.choice(np.array([-1, 1], np.int8), (n, bits)) for _ in range(50)]
    return max((c for c in codes if (np.abs(c.sum(axis=0)) < n).all()), key=least_distance, default=codes[0])


class LanguageModel(NamedTuple):
    """Languages with their codewords, log odds of every bucket and bit, and how much each bit counts for a language."""

    languages: list[str]
    codes: np.ndarray
    odds: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """For every bit, how clearly the text's language has it (above 0) or not."""
        total, n = np.zeros(self.odds.shape[1]), 0
        for buckets in gram_buckets(text):
            total += self.odds[buckets].sum(axis=0, dtype=float)
            n += np.count_nonzero(buckets)
        return SHARPNESS * total / (n + SMOOTHING)

    def likelihoods(self, text: str) -> np.ndarray:
        """One number for each language, 1 in all; the least loss over the codeword's bits gives the largest."""
        losses = (np.logaddexp(0, -self.codes * self.margins(text)) * self.trust).sum(axis=1)
        likely = np.exp(losses.min() - losses)
        return likely / likely.sum()


def _per_language(sample: DataFrame, summary, schema: str) -> dict[str, np.ndarray]:
    """Sum ``summary(lang, text)`` over each language's texts in the task that has them; one row for each language."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + summary(lang, text)
        yield pd.DataFrame({"lang": list(sums), "sums": [s.tolist() for s in sums.values()]}, dtype=object)

    return {lang: np.array(sums, float) for lang, sums in sample.mapInPandas(run, schema).collect()}


def fit_languages(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model to rows of ``text`` and ``lang``; rows without either, or without a letter, aren't used.

    At most about ``per_language`` documents of each language are read, chosen by a hash of their texts. So only counts
    of a fixed number of buckets for each language reach the driver.
    """
    rows = labelled.where(F.col("lang").isNotNull() & has_letter("text")).select("lang", "text")
    share = saved(rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share")))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = saved(rows.join(broadcast_if_small(share), "lang").where(place < F.col("share")).select("lang", "text").repartition("lang"))
    counts = _per_language(
        sample, lambda _, text: sum(np.bincount(b, minlength=BUCKETS) for b in gram_buckets(text)), "lang string, sums array<double>"
    )
    languages = sorted(counts)
    codes = codewords(len(languages))
    profiles = np.array([counts[lang] for lang in languages]).reshape(-1, BUCKETS) + 0.5
    profiles /= profiles.sum(axis=1, keepdims=True)
    side = lambda bit, value: np.log(profiles[codes[:, bit] == value].mean(axis=0))
    odds = np.array([side(bit, 1) - side(bit, -1) for bit in range(codes.shape[1])], np.float32).reshape(-1, BUCKETS).T.copy()
    odds[0] = 0
    model = LanguageModel(languages, codes, odds, np.ones(codes.shape))
    if len(languages) < 2:
        return model

    def right(lang: str, text: str) -> np.ndarray:
        return np.append(model.margins(text) * codes[languages.index(lang)] > 0, True)

    rights = _per_language(sample, right, "lang string, sums array<double>")
    accuracy = np.array([rights[lang][:-1] / rights[lang][-1] for lang in languages]) + 1e-3
    return model._replace(trust=accuracy / accuracy.mean(axis=1, keepdims=True))


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).rlike(r"\p{L}")


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous.

    Null texts and texts without a letter are ``und`` with score 0, as is every text if the model knows no language.
    Equal texts get equal answers. Of equally near languages, the first by name is chosen.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # a fixed number of weights for each bit

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for text in texts:
            if text is None or not known.languages:
                out.append((UNKNOWN, 0.0, False))
                continue
            likely = known.likelihoods(text)
            best, *others = np.argsort(-likely, kind="stable")[:2]
            out.append((known.languages[best], likely[best], any(likely[i] >= AMBIGUOUS * likely[best] for i in others)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "ambiguous"])

    text = F.col(text_col)
    found = docs.withColumn("_language", predict(F.when(has_letter(text), text)))
    return found.select(*docs.columns, "_language.lang_pred", "_language.score", "_language.ambiguous")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's language is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every text of ``documents``, as learnt from those whose language isn't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return predict_languages(texts, model).drop("text")
