"""A text quality classifier: regularised quadratic discriminant analysis over document statistics.

Each class is a Gaussian over four transformed statistics of a text. Its covariance is shrunk towards the diagonal of
the pooled covariance. A text's score is the logistic of the difference of the two log densities, whose Mahalanobis
distances use the inverse Cholesky factors that are computed once when the model is fitted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillpoint.llm.storage import saved
from tillpoint.sources.tables import read_table

FEATURES = ("capitals", "symbols", "repeats", "variety")
#: Words added to every count's base, so that one odd word doesn't decide about a short text.
SMOOTHING = 4
SHRINKAGE = 0.3
THRESHOLD = 0.7

_IS_SYMBOL = np.array([b < 128 and not chr(b).isalnum() and chr(b) not in " \t\n\r\v\f.,;:?'\"()-/@" for b in range(256)])


def _statistics(text: str) -> tuple[float, float, float, float]:
    words = text.split()
    base = len(words) + SMOOTHING
    symbols = _IS_SYMBOL[np.frombuffer(text.encode(), np.uint8)].sum()
    return (
        (sum(map(str.isupper, words)) / base) ** 0.5,
        min(symbols / (len(text) + 5 * SMOOTHING), 1.0) ** 0.5,
        (sum(map(str.__eq__, words, words[1:])) / base) ** 0.5,
        float(np.log((len(set(words)) + SMOOTHING) / base)),
    )


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in FEATURES]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """Per text: roots of the shares of all-capital words, of symbols and of repeated words; log share of distinct words.

    Whole texts are read; null counts as empty.
    """
    return pd.DataFrame([_statistics(t or "") for t in texts], columns=FEATURES)


class ClassDensity(NamedTuple):
    """A class's mean, inverse Cholesky factor of its covariance and constant log-density term."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float


class QualityModel(NamedTuple):
    """Densities of low and high quality; without both classes there is nothing to tell apart and every score is 1."""

    low: ClassDensity | None
    high: ClassDensity | None

    def score(self, statistics: Column) -> Column:
        """The score, 0 to 1, of a column of ``text_statistics``; higher means that quality 1 is likelier."""
        if self.low is None or self.high is None:
            return F.lit(1.0)
        x = [statistics[name] for name in FEATURES]

        def log_density(of: ClassDensity) -> Column:
            out = F.lit(float(of.constant))
            for row in of.whiten:
                z = sum((x[j] - float(of.mean[j])) * float(w) for j, w in enumerate(row) if w)
                out = out - z * z * 0.5
            return out

        margin = log_density(self.high) - log_density(self.low)
        return 1.0 / (1.0 + F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), -margin))))


def fit_quality_model(rows: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the model to ``rows`` of statistics and label (0 or 1; others are left out).

    The class moments are distributed sums; only they reach the driver, 15 numbers for each class.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.col("statistics")[name] for name in FEATURES]
    moments = (
        rows.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(F.count(F.lit(1)), *[F.sum(c) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs])
        .collect()
    )
    sums = {}
    for label, n, *values in moments:
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, values[d:]):
            second[i, j] = second[j, i] = v
        sums[label] = (n, np.array(values[:d]), second)
    if len(sums) < 2:
        return QualityModel(None, None)

    def covariance(n, first, second):
        return second / n - np.outer(first, first) / n**2

    total = [sum(parts) for parts in zip(*sums.values())]
    pooled = np.diag(np.diag(covariance(*total)) + 1e-6)

    def density(n, first, second):
        factor = np.linalg.cholesky((1 - shrinkage) * covariance(n, first, second) + shrinkage * pooled)
        return ClassDensity(first / n, np.linalg.inv(factor), np.log(n / total[0]) - np.log(np.diag(factor)).sum())

    return QualityModel(density(*sums[0]), density(*sums[1]))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on rows of doc_id and statistics whose label isn't held out."""
    known = labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(statistics.join(known, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from THRESHOLD on) for every row of ``docs``.

    Null and empty texts get the score of a text without words. Repeated rows get the same score. Documents without a
    label are scored, labels without a document aren't used, and an empty table gives no rows. Only doc_id and text are read.
    """
    statistics = saved(docs.select("doc_id", text_statistics("text").alias("statistics")))
    score = fit_on_labels(statistics, labels).score(F.col("statistics"))
    scored = statistics.select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every text of ``documents`` for quality, as learnt from ``labels``."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
