"""Exact vector search against all scores computed in Python."""

import math
import random

from pyspark.sql import functions as F

from tillpoint.llm import vector_search
from tillpoint.llm.vector_search import top_inner_products


def best(rows, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q is not None and q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i not in (q, None) and len(v) == len(whole[q])]
            out += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def search(spark, rows):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    got = top_inner_products(vectors.repartition(3), F.col("vec_id") % 5 == 0, "vec_id", "embedding")
    return sorted(tuple(r) for r in got.collect())


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(500)]
    rows += [(i, rows[3][1]) for i in range(500, 700)]  # very many ties
    rows += [(700, None), (705, [float("nan")] * 8), (710, [None] * 8), (715, [math.inf] * 8), (720, [0.0] * 8)]
    rows += [(800, [0.5]), (801, [0.25]), (805, []), (None, [0.1] * 8)]
    assert search(spark, rows) == best(rows)


def test_large_numbers_repeated_rows_and_empty_table(spark):
    rows = [(5, [2.0**22, 1.0]), (6, [2.0**22, 3.0]), (7, [2.0**22, 2.0]), (7, [2.0**22, 2.0]), (10, [-1.0, 0.0])]
    assert search(spark, rows) == best(rows)
    assert search(spark, []) == []
