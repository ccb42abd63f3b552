"""Exact copies against grouping in Python, with nulls, repeats and bucket splits."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tillpoint.llm.exact_copies import build_index, bucket_directory, exact_copies


def test_groups_equal_texts(documents, odd_texts):
    rows = [(i, t, "s") for i, t in enumerate(odd_texts * 3)] + [(3, "b", "s"), (3, "b", "s"), (None, "only", "s")]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    expected = []
    for i, t, _ in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    got = [tuple(r) for r in exact_copies(documents(rows), capacity=2).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(documents):
    assert exact_copies(documents([])).count() == 0


def test_buckets_are_split_to_their_capacity(spark, documents):
    index = build_index(documents([(i, f"text {i}", "s") for i in range(500)]), capacity=20)
    sizes = index.groupBy("depth", "bucket").count()
    assert sizes.agg(F.max("count")).first()[0] <= 20 and index.count() == 500
    same = spark.range(50).select(F.lit(5).cast("long").alias("key"))
    assert [tuple(r) for r in bucket_directory(same, 10).collect()] == [(0, 16, 0)]
