"""Distributed ordering primitives agree with single-task windows, hot groups included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillpoint.plans.ranking import exact_quantiles, number_rows, number_within_groups


def _data(spark, n=3000, seed=7):
    rng = random.Random(seed)
    # One group holds about a third of all rows.
    rows = [("hot" if rng.random() < 0.34 else f"g{rng.randint(0, 40)}", i, rng.randint(0, 50)) for i in range(n)]
    return spark.createDataFrame(rows, "g string, id long, v long")


def test_number_rows_is_a_permutation_in_order(spark):
    df = _data(spark)
    got = number_rows(df, ["v", "id"], name="rn", partitions=7)
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy("v", "id")))
    assert got.select("id", "rn").exceptAll(expected.select("id", "rn")).count() == 0
    assert got.count() == df.count()


def test_number_within_groups_matches_window(spark):
    df = _data(spark)
    got = number_within_groups(df, ["g"], ["v", "id"], name="rn", partitions=9)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert got.count() == df.count()
    assert got.select("g", "id", "rn").exceptAll(expected.select("g", "id", "rn")).count() == 0


def test_hot_group_spans_several_partitions(spark):
    df = _data(spark)
    got = number_within_groups(df, ["g"], ["v", "id"], name="rn", partitions=9)
    assert got.where("g = 'hot'").agg(F.max("rn")).first()[0] == df.where("g = 'hot'").count()


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    vals = [random.Random(3).random() * 100 for _ in range(257)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.p: r.value for r in exact_quantiles(df, "x", [0.0, 0.1, 0.5, 0.9, 1.0]).collect()}
    for p, v in got.items():
        assert abs(v - np.quantile(vals, p)) < 1e-9


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "x double")
    assert exact_quantiles(df, "x", [0.5]).count() == 0
