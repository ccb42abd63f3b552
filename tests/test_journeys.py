"""Sessions, credited sources and purchase paths, and the values carried along time that they use."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_frame, reference_sql
from tillpoint.operators import journeys
from tillpoint.plans import journey_jobs
from tillpoint.plans.carrying import running_max


@pytest.mark.parametrize("name", ["purchase_source_attribution", "session_funnel", "purchase_paths"])
def test_matches_reference_sql(spark, sf_small, name):
    assert_same(getattr(journey_jobs, name)(spark, sf_small), duckdb_frame(sf_small, reference_sql("tillpoint.operators", name)))


@pytest.mark.parametrize("with_current", [True, False])
def test_running_max_equals_plain_window(spark, with_current):
    rng = random.Random(4)
    # One group holds about a third of all rows, and times tie.
    rows = [("hot" if rng.random() < 0.34 else f"g{rng.randint(0, 20)}", i, rng.randint(0, 99), rng.choice([None, rng.randint(0, 10**6)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, at int, v int")
    got = running_max(df, ["g"], F.floor(F.col("at") / 10), ["at", "id"], F.col("v"), "m", with_current)
    window = Window.partitionBy("g").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, df.withColumn("m", F.max("v").over(window)).collect()), key=str)


def test_ties_gaps_and_missing_values(spark):
    # Made-up visits and purchases: equal times, a gap of exactly 30 minutes, nulls.
    at = lambda hour, minute=0: dt.datetime(2024, 3, 31, hour, minute)
    visits = spark.createDataFrame([
        (1, "a", "mail", at(9)), (2, "a", None, at(9)), (3, "a", "ads", at(9, 30)), (4, "a", "ads", at(10, 1)),
        (5, "A", "web", at(8)), (6, None, "web", at(8)), (7, "a", "web", None), (8, "a", "web", at(23, 59)),
        (9, "a", "mail", at(23, 59) + dt.timedelta(minutes=2)),
    ], "visit_id long, user_id string, source string, ts timestamp_ntz")
    purchases = spark.createDataFrame([
        (1, "a", "books", at(9)), (2, "a", "toys", at(9)), (3, "a", None, at(9, 59)), (4, "b", "toys", at(9)), (5, "a", "late", at(23)), (6, None, "x", at(9)),
    ], "purchase_id long, user_id string, category string, ts timestamp_ntz")
    credited = {r.purchase_id: (r.visit_id, r.source) for r in journeys.purchase_source_attribution(purchases, visits).collect()}
    assert credited == {1: (2, None), 2: (2, None), 3: (3, "ads"), 4: (None, None), 5: (4, "ads")}
    sessions = [(r.user_id, r.session_start, r.visits, r.source, r.category) for r in journeys.session_funnel(visits, purchases).collect()]
    assert sorted(sessions) == [
        ("A", at(8), 1, "web", None), ("a", at(9), 3, "mail", None), ("a", at(10, 1), 1, "ads", "toys"), ("a", at(23, 59), 2, "web", "late"),
    ]
    paths = {r.path: (r.checkouts, r.purchases, r.buyers) for r in journeys.purchase_paths(purchases, visits).collect()}
    assert paths == {"mail": (1, 2, 1), "ads": (2, 2, 1), "": (1, 1, 1)}


def test_tables_without_rows(spark):
    visits = spark.createDataFrame([], "visit_id long, user_id string, source string, ts timestamp_ntz")
    purchases = spark.createDataFrame([], "purchase_id long, user_id string, category string, ts timestamp_ntz")
    for result in (journeys.purchase_source_attribution(purchases, visits), journeys.session_funnel(visits, purchases), journeys.purchase_paths(purchases, visits)):
        assert result.count() == 0
