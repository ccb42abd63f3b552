"""Funnel operators against reference SQL and hand-made logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillpoint.operators import funnel as FN
from tillpoint.plans import funnel_jobs as J


def _log(spark, lines, start=1):
    return spark.createDataFrame([(start + i, s) for i, s in enumerate(lines)], "line_no long, line string")


# Made-up log lines for the test, dirty on purpose.
PURCHASES = [
    "user_id\tcategory",
    '{"user_id": "aa", "category": "Книги"}',
    '{"category":"Garden ","user_id":"aa"}  \t',
    '{"user_id": "bb", "category": "\\u041a\\u043d\\u0438\\u0433\\u0438", "ts": 5}',
    '{"user_id": "cc", "category": null}',
    '{"category": "X"}',
    '{"user_id": 12, "category": "X"}',
    '{"user_id": "dd", "category": "Y"',
    '{"user_id": "aa", "category": "Late"} trailing',
]
VISITS = ["user_id,source", "aa,organic", " aa,direct\r", "bb ,email", "bb,social,x", "", "zz,organic", "aa,organic"]


def test_latest_purchase_rules(spark):
    got = {r.user_id: r.category for r in FN.latest_purchase(_log(spark, PURCHASES)).collect()}
    assert got == {"aa": "Garden ", "bb": "Книги"}


def test_rejected_reasons(spark):
    got = {(r.log, r.line_no): r.reason for r in
           FN.funnel_rejected_lines(_log(spark, VISITS, 100), _log(spark, PURCHASES)).collect()}
    assert got == {
        ("purchase", 5): "missing_category", ("purchase", 6): "missing_user_id",
        ("purchase", 7): "missing_user_id", ("purchase", 8): "malformed_json",
        ("purchase", 9): "malformed_json", ("visit", 104): "wrong_field_count",
        ("visit", 105): "wrong_field_count",
    }


def test_funnel_keeps_repeats_and_exact_ids(spark):
    rows = FN.purchase_funnel(_log(spark, VISITS, 100), _log(spark, PURCHASES)).orderBy("line_no").collect()
    assert [(r.line_no, r.user_id, r.source) for r in rows] == [
        (101, "aa", "organic"), (102, "aa", "direct"), (107, "aa", "organic")]
    assert all(r.category == "Garden " for r in rows)


def test_buyer_share(spark):
    got = {r.source: (r.visits, r.buyer_visits) for r in
           FN.buyer_share_by_source(_log(spark, VISITS, 100), _log(spark, PURCHASES)).collect()}
    assert got == {"organic": (3, 2), "direct": (1, 1), "email": (1, 0)}


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = J.approx_distinct_visitors_by_source(spark, sf_small)
    exact = FN.valid_visits(FN._without_first_line(__import__("tillpoint.sources.tables", fromlist=["x"]).read_table(spark, sf_small, "visit_log")))
    ex = {r.source: r.n for r in exact.groupBy("source").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in got.collect():
        assert abs(r.visitors - ex[r.source]) <= 0.05 * ex[r.source]


def test_visits_of_a_busy_visitor_are_not_left_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(FN, "BUSY_VISITS", 50)
    visits = spark.range(0, 400, 1, 4).selectExpr(
        "id AS line_no", "CASE WHEN id % 4 = 0 THEN concat('u', id % 40) WHEN id % 4 = 1 THEN 'idle' ELSE 'busy' END AS user_id", "'ad' AS source"
    )
    latest = spark.createDataFrame([("busy", "Toys"), ("u4", "Garden")], "user_id string, category string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = FN.tag_visits(visits, latest).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r.line_no, r.category) for r in got) == sorted(
        [(i, "Toys") for i in range(400) if i % 4 > 1] + [(i, "Garden") for i in range(4, 400, 40)]
    )
    assert len({r.task for r in got if r.user_id == "busy"}) == 4


def test_only_bad_visit_lines_keep_their_text(spark):
    got = FN.parse_visit_lines(_log(spark, VISITS), keep_line=True).collect()
    assert [r.line for r in sorted(got, key=lambda r: r.line_no)] == [v if v.count(",") != 1 else None for v in VISITS]
