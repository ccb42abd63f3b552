"""Funnel jobs over the ``purchase_log`` and ``visit_log`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import funnel as FN
from tillpoint.sources.tables import read_table


def _logs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "visit_log"), read_table(spark, base_dir, "purchase_log")


def latest_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.latest_purchase(read_table(spark, base_dir, "purchase_log"))


def purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.purchase_funnel(*_logs(spark, base_dir))


def funnel_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.funnel_rejected_lines(*_logs(spark, base_dir))


def funnel_source_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.funnel_source_category_counts(*_logs(spark, base_dir))


def buyer_share_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.buyer_share_by_source(*_logs(spark, base_dir))


def approx_distinct_visitors_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return FN.approx_distinct_visitors_by_source(read_table(spark, base_dir, "visit_log"))
