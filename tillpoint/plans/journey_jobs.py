"""Jobs over site visits and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import journeys as J
from tillpoint.sources.tables import read_table


def purchase_source_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit every purchase to the source of the buyer's last visit up to that moment."""
    return J.purchase_source_attribution(read_table(spark, base_dir, "site_purchases"), read_table(spark, base_dir, "site_visits"))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of visits, tagged with the user's last purchase before them."""
    return J.session_funnel(read_table(spark, base_dir, "site_visits"), read_table(spark, base_dir, "site_purchases"))


def purchase_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sequences of sources lead to checkouts, and how often."""
    return J.purchase_paths(read_table(spark, base_dir, "site_purchases"), read_table(spark, base_dir, "site_visits"))
