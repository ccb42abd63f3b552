"""Jobs over files rather than tables: funnel export, line counts, order CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import funnel as FN
from tillpoint.operators import sales as S
from tillpoint.sources import commits, sales_csv, text_logs


def purchase_funnel_export(spark: SparkSession, purchase_path: str, visit_path: str,
                           out_path: str, quarantine_path: str) -> DataFrame:
    """Read both logs as text, publish the funnel CSV and the rejected lines.

    Both folders replace those of an earlier run; returns the funnel as read
    back from the written CSV.
    """
    purchases = text_logs.read_log(spark, purchase_path)
    visits = text_logs.read_log(spark, visit_path)
    text_logs.write_funnel_csv(FN.purchase_funnel(visits, purchases), out_path)
    rejected = FN.funnel_rejected_lines(visits, purchases).selectExpr("log", "to_json(line_no) AS line_ref", "reason")
    commits.replace_folder(spark, quarantine_path, lambda p: rejected.write.mode("errorifexists").parquet(p))
    return text_logs.read_funnel_csv(spark, out_path)


def count_lines(spark: SparkSession, path: str, out_path: str) -> DataFrame:
    """Count the lines of every file under ``path`` and write the counts as CSV."""
    counts = text_logs.count_lines(spark, path)
    written = commits.replace_folder(
        spark, out_path, lambda p: counts.write.mode("errorifexists").option("header", True).csv(p)
    )
    return spark.read.schema("file string, n_lines bigint").option("header", True).csv(written)


def prepare_sales(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the order CSV by header names, prepare it and write the prepared table.

    A date that does not parse fails the job, whatever the status of its order.
    """
    prepared = S.with_report_columns(sales_csv.read_orders_csv(spark, csv_path, S.COMPLETED))
    written = commits.replace_folder(spark, out_path, lambda p: prepared.write.mode("errorifexists").parquet(p))
    return spark.read.parquet(written)
