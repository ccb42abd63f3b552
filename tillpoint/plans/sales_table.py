"""A sales table kept up to date from successive order exports.

Each export holds all orders of the months it covers. Its completed orders are written once, by month, under
``<table>/export=<n>`` and count from the moment they are committed. A month's rows are those of the newest export that
covers it, so nothing is rewritten or deleted, and a stopped or repeated load changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import sales as S
from tillpoint.sources import commits
from tillpoint.sources.sales_csv import ORDER_TYPES

TABLE_COLUMNS = {**ORDER_TYPES, "total_spent": "double", "quarter": "date", "month": "date"}
TABLE_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in TABLE_COLUMNS.items())


def load_export(spark: SparkSession, orders: DataFrame, table_dir: str, export_no: int) -> None:
    """Load the export ``orders`` in place of all months that it has a row for, whatever the status of its orders.

    A higher ``export_no`` wins over a lower one, in whatever order they are loaded. An export that is in the table
    already is skipped, so give a corrected export a new number. An order without a date fails the load.
    """
    key = f"export={export_no:d}"
    if commits.committed_attempt(spark, table_dir, key) is not None:
        return
    undated = F.raise_error(F.lit("an order has no purchase_date")).cast("date")
    dated = orders.withColumn("purchase_date", F.coalesce("purchase_date", undated))

    def write(path: str) -> None:
        dated.select(F.trunc("purchase_date", "month").alias("month")).distinct().write.parquet(f"{path}/covered")
        sales = S.prepare_sales(dated).select(*TABLE_COLUMNS)
        sales.repartition("month", F.pmod(F.xxhash64("customer_id"), F.lit(16))).write.partitionBy("month").parquet(f"{path}/orders")

    commits.write_committed(spark, table_dir, key, write)


def read_sales_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The prepared orders of every month with ``export_no``; only the folders of months that count are read."""
    exports = {}
    for key in commits.children(spark, f"{table_dir}/_commits"):
        attempt = commits.committed_attempt(spark, table_dir, key)
        if attempt is not None:
            exports[int(key.removeprefix("export="))] = f"{table_dir}/{key}/attempt={attempt}"
    parts = [spark.createDataFrame([], TABLE_SCHEMA).withColumn("export_no", F.lit(0))]
    if exports:
        covered = [spark.read.schema("month date").parquet(f"{path}/covered").withColumn("n", F.lit(n)) for n, path in exports.items()]
        newest: dict[int, list] = {}
        for month, n in reduce(DataFrame.unionByName, covered).groupBy("month").agg(F.max("n")).collect():  # a row a month
            newest.setdefault(n, []).append(month)
        for n, months in newest.items():
            rows = spark.read.schema(TABLE_SCHEMA).parquet(f"{exports[n]}/orders")
            parts.append(rows.where(F.col("month").isin(months)).withColumn("export_no", F.lit(n)))
    return reduce(DataFrame.unionByName, parts)


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Completed orders and revenue of each month of the sales table, with the export they come from."""
    revenue = F.coalesce(F.sum("total_spent"), F.lit(0.0))
    return sales.groupBy("month", "export_no").agg(F.count(F.lit(1)).alias("orders"), revenue.alias("revenue"))
