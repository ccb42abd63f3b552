"""Table access: every job reads its inputs as Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The scan keeps Spark's own splitting, so column pruning and filter
    pushdown reach the Parquet reader and no exchange is added. With
    ``min_partitions`` set, a scan with fewer partitions is spread
    round-robin first (useful only for a tiny table stored as one row group
    that feeds Python work).
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    if min_partitions and min_partitions > 1 and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df
