"""The purchase funnel over a visit stream.

The purchase lookup is built once from the purchase log and written next to
the output; each micro-batch of visit lines is parsed, tagged with a batch
join against that table, and bad lines go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import funnel as FN
from tillpoint.sources import commits
from tillpoint.streaming import sinks

FUNNEL_SCHEMA = "line_no bigint, user_id string, source string, category string, batch_id int"
QUARANTINE_SCHEMA = "line_no bigint, line string, reason string, batch_id int"


def build_lookup(spark: SparkSession, purchases: DataFrame, out_dir: str) -> DataFrame:
    """Write the purchase lookup once; a resumed stream reuses the committed table."""
    attempt = commits.committed_attempt(spark, out_dir, "purchase_lookup")
    if attempt is not None:
        return spark.read.parquet(f"{out_dir}/purchase_lookup/attempt={attempt}")
    lookup = FN.latest_purchase(purchases)
    return spark.read.parquet(commits.write_committed(spark, out_dir, "purchase_lookup", lookup.write.parquet))


def start_purchase_funnel(visit_stream: DataFrame, lookup: DataFrame, out_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append funnel rows to ``<out>/funnel`` and bad lines to ``<out>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FN.parse_visit_lines(batch, keep_line=True).persist()
        ok = parsed.where(F.col("reason").isNull()).select("line_no", "user_id", "source")
        sinks.write_batch(FN.tag_visits(ok, lookup), f"{out_dir}/funnel", batch_id)
        sinks.write_batch(parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason"),
                          f"{out_dir}/quarantine", batch_id)
        parsed.unpersist()

    return sinks.start(visit_stream, checkpoint, handle, available_now)


def read_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/funnel", FUNNEL_SCHEMA).select(
        "line_no", "user_id", "source", "category"
    )


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
