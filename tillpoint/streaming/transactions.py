"""Transaction cleaning over a feed stream, with a quarantine for rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import transactions as TX
from tillpoint.streaming import sinks

CLEAN_SCHEMA = (
    "row_id bigint, account_number string, account_type string, ts timestamp_ntz, type string, "
    "amount double, balance double, status string, batch_id int"
)
QUARANTINE_SCHEMA = "row_id bigint, account_number string, reason string, batch_id int"


def start_transaction_cleaning(feed_stream: DataFrame, accounts: DataFrame, out_dir: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append typed rows to ``<out>/history`` and rejected rows to ``<out>/quarantine``.

    Rows of unknown accounts are dropped; the register is a fixed table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = TX.with_cleaning(TX.registered_rows(TX.parse_feed_fields(batch), accounts)).persist()
        kept = checked.where(F.col("reason").isNull()).select(
            "row_id", "account_number", "account_type", "ts", "type",
            F.col("amount_num").alias("amount"), F.col("balance_num").alias("balance"), "status",
        )
        sinks.write_batch(kept, f"{out_dir}/history", batch_id)
        sinks.write_batch(checked.where(F.col("reason").isNotNull()).select("row_id", "account_number", "reason"),
                          f"{out_dir}/quarantine", batch_id)
        checked.unpersist()

    return sinks.start(feed_stream, checkpoint, handle, available_now)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/history", CLEAN_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
