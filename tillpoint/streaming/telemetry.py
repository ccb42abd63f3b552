"""Fleet samples as a stream: per-sample states and hourly alert counts.

Watermarks need zoned timestamps, so event times are cast from
``TIMESTAMP_NTZ`` to ``TIMESTAMP``; with the recommended UTC session time
zone the cast is exact and hour windows are clock hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import telemetry as TM
from tillpoint.streaming import sinks

STATE_COLUMNS = ["sample_id", "host", "ts", "cpu_pct", "mem_pct", "disk_pct", "state"]
HOURLY_SCHEMA = "host string, window_start timestamp_ntz, samples bigint, alerts bigint, batch_id int"


def start_utilization_alerts(sample_stream: DataFrame, out_dir: str, checkpoint: str,
                             dedup_delay: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Classify each distinct sample once and append it to a Parquet table.

    Copies share every value, including ``arrived_at``; de-duplicating on
    ``(sample_id, arrived_at)`` under a watermark on ``arrived_at`` keeps the
    de-duplication state bounded by ``dedup_delay`` of arrivals.
    """
    timed = sample_stream.withColumn("_arrived", F.col("arrived_at").cast("timestamp"))
    distinct = timed.withWatermark("_arrived", dedup_delay).dropDuplicates(["sample_id", "_arrived"])
    states = TM.classify(distinct).select(*STATE_COLUMNS)
    writer = (
        states.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(f"{out_dir}/states")


def read_states(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/states").select(*STATE_COLUMNS)


def start_hourly_host_alerts(sample_stream: DataFrame, out_dir: str, checkpoint: str,
                             lateness: str = "3 hours", available_now: bool = True) -> StreamingQuery:
    """Samples and memory alerts per host and clock hour of ``ts``.

    The watermark accepts samples up to ``lateness`` behind the newest
    reading. Distinct samples are counted from per-window sets of sample ids
    (bounded by one host's sampling rate), so copies in any batch count once.
    Updated windows are logged per batch; the newest entry of a window is its
    count.
    """
    timed = sample_stream.withColumn("_event", F.col("ts").cast("timestamp"))
    classified = TM.classify(timed.withWatermark("_event", lateness))
    hourly = classified.groupBy("host", F.window("_event", "1 hour").alias("w")).agg(
        F.collect_set("sample_id").alias("ids"),
        F.collect_set(F.when(F.col("state") == "alert", F.col("sample_id"))).alias("alert_ids"),
    ).select(
        "host", F.col("w.start").alias("window_start"),
        F.size("ids").cast("bigint").alias("samples"), F.size("alert_ids").cast("bigint").alias("alerts"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out_dir}/hourly_updates", batch_id)

    writer = hourly.writeStream.option("checkpointLocation", checkpoint).outputMode("update").foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = sinks.read_batches(spark, f"{out_dir}/hourly_updates", HOURLY_SCHEMA)
    return sinks.latest_per_key(updates, ["host", "window_start"], ["samples", "alerts"]).select(
        "host", F.col("window_start").cast("timestamp_ntz").alias("window_start"), "samples", "alerts"
    )
