"""Idempotent per-batch table writes and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.sources import commits


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch once: a retried batch that was already committed writes nothing,
    and an uncommitted earlier attempt is left unread."""
    spark = df.sparkSession
    key = f"batch_id={batch_id}"
    if commits.committed_attempt(spark, table_dir, key) is not None:
        return
    commits.write_committed(spark, table_dir, key, lambda path: df.write.mode("errorifexists").parquet(path))


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All committed batches of a per-batch table, with ``batch_id`` (empty with ``schema``)."""
    paths = []
    for key in commits.children(spark, f"{table_dir}/_commits"):
        attempt = commits.committed_attempt(spark, table_dir, key)
        if key.startswith("batch_id=") and attempt is not None:
            paths.append(f"{table_dir}/{key}/attempt={attempt}")
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("int")
    )


class StateTable:
    """What a stream keeps between its batches: a table that every batch writes anew.

    A batch reads what the batch before it left. Spark begins a batch only when the one before is done, so older tables
    aren't needed again; those that this run wrote are removed.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self._spark, self._dir, self._schema = spark, table_dir, schema
        self._written: dict[int, str] = {}

    def before(self, batch_id: int) -> DataFrame:
        """The state at the beginning of the batch."""
        for old in [b for b in self._written if b < batch_id - 1]:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(old))
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        if batch_id == 0:
            return self._spark.createDataFrame([], self._schema)
        key = f"batch_id={batch_id - 1}"
        attempt = commits.committed_attempt(self._spark, self._dir, key)
        if attempt is None:
            raise RuntimeError(f"{self._dir} lacks the state of batch {batch_id - 1}")
        return self._spark.read.schema(self._schema).parquet(f"{self._dir}/{key}/attempt={attempt}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Keep ``df`` as the state at the end of the batch, once."""
        key = f"batch_id={batch_id}"
        if commits.committed_attempt(self._spark, self._dir, key) is None:
            self._written[batch_id] = commits.write_committed(self._spark, self._dir, key, df.write.parquet)


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """From an update log with ``batch_id``, the newest value of each key."""
    latest = F.max_by(F.struct(*values), "batch_id")
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
