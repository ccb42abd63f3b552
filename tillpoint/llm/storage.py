"""Cutting lineage in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there.

    The folder is the one named in ``spark.checkpoint.dir``. Only a session that names none (a local
    run) gets a new temporary folder. Written rows survive the loss of any executor, are not computed
    twice, and let adaptive execution split a skewed join that reads them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        named = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint(eager=True)


class SavedTables:
    """Parquet tables that one run writes to the shared folder, for jobs of many steps.

    ``drop`` removes tables that no later step reads. The shuffle files of a step go as soon as its table is written,
    because later steps read the table. So disk use doesn't grow with the number of steps.
    """

    _CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_dir(spark)}/saved/{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """``df`` written as a new table and read from there."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        before = self._spark.conf.get(self._CLEAN_UP, "false")
        self._spark.conf.set(self._CLEAN_UP, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(self._CLEAN_UP, before)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` returned."""
        for table in tables:
            path = next(path for written, path in self._written if written is table)
            self._written = [(written, other) for written, other in self._written if other != path]
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df``, which should be saved, with a broadcast hint if it has at most ``rows`` rows; else as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
