"""Exact de-duplication with an extendible-hash index over the distinct texts of a corpus.

Every text has a 64-bit key. The index keeps one entry per distinct text: texts that share a key but differ in
their bytes are chained under it. Entries live in buckets named by the leading bits of their keys. A bucket with
more entries than its capacity is split by one more bit, again and again, so a directory of a few thousand buckets
covers any distribution of keys; the tasks that own the buckets write them to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import saved
from tillpoint.sources.tables import read_table

MAX_DEPTH = 16


def _leading_bits(key: Column | str, bits: int | Column) -> Column:
    """The first ``bits`` of MAX_DEPTH leading key bits, as a number."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH) if bits == MAX_DEPTH else F.floor(
        F.shiftrightunsigned(key, 64 - MAX_DEPTH) / F.pow(F.lit(2), F.lit(MAX_DEPTH) - bits)
    )


def bucket_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The directory: ``cell`` (MAX_DEPTH leading bits) to ``depth`` (bits that name its bucket) and ``bucket``.

    ``keys`` has one row per index entry, in column ``key``. A bucket's depth is the least at which it holds at
    most ``capacity`` entries, or MAX_DEPTH. The directory has at most 2 ** MAX_DEPTH rows.
    """
    cells = keys.groupBy(_leading_bits("key", MAX_DEPTH).alias("cell")).agg(F.count(F.lit(1)).alias("entries"))
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))).withColumn(
        "bucket", F.floor(F.col("cell") / F.pow(F.lit(2), F.lit(MAX_DEPTH) - F.col("depth")))
    )
    fits = (
        levels.groupBy("depth", "bucket")
        .agg(F.sum("entries").alias("entries"), F.collect_list("cell").alias("cells"))
        .where((F.col("entries") <= capacity) | (F.col("depth") == MAX_DEPTH))
        .select("depth", "bucket", F.explode("cells").alias("cell"))
    )
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("at")).select("cell", "at.depth", "at.bucket")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """The index of ``docs``: depth, bucket, key, chain, text_sha256, keep_id, group_size; one row per distinct text.

    Grouping by the text itself compares bytes, and combines copies before the shuffle, so a text with any number
    of copies costs one row per input partition. ``chain`` numbers the different texts of one key from 1.
    ``keep_id`` is the largest id among the copies. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    entries = saved(
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    directory = bucket_directory(entries.select("key"), capacity)
    chain = F.row_number().over(Window.partitionBy("depth", "bucket", "key").orderBy("text_sha256"))
    return saved(
        entries.withColumn("cell", _leading_bits("key", MAX_DEPTH))
        .join(F.broadcast(directory), "cell")  # at most 2 ** MAX_DEPTH rows
        .repartition("depth", "bucket")
        .select("depth", "bucket", "key", chain.alias("chain"), "text_sha256", "keep_id", "group_size")
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024) -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    Of texts that are equal byte for byte, the row with the largest id is kept. Null texts count as empty. Rows that
    share both id and text are all copies of each other and share the answer; a group whose ids are all null has a
    null ``keep_id`` and keeps its rows. An empty table gives an empty result; other columns of ``docs`` are not read.
    """
    index = build_index(docs, id_col, text_col, capacity)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the ``documents`` table by identical text and mark the row of each group that stays."""
    return exact_copies(read_table(spark, base_dir, "documents"))
