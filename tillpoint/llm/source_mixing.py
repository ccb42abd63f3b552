"""Mixing a corpus from its sources towards target weights, by Efraimidis-Spirakis sampling.

Each source has a budget of words. Whole epochs of a source come first; what is left of its budget is filled with a
weighted sample without replacement. A document's sampling key is -ln(u) / quality, with u a uniform hash of its id:
taking documents by ascending key until their sizes reach the budget draws documents of higher quality earlier.

No source is sorted as a whole. Keys fall into slices; the summed sizes of the slices show in which slice the budget
ends, and only that slice is sorted. What decides about a document is then one small row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import broadcast_if_small, saved
from tillpoint.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.25 to 1: the share of letters and blanks in the text."""
    plain = F.try_divide(F.length(F.regexp_replace(text, r"[^\p{L}\s]+", "")), F.length(text))
    return F.coalesce(F.greatest(F.lit(0.25), plain), F.lit(0.25))


def _place(key: Column, weight: Column, seed: int) -> Column:
    """The sampling key of a document, mapped to 0..1 in the same order."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.lit(1.0) - F.exp(F.log(uniform) / weight)


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, null last, take the weights in turn and share ``volume`` times the summed sizes. No target
    exceeds ``max_epochs`` (at least ``volume``) times its source's size; the excess goes to the others by weight. The
    common level follows from one pass in the order in which sources reach their limit. The windows see one row per
    source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(volume)) - spent) / open_weight
    return (
        rows.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def mixing_plan(measured: DataFrame, weights: Sequence[float], volume: float, max_epochs: float) -> DataFrame:
    """One row per source: source, source_size, target, epochs, and where its partial epoch ends (cut_slice, cut)."""
    slices = saved(
        measured.groupBy("source", F.floor(F.col("place") * SLICES).alias("slice")).agg(F.sum("size").alias("slice_size"))
    )
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, weights, volume, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    )
    targets = saved(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    filled = slices.withColumn("before", before)
    last = (
        filled.join(targets, same_source(filled, targets))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") >= F.col("rest")))
        .select(filled["source"], F.col("slice").alias("cut_slice"), "before", "rest")
    )
    in_slice = (
        measured.join(last, same_source(measured, last) & (F.floor(F.col("place") * SLICES) == F.col("cut_slice")))
        .select(measured["source"], "place", "size", "cut_slice", "before", "rest")
        .groupBy("source", "cut_slice", "before", "rest", "place")
        .agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place")))
    )
    cuts = in_slice.groupBy("source", "cut_slice").agg(
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("cut")
    )
    return targets.join(cuts, same_source(targets, cuts), "left").select(
        targets["source"], "source_size", "target", "epochs", "cut_slice", "cut"
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``doc`` (the input row), size, source_size, target, copies, taken.

    Sizes count words between blanks; a null text has size 0. Null is a source of its own, and comes last. The last
    document of a source is taken if that brings the source nearer to its target. A document of size 0 takes no budget
    and goes with its epoch. Rows that share an id share their fate, so reruns agree. An empty table gives no rows.
    """
    text = F.col(text_col)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    place = _place(F.coalesce(F.col(id_col), F.lit(-1)), text_quality(text), seed)
    measured = saved(docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place")))
    plan = saved(mixing_plan(measured, weights, volume, max_epochs).withColumnRenamed("source", "plan_source"))
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"), place.alias("place"))
    slice_ = F.floor(F.col("place") * SLICES)
    sampled = (slice_ < F.col("cut_slice")) | ((slice_ == F.col("cut_slice")) & (F.col("place") <= F.col("cut")))
    copies = F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("long")
    return (
        rows.join(broadcast_if_small(plan), rows["doc"][source_col].eqNullSafe(plan["plan_source"]))
        .withColumn("copies", copies)
        .select("doc", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix ``documents``: per document its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, base_dir, "documents")
    return mix_sources(docs).select("doc.doc_id", "size", "source_size", "target", "taken")
