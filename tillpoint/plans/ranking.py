"""Distributed ordering primitives: consecutive numbering and exact quantiles.

A global ``row_number()`` window runs in a single task. Here the rows are
range-partitioned on the order key, numbered inside each partition, and the
partition counts (one row per partition, so their size is bounded by the
partition count) are turned into offsets and broadcast back.

The ranged rows are used twice (for the counts and for the numbering), so
they are checkpointed: the range bounds come from sampling the input, and
when the input is itself the output of a shuffle its row order (and with it
the sample) can differ between two evaluations. Pass ``materialize=False``
only for an input whose partitions are read in a fixed order, such as a
plain file scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    name: str = "row_number",
    partitions: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order_cols`` (which should be a total order)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    if materialize:
        ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "row_number",
    partitions: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... inside each group, following ``order_cols``.

    Unlike ``row_number().over(Window.partitionBy(group))`` this never sorts
    a whole group in one task: rows are range-partitioned on (group, order),
    so a very large group spans several partitions. Each (partition, group)
    slice is counted, and a window over those counts (at most one row per
    partition a group spans) gives every slice its offset.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    if materialize:
        ranged = ranged.checkpoint(eager=True)
    slices = ranged.groupBy("_part", *group_cols).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    return (
        ranged.join(offsets, ["_part", *group_cols])
        .withColumn(name, F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1))
        .drop("_part", "_local", "_first", "_before")
    )


def exact_quantiles(values: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1).

    Returns one row per probability with columns ``p`` and ``value``; no
    rows when ``values`` has no non-null value. Only the two neighbouring
    ranks of each position are fetched, so no task holds all values.
    """
    spark = values.sparkSession
    vals = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    # Equal values are interchangeable, so the value at each rank is the same
    # however ties are numbered.
    numbered = number_rows(vals, ["v"], name="rn")
    # The value count joins the wanted positions as a one-row table on a
    # constant key (both sides have a proven size: probabilities x 1).
    total = numbered.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    wanted = (
        spark.createDataFrame([(float(p), 1) for p in probs], "p double, _k int")
        .join(F.broadcast(total), "_k")
        .where(F.col("n") > 0)
        .withColumn("pos", F.col("p") * (F.col("n") - F.lit(1)))
        .withColumn("lo_rn", F.floor("pos") + F.lit(1))
        .withColumn("hi_rn", F.ceil("pos") + F.lit(1))
        .withColumn("frac", F.col("pos") - F.floor("pos"))
    )
    lo = numbered.select(F.col("rn").alias("lo_rn"), F.col("v").alias("lo_v"))
    hi = numbered.select(F.col("rn").alias("hi_rn"), F.col("v").alias("hi_v"))
    return (
        F.broadcast(wanted)
        .join(lo, "lo_rn")
        .join(hi, "hi_rn")
        .select(
            "p",
            (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * F.col("frac")).alias("value"),
        )
    )


def quantile_edges(values: DataFrame, col: str, q: int) -> list[float]:
    """The ``q`` + 1 exact edges that split the non-null values of ``col`` into ``q`` groups (none for no values).

    Edge k lies at place k * (n - 1) / q of the n sorted values, interpolated linearly; the place is computed in whole
    numbers, so an edge that falls on a value equals it. At most 2 * (q + 1) values reach Spark's driver.
    """
    numbered = number_rows(values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v")), ["v"], name="rn")
    n = numbered.count()
    if n == 0:
        return []
    places = [divmod(k * (n - 1), q) for k in range(q + 1)]
    wanted = sorted({place + up + 1 for place, rest in places for up in (0, 1 if rest else 0)})
    at = {r.rn: r.v for r in numbered.where(F.col("rn").isin(wanted)).collect()}
    return [at[p + 1] + (at[p + 2] - at[p + 1]) * rest / q if rest else at[p + 1] for p, rest in places]


def quantile_group(col: str | Column, edges: Sequence[float]) -> Column:
    """The group 1, 2, ... of a value: edge[k-1] < value <= edge[k]; the smallest value is in group 1."""
    value = F.col(col) if isinstance(col, str) else col
    below = F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < value))
    return F.when(value.isNotNull(), F.greatest(below, F.lit(1)))


def with_quantile_group(df: DataFrame, col: str, q: int, name: str = "quantile") -> DataFrame:
    """``df`` with the exact quantile group, 1 to ``q``, of each row's ``col``; null where ``col`` is null.

    Equal values share a group. Equal edges, as with fewer than ``q`` different values, fail.
    """
    edges = quantile_edges(df, col, q)
    if len(set(edges)) < len(edges):
        raise ValueError(f"quantile edges of {col} are not distinct: {edges}")
    return df.withColumn(name, quantile_group(col, edges) if edges else F.lit(None).cast("int"))
