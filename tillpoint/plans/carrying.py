"""Values carried forward along a group's order, without sorting a whole group in one task.

A plain running window sorts all rows of a group in one task, which a very busy user or host would hold up. Here each
group is cut into slices that follow its order, such as days. A running maximum is computed within each slice, and the
largest value of all earlier slices is added from a table of one row for each slice, combined before its shuffle.

The last value so far is a maximum too: make the value a struct that begins with what orders it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame, group: Sequence[str], slice_by: Column, order: Sequence[str | Column], value: Column, name: str, with_current: bool = True
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` of the group's rows up to this one in ``order`` (null if none).

    ``slice_by`` must not decrease along ``order``. Without ``with_current``, only earlier rows count. ``df`` is
    evaluated twice, so results of costly or varying steps should be written first. Group columns must not be null.
    """
    rows = df.withColumns({"_slice": slice_by, "_value": value})
    keys = [*group, "_slice"]
    ends = rows.groupBy(*keys).agg(F.max("_value").alias("_end"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(*keys, F.max("_end").over(earlier).alias("_before")).where("_before is not null")
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    local = rows.withColumn("_local", F.max("_value").over(within)).drop("_value")
    return local.join(before, keys, "left").select(*df.columns, F.greatest("_local", "_before").alias(name))


def latest_before(
    events: DataFrame, facts: DataFrame, key: str, at: str, fact_id: str, carried: Sequence[str], name: str, same_time: bool = True
) -> DataFrame:
    """``events`` with ``name``: the latest of ``facts`` with the same ``key`` up to the event's time ``at``.

    ``name`` is a struct of ``at``, ``fact_id`` and the ``carried`` columns, or null if there is no such fact. Of facts at
    one time, the one with the largest ``fact_id`` counts. Without ``same_time``, a fact must come before the event. Both
    tables are merged in time order, sliced by day, so no pairs of an event and a fact are made. Keys and times must not
    be null.
    """
    fact = facts.select(key, at, F.struct(at, fact_id, *carried).alias("_fact"))
    event = events.select(key, at, F.struct(*events.columns).alias("_event"))
    both = event.unionByName(fact, allowMissingColumns=True)
    is_event = F.col("_event").isNotNull()
    found = running_max(both, [key], F.to_date(at), [at, is_event if same_time else ~is_event], F.col("_fact"), name)
    return found.where(is_event).select("_event.*", name)
