"""Generic table operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview_table(table: DataFrame, columns: Sequence[str], n: int = 1000,
                  order_by: Sequence[str] | None = None) -> DataFrame:
    """Project ``columns`` and keep the first ``n`` rows in ``order_by`` order.

    Ordering makes the preview repeatable; Spark plans ordered limits as a
    per-task top-n followed by a merge, so no full sort takes place.
    """
    if not isinstance(n, int) or n < 0:
        raise ValueError("n must be a non-negative integer")
    keys = list(order_by) if order_by else list(columns)
    return table.select(*columns).orderBy(*keys).limit(n)
