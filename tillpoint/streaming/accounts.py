"""Accounts that a command stream carries from batch to batch.

Each batch sorts the accounts, as the batch before left them, together with the new commands: an account comes first, then
its commands. One pass over the sorted rows applies them. So a batch costs one shuffle and no Python call per account, and
no account's commands must fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a row is. Rows of one account are walked in this order.
ACCOUNT, REGISTERED, WAITING, COMMAND, HISTORY, LATE = range(6)

_ARROW_TYPES = {
    "string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ROWS_AT_ONCE = 10_000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples; times are in microseconds."""
    for batch in batches:
        yield from zip(*((c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist() for c in batch.columns))


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """The opposite of ``_rows``."""
    fields = [field.split() for field in schema.split(", ")]

    def packed(some: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, pa.int64()).cast(_ARROW_TYPES[kind]) if kind == "timestamp_ntz" else pa.array(values, _ARROW_TYPES[kind])
            for values, (_, kind) in zip(zip(*some), fields)
        ]
        return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])

    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == _ROWS_AT_ONCE:
            yield packed(some)
            some = []
    if some:
        yield packed(some)


def walk_accounts(parts: dict[int | None, list[DataFrame]], order: list[str], fold: Callable[[Iterator[tuple]], Iterator[tuple]],
                  schema: str) -> DataFrame:
    """Give ``fold`` the rows of all ``parts``, by account, kind of row and ``order``; it returns rows of the same ``schema``.

    ``schema`` begins with ``part int, account_number string``. Columns that a part lacks are null.
    Rows under None say in their own column ``part`` what they are, so a table of several kinds is read once.
    """
    names = [field.split() for field in schema.split(", ")]
    tables = [
        df.select((F.col("part") if part is None else F.lit(part)).alias("part"), *[
            (F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name) for name, kind in names[1:]
        ])
        for part, some in parts.items() for df in some
    ]
    rows = reduce(DataFrame.unionAll, tables)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(partitions, "account_number")
        .sortWithinPartitions("account_number", "part", *order)
        .mapInArrow(lambda batches: _batches(fold(_rows(batches)), schema), schema)
    )
