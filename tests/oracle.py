"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import re
from importlib import resources
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "purchase_log", "visit_log", "shop_orders", "accounts", "account_applications",
    "account_commands", "transaction_feed", "date_feed", "date_periods", "vehicles",
    "text_notes", "host_samples", "site_visits", "site_purchases", "plate_registrations",
]


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset comparison with a relative tolerance on floats."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows(got), key=repr)
    b = sorted(rows(expected.astype(object).where(expected.notna(), None)), key=repr)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    mism = []
    for x, y in zip(a, b):
        if x != y and not _close(x, y, rel):
            mism.append((x, y))
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"


def _close(x, y, rel):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, (float, int)):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                return False
        elif isinstance(u, (int,)) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                return False
        elif u != v:
            return False
    return True
