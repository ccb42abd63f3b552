"""Names of the table jobs, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillpoint.plans import funnel_jobs, ledger_jobs, quality_jobs, sales_reports

_MODULES = (funnel_jobs, ledger_jobs, quality_jobs, sales_reports)


def table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, base_dir)`` job of the plans modules, by function name."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir"):
                    out[name] = fn
    return out
