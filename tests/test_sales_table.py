"""The sales table after corrected, repeated and stopped loads. The orders are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest

from tillpoint.plans import sales_table as T
from tillpoint.sources.sales_csv import ORDER_TYPES

SCHEMA = ", ".join(f"{c} {t}" for c, t in ORDER_TYPES.items())


def orders(spark, *rows):
    """Orders of (purchase_date, status, price, add-ons)."""
    given = {"purchase_date": 0, "order_status": 1, "total_price": 2, "addon_total": 3}
    return spark.createDataFrame([tuple(r[given[c]] if c in given else None for c in ORDER_TYPES) for r in rows], SCHEMA)


def months(spark, table):
    found = T.sales_by_month(T.read_sales_table(spark, table)).collect()
    return {r.month.month: (r.export_no, r.orders, r.revenue) for r in found}


def test_exports_replace_the_months_they_cover(spark, scratch_dir):
    table = f"{scratch_dir}/sales"
    day = lambda month, n=3: date(2024, month, n)
    assert months(spark, table) == {}
    first = orders(spark, (day(1), "Completed", 5.0, 1.0), (day(2), "Completed", 7.0, None), (day(3), "Completed", 9.0, 1.0), (day(3), "Completed", 9.0, 1.0))
    T.load_export(spark, first, table, 1)
    assert months(spark, table) == {1: (1, 1, 6.0), 2: (1, 1, 0.0), 3: (1, 2, 20.0)}
    # The second export knows March only by a cancelled order, so no sale of March is left.
    second = orders(spark, (day(2), "Completed", 1.0, 1.0), (day(3), "Cancelled", 9.0, 1.0), (day(4), "Completed", 2.0, 0.0))
    for _ in range(2):
        T.load_export(spark, second, table, 2)
        assert months(spark, table) == {1: (1, 1, 6.0), 2: (2, 1, 2.0), 4: (2, 1, 2.0)}
    with pytest.raises(Exception, match="purchase_date"):
        T.load_export(spark, orders(spark, (day(1), "Completed", 5.0, 1.0), (None, "Completed", 5.0, 1.0)), table, 3)
    assert months(spark, table)[1] == (1, 1, 6.0)
    T.load_export(spark, orders(spark, (day(1), "Completed", 8.0, 0.0)), table, 3)
    assert months(spark, table)[1] == (3, 1, 8.0)
