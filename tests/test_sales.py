"""Sales reports against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tillpoint.operators import sales as S
from tillpoint.operators.baskets import addons_bought_together
from tillpoint.plans import sales_reports as R
from tillpoint.plans.ranking import with_quantile_group

SQL_CHECKED = [
    "payment_method_summary", "monthly_sales_by_payment", "monthly_revenue_by_shipping",
    "revenue_by_shipping", "revenue_by_product", "monthly_revenue_by_product",
    "quantity_by_product", "monthly_addon_revenue", "quarterly_addon_revenue",
    "customer_total_spend", "customer_addon_spend", "top_customers", "age_quartiles",
    "spend_by_age_gender", "addon_by_age_gender", "addon_spend_stats",
    "addon_spend_histogram", "customer_payment_map", "customer_profile",
    "preferred_payment_by_count", "preferred_payment_by_turnover", "explode_addons",
    "addon_frequency", "payment_method_share_by_month", "customer_cohort_retention",
    "revenue_by_customer_decile",
]


SCHEMA = (
    "customer_id bigint, age int, gender string, loyalty_member string, product_type string, "
    "sku string, rating int, order_status string, payment_method string, total_price double, "
    "unit_price double, quantity int, purchase_date date, shipping_type string, "
    "addons_purchased string, addon_total double"
)


def _orders(spark, rows):
    """Made-up order rows for the tests: defaults overridden per row."""
    full = []
    for r in rows:
        base = dict(customer_id=1, age=30, gender="Male", loyalty_member="No", product_type="Laptop",
                    sku="L1", rating=3, order_status="Completed", payment_method="Cash",
                    total_price=10.0, unit_price=10.0, quantity=1, purchase_date=dt.date(2024, 1, 5),
                    shipping_type="Standard", addons_purchased=None, addon_total=0.0)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, SCHEMA)


def test_status_and_method_normalisation(spark):
    df = _orders(spark, [
        dict(payment_method=" Credit Card\t"), dict(payment_method="credit card"),
        dict(order_status="completed"), dict(order_status="Completed "),
        dict(payment_method=None, total_price=5.0),
    ])
    out = {r.payment_method: (r.revenue, r.orders) for r in S.payment_method_summary(S.prepare_sales(df)).collect()}
    assert out == {"credit card": (20.0, 2)}


def test_null_revenue_counts_zero(spark):
    df = _orders(spark, [dict(customer_id=7, addon_total=None)])
    row = S.customer_total_spend(S.prepare_sales(df)).collect()[0]
    assert row.revenue == 0.0


def test_addon_items_strip_and_keep_repeats(spark):
    df = _orders(spark, [dict(addons_purchased=" Cable,,Cable , "), dict(addons_purchased=""),
                         dict(addons_purchased=None)])
    items = sorted(r.addon for r in S.explode_addons(S.prepare_sales(df)).collect())
    assert items == ["Cable", "Cable"]


def test_age_quartiles_edges_and_ties(spark):
    ages = [20, 20, 30, 40, 40, 50, 60, None]
    df = _orders(spark, [dict(age=a) for a in ages])
    got = {r.age: r.age_quartile for r in S.age_quartiles(S.prepare_sales(df)).collect()}
    # Edges over 7 ages: 20, 25, 40, 45, 60 -> 20 in q1, 30 and 40 in q2/q3 split at 40.
    assert got == {20: 1, 30: 2, 40: 2, 50: 4, 60: 4}


def test_equal_quartile_edges_fail(spark):
    df = _orders(spark, [dict(age=30) for _ in range(5)])
    with pytest.raises(Exception):
        S.age_quartiles(S.prepare_sales(df)).collect()


def test_empty_pairs_listed(spark):
    df = _orders(spark, [dict(age=20, gender="Male"), dict(age=60, gender="Female"),
                         dict(age=40, gender="Female")])
    rows = S.spend_by_age_gender(S.prepare_sales(df)).collect()
    assert len(rows) == 8
    assert sum(1 for r in rows if r.revenue == 0.0) == 5


def test_histogram_single_value_widens(spark):
    df = _orders(spark, [dict(customer_id=1, addon_total=3.0), dict(customer_id=2, addon_total=3.0)])
    rows = S.addon_spend_histogram(S.prepare_sales(df)).orderBy("bin").collect()
    assert len(rows) == 50
    assert rows[0].lo == pytest.approx(2.5) and rows[-1].hi == pytest.approx(3.5)
    assert sum(r.n for r in rows) == 2


def test_histogram_no_positive_values(spark):
    df = _orders(spark, [dict(addon_total=0.0)])
    assert S.addon_spend_histogram(S.prepare_sales(df)).count() == 0


def test_exact_quantiles_against_numpy(spark):
    import numpy as np
    vals = [float(x) for x in np.random.default_rng(3).integers(0, 50, 101)]
    df = _orders(spark, [dict(customer_id=i, addon_total=v) for i, v in enumerate(vals)])
    row = S.addon_spend_stats(S.prepare_sales(df)).collect()[0]
    assert row.n == 101
    assert row.p25 == pytest.approx(np.quantile(vals, 0.25))
    assert row.p50 == pytest.approx(np.quantile(vals, 0.5))
    assert row.p75 == pytest.approx(np.quantile(vals, 0.75))
    assert row.std == pytest.approx(np.std(vals, ddof=1))


def test_approx_quantiles_rank_error(spark, sf_small):
    got = R.approx_addon_spend_quantiles(spark, sf_small).collect()
    values = sorted(r.addon_spent for r in R.customer_addon_spend(spark, sf_small).collect())
    n = len(values)
    assert len(got) == 3
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.p * n) <= 0.01 * n + 1 for k in ranks)


def test_empty_payment_map(spark):
    df = _orders(spark, [dict(customer_id=3, payment_method=None)])
    row = S.customer_profile(S.prepare_sales(df)).collect()[0]
    assert row.spend_by_payment == {} and row.total_price == 10.0


def test_sales_report_has_every_breakdown(spark, sf_small):
    reports = {r.report for r in R.sales_report(spark, sf_small).select("report").distinct().collect()}
    assert reports == {
        "payment_method_summary", "monthly_sales_by_payment", "revenue_by_shipping", "monthly_revenue_by_shipping",
        "revenue_by_product", "quantity_by_product", "monthly_revenue_by_product", "monthly_addon_revenue",
        "quarterly_addon_revenue", "age_quartiles", "spend_by_age_gender", "addon_by_age_gender", "top_customers",
        "addon_spend_stats", "addon_spend_histogram", "addon_frequency", "customer_total_spend", "customer_addon_spend",
        "customer_payment_map", "preferred_payment_by_count", "preferred_payment_by_turnover",
    }


def test_plans_stay_in_the_jvm(spark, sf_small):
    plan = R.customer_profile(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_age_quartile_labels(spark):
    df = _orders(spark, [dict(age=a) for a in (20, 30, 40, 50, 60)])
    got = {r.age: r.age_group for r in S.age_quartiles(S.prepare_sales(df), ["young", "adult", "middle", "senior"]).collect()}
    assert got == {20: "young", 30: "young", 40: "adult", 50: "middle", 60: "senior"}


def test_add_on_sets_against_counting_all_subsets(spark, sf_small):
    lists = R.explode_addons(spark, sf_small)  # only to learn the item names
    names = {r.addon for r in lists.select("addon").distinct().collect()}
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet").where("order_status = 'Completed'").collect()
    baskets = [sorted({i.strip() for i in (r.addons_purchased or "").split(",")} & names) for r in orders]
    baskets = [b for b in baskets if b]
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(b, k))
    n = len(baskets)
    expected = {",".join(s): (len(s), c, c / n, c / n / math.prod(counts[i,] / n for i in s)) for s, c in counts.items() if len(s) > 1 and 100 * c >= n}
    got = {r.addons: (r["size"], r.orders, r.support, r.lift) for r in R.addons_bought_together(spark, sf_small).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[s] == pytest.approx(expected[s]) for s in expected)


def test_exactly_the_least_support_is_enough(spark):
    df = _orders(spark, [dict(addons_purchased="b, a ,b")] * 7 + [dict(addons_purchased="c")] * 693 + [dict(addons_purchased=" , ")])
    assert [tuple(r)[:3] for r in addons_bought_together(df).collect()] == [("a,b", 2, 7)]
    assert addons_bought_together(_orders(spark, [dict(addons_purchased=None)])).count() == 0


def test_quantile_groups_of_any_column(spark):
    df = _orders(spark, [dict(customer_id=i, quantity=i % 11) for i in range(110)] + [dict(quantity=None)])
    got = with_quantile_group(df, "quantity", 5, "fifth").select("quantity", "fifth").distinct().collect()
    assert {r.quantity: r.fifth for r in got} == {None: None, **{v: max(1, -(-v // 2)) for v in range(11)}}
    with pytest.raises(ValueError, match="not distinct"):
        with_quantile_group(df, "quantity", 50)
