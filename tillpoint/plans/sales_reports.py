"""Sales report jobs: each reads the order export and returns one report.

All of them share :func:`tillpoint.operators.sales.prepare_sales`; the
``sales_report`` job builds every breakdown from one written prepared table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import baskets, retention
from tillpoint.operators import sales as S
from tillpoint.session import new_output_dir
from tillpoint.sources.tables import read_table


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.prepare_sales(read_table(spark, base_dir, "shop_orders"))


def payment_method_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.payment_method_summary(_sales(spark, base_dir))


def monthly_sales_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_sales_by_payment(_sales(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-order month who order again in later months."""
    return retention.customer_cohort_retention(read_table(spark, base_dir, "shop_orders"))


def revenue_by_customer_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten groups of customers by exact revenue quantiles, and what each brings."""
    return S.revenue_by_customer_quantile(_sales(spark, base_dir), 10)


def addons_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of add-ons in at least one per cent of the orders with add-ons."""
    return baskets.addons_bought_together(_sales(spark, base_dir))


def monthly_revenue_by_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_revenue_by_shipping(_sales(spark, base_dir))


def revenue_by_shipping(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.revenue_by_shipping(_sales(spark, base_dir))


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.revenue_by_product(_sales(spark, base_dir))


def monthly_revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_revenue_by_product(_sales(spark, base_dir))


def quantity_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.quantity_by_product(_sales(spark, base_dir))


def monthly_addon_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.monthly_addon_revenue(_sales(spark, base_dir))


def quarterly_addon_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.quarterly_addon_revenue(_sales(spark, base_dir))


def customer_total_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.customer_total_spend(_sales(spark, base_dir))


def customer_addon_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.customer_addon_spend(_sales(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.top_customers(_sales(spark, base_dir), 10)


def age_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.age_quartiles(_sales(spark, base_dir))


def spend_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.spend_by_age_gender(_sales(spark, base_dir))


def addon_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.addon_by_age_gender(_sales(spark, base_dir))


def addon_spend_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.addon_spend_stats(_sales(spark, base_dir))


def approx_addon_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_addon_spend_quantiles(_sales(spark, base_dir))


def addon_spend_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.addon_spend_histogram(_sales(spark, base_dir), 50)


def customer_payment_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.customer_payment_map(_sales(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.customer_profile(_sales(spark, base_dir))


def preferred_payment_by_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.preferred_payment_by_count(_sales(spark, base_dir))


def preferred_payment_by_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.preferred_payment_by_turnover(_sales(spark, base_dir))


def payment_method_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.payment_method_share_by_month(_sales(spark, base_dir))


def explode_addons(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.explode_addons(_sales(spark, base_dir))


def addon_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.addon_frequency(_sales(spark, base_dir))


def build_sales_report(sales: DataFrame) -> DataFrame:
    """Every sales breakdown in one long table.

    Columns: ``report`` (breakdown name), ``key1``, ``key2`` (its group keys
    as text, null where unused), ``metric`` and ``value``.
    """

    def long(df: DataFrame, report: str, keys: list[str], metrics: list[str]) -> DataFrame:
        k1 = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
        k2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
        stacked = F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        )
        return df.select(
            F.lit(report).alias("report"), k1.alias("key1"), k2.alias("key2"), stacked.alias("m")
        ).select("report", "key1", "key2", "m.metric", "m.value")

    parts = [
        long(S.payment_method_summary(sales), "payment_method_summary", ["payment_method"], ["revenue", "orders", "avg_revenue"]),
        long(S.monthly_sales_by_payment(sales), "monthly_sales_by_payment", ["month", "payment_method"], ["revenue"]),
        long(S.revenue_by_shipping(sales), "revenue_by_shipping", ["shipping_type"], ["revenue"]),
        long(S.monthly_revenue_by_shipping(sales), "monthly_revenue_by_shipping", ["shipping_type", "month"], ["revenue"]),
        long(S.revenue_by_product(sales), "revenue_by_product", ["product_type"], ["revenue"]),
        long(S.quantity_by_product(sales), "quantity_by_product", ["product_type"], ["units"]),
        long(S.monthly_revenue_by_product(sales), "monthly_revenue_by_product", ["product_type", "month"], ["revenue"]),
        long(S.monthly_addon_revenue(sales), "monthly_addon_revenue", ["month"], ["addon_spend"]),
        long(S.quarterly_addon_revenue(sales), "quarterly_addon_revenue", ["quarter"], ["addon_spend"]),
        long(S.age_quartiles(sales), "age_quartiles", ["age"], ["age_quartile", "orders"]),
        long(S.spend_by_age_gender(sales), "spend_by_age_gender", ["age_quartile", "gender"], ["revenue"]),
        long(S.addon_by_age_gender(sales), "addon_by_age_gender", ["age_quartile", "gender"], ["addon_spend"]),
        long(S.top_customers(sales), "top_customers", ["customer_id"], ["revenue", "rank"]),
        long(S.addon_spend_stats(sales), "addon_spend_stats", [], ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(S.addon_spend_histogram(sales), "addon_spend_histogram", ["bin"], ["lo", "hi", "n"]),
        long(S.addon_frequency(sales), "addon_frequency", ["addon"], ["n"]),
        long(S.customer_total_spend(sales), "customer_total_spend", ["customer_id"], ["revenue"]),
        long(S.customer_addon_spend(sales), "customer_addon_spend", ["customer_id"], ["addon_spent"]),
        long(
            S.customer_payment_map(sales).select("customer_id", F.explode("spend_by_payment").alias("payment_method", "total_price")),
            "customer_payment_map", ["customer_id", "payment_method"], ["total_price"],
        ),
        long(S.preferred_payment_by_count(sales), "preferred_payment_by_count", ["customer_id", "payment_method"], ["orders"]),
        long(S.preferred_payment_by_turnover(sales), "preferred_payment_by_turnover", ["customer_id", "payment_method"], ["revenue"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepare the orders once, write them, and build every breakdown from the written table."""
    prepared_path = new_output_dir(spark, "sales_report") + "/prepared"
    _sales(spark, base_dir).write.mode("errorifexists").parquet(prepared_path)
    return build_sales_report(spark.read.parquet(prepared_path))
