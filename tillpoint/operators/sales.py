"""Sales reporting over an order export.

Every report starts from :func:`prepare_sales`: completed orders only, the
payment method normalised, revenue (``total_spent``) and the month and
quarter of the purchase added. Reports are partial-then-final aggregates, so
a hot customer or method is combined map-side before any shuffle.

Null handling follows the reports' definition: sums skip nulls and are 0
when nothing was summed, and rows with a null group key are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.text import ustrip
from tillpoint.plans.ranking import exact_quantiles, quantile_edges, quantile_group
from tillpoint.session import stored

ORDER_COLUMNS = [
    "customer_id", "age", "gender", "loyalty_member", "product_type", "sku", "rating",
    "order_status", "payment_method", "total_price", "unit_price", "quantity",
    "purchase_date", "shipping_type", "addons_purchased", "addon_total",
]

COMPLETED = "Completed"
QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _sum0(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))


def normalize_payment_method(col: str | Column = "payment_method") -> Column:
    """Outer Unicode white space removed, then lower-cased."""
    return F.lower(ustrip(col))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Completed``; duplicates stay."""
    return orders.where(F.col("order_status") == F.lit(COMPLETED))


def with_total_spent(orders: DataFrame) -> DataFrame:
    """``total_spent`` = order price plus add-ons, null when either is null."""
    return orders.withColumn("total_spent", F.col("total_price") + F.col("addon_total"))


def with_periods(orders: DataFrame) -> DataFrame:
    """First day of the purchase month and of its calendar quarter."""
    return orders.withColumn("month", F.trunc("purchase_date", "month")).withColumn(
        "quarter", F.trunc("purchase_date", "quarter")
    )


def prepare_sales(orders: DataFrame) -> DataFrame:
    """The prepared order table every report uses."""
    return with_report_columns(completed_orders(orders.select(*ORDER_COLUMNS)))


def with_report_columns(orders: DataFrame) -> DataFrame:
    """Normalise the payment method; add the revenue, month and quarter."""
    named = orders.withColumn("payment_method", normalize_payment_method("payment_method"))
    return with_periods(with_total_spent(named))


def payment_method_summary(sales: DataFrame) -> DataFrame:
    """Revenue sum, order count and mean per payment method, largest sum first."""
    agg = (
        sales.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(_sum0("total_spent").alias("revenue"), F.count("total_spent").alias("orders"))
    )
    return agg.select(
        "payment_method",
        "revenue",
        "orders",
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).alias("avg_revenue"),
    ).orderBy(F.desc("revenue"), "payment_method")


def monthly_sales_by_payment(sales: DataFrame) -> DataFrame:
    """Revenue per month and payment method."""
    return (
        sales.where(F.col("payment_method").isNotNull())
        .groupBy("month", "payment_method")
        .agg(_sum0("total_spent").alias("revenue"))
    )


def _grouped_revenue(sales: DataFrame, keys: list[str], measure: str, alias: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return sales.where(cond).groupBy(*keys).agg(_sum0(measure).alias(alias))


def monthly_revenue_by_shipping(sales: DataFrame) -> DataFrame:
    """Revenue per shipping type (as written) and month, newest month first."""
    return _grouped_revenue(sales, ["shipping_type", "month"], "total_spent", "revenue").orderBy(
        F.desc("month"), "shipping_type"
    )


def revenue_by_shipping(sales: DataFrame) -> DataFrame:
    """Revenue per shipping type over the whole period."""
    return _grouped_revenue(sales, ["shipping_type"], "total_spent", "revenue")


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue per product type, largest first."""
    return _grouped_revenue(sales, ["product_type"], "total_spent", "revenue").orderBy(
        F.desc("revenue"), "product_type"
    )


def monthly_revenue_by_product(sales: DataFrame) -> DataFrame:
    """Revenue per product type and month."""
    return _grouped_revenue(sales, ["product_type", "month"], "total_spent", "revenue")


def quantity_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per product type, largest first."""
    return (
        sales.where(F.col("product_type").isNotNull())
        .groupBy("product_type")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
        .orderBy(F.desc("units"), "product_type")
    )


def monthly_addon_revenue(sales: DataFrame) -> DataFrame:
    """Add-on spend per month, newest first; months without orders are absent."""
    return _grouped_revenue(sales, ["month"], "addon_total", "addon_spend").orderBy(F.desc("month"))


def quarterly_addon_revenue(sales: DataFrame) -> DataFrame:
    """Add-on spend per calendar quarter, newest first."""
    return _grouped_revenue(sales, ["quarter"], "addon_total", "addon_spend").orderBy(
        F.desc("quarter")
    )


def customer_total_spend(sales: DataFrame) -> DataFrame:
    """Revenue per customer, add-ons included."""
    return _grouped_revenue(sales, ["customer_id"], "total_spent", "revenue")


def customer_addon_spend(sales: DataFrame) -> DataFrame:
    """Add-on spend per customer, largest first."""
    return _grouped_revenue(sales, ["customer_id"], "addon_total", "addon_spent").orderBy(
        F.desc("addon_spent"), "customer_id"
    )


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest revenue; ties go to the smaller id."""
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    top = customer_total_spend(sales).orderBy(F.desc("revenue"), "customer_id").limit(n)
    return top.select(
        "customer_id",
        "revenue",
        F.row_number().over(Window.orderBy(F.desc("revenue"), "customer_id")).alias("rank"),
    )


def revenue_by_customer_quantile(sales: DataFrame, q: int = 10, name: str = "decile") -> DataFrame:
    """Customers in ``q`` groups by exact quantiles of their revenue, and what each group brings.

    Per group: the edges ``lo`` (exclusive, but for the first) and ``hi``, ``customers``, ``revenue`` and its share of all
    revenue (null if there is none). Groups without customers are listed; equal edges fail; no orders give no rows.
    """
    spending = stored(customer_total_spend(sales), "customer_revenue")
    edges = quantile_edges(spending, "revenue", q)
    if len(set(edges)) < len(edges):
        raise ValueError(f"revenue quantiles are not distinct: {edges}")
    spark = sales.sparkSession
    groups = spark.createDataFrame([(k, edges[k - 1], edges[k]) for k in range(1, len(edges))], f"{name} int, lo double, hi double")
    if not edges:
        return groups.selectExpr("*", "0L as customers", "0D as revenue", "0D as revenue_share")
    sums = spending.groupBy(quantile_group("revenue", edges).alias(name)).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    total = spending.agg(F.sum("revenue")).first()[0]
    revenue = F.coalesce("revenue", F.lit(0.0))
    return groups.join(sums, name, "left").select(
        name, "lo", "hi", F.coalesce("customers", F.lit(0)).alias("customers"), revenue.alias("revenue"),
        (revenue / F.lit(total) if total else F.lit(None).cast("double")).alias("revenue_share"),
    )


# ---------------------------------------------------------------- age quartiles


def age_quartile_edges(sales: DataFrame) -> Column:
    """Scalar subquery: the five exact quartile edges of age over order rows.

    Ages have few distinct values, so Spark's exact ``percentile`` buffer
    (one entry per distinct age) stays small. Equal edges fail the job.
    """
    edges = F.percentile(F.col("age"), F.array(*[F.lit(p) for p in QUARTILE_PROBS]))
    checked = F.when(
        F.size(F.array_distinct(edges)) < F.lit(len(QUARTILE_PROBS)),
        F.raise_error(F.concat(F.lit("age quartile edges are not distinct: "), edges.cast("string"))),
    ).otherwise(edges)
    return sales.where(F.col("age").isNotNull()).select(checked.alias("edges")).scalar()


def with_age_quartile(sales: DataFrame, edges: Column | None = None) -> DataFrame:
    """Add ``age_quartile`` 1-4: edge[k-1] < age <= edge[k], the minimum in quartile 1."""
    e = age_quartile_edges(sales) if edges is None else edges
    age = F.col("age").cast("double")
    q = (
        F.lit(1)
        + (age > e[1]).cast("int")
        + (age > e[2]).cast("int")
        + (age > e[3]).cast("int")
    )
    return sales.withColumn("age_quartile", F.when(F.col("age").isNotNull(), q))


def age_quartiles(sales: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per distinct age with its quartile and its number of order rows.

    With four ``labels`` an ``age_group`` column names each quartile.
    """
    out = (
        with_age_quartile(sales)
        .where(F.col("age").isNotNull())
        .groupBy("age", "age_quartile")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    if labels is not None:
        if len(labels) != 4:
            raise ValueError("labels must name the four quartiles")
        out = out.withColumn("age_group", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("age_quartile")))
    return out


def _by_age_gender(sales: DataFrame, measure: str, alias: str) -> DataFrame:
    genders = sales.where(F.col("gender").isNotNull()).select("gender").distinct()
    grid = genders.select(
        F.explode(F.sequence(F.lit(1), F.lit(4))).alias("age_quartile"), "gender"
    )
    sums = (
        with_age_quartile(sales)
        .where(F.col("age").isNotNull() & F.col("gender").isNotNull())
        .groupBy("age_quartile", "gender")
        .agg(_sum0(measure).alias(alias))
    )
    return grid.join(sums, ["age_quartile", "gender"], "left").select(
        "age_quartile", "gender", F.coalesce(F.col(alias), F.lit(0.0)).alias(alias)
    )


def spend_by_age_gender(sales: DataFrame) -> DataFrame:
    """Revenue per age quartile and gender, every pair listed, 0 when empty."""
    return _by_age_gender(sales, "total_spent", "revenue")


def addon_by_age_gender(sales: DataFrame) -> DataFrame:
    """Add-on spend per age quartile and gender, every pair listed, 0 when empty."""
    return _by_age_gender(sales, "addon_total", "addon_spend")


# ------------------------------------------------------- add-on spend analysis


def addon_spend_stats(sales: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of per-customer add-on spend."""
    spend = customer_addon_spend(sales).select("addon_spent")
    moments = spend.agg(
        F.count("addon_spent").alias("n"),
        F.avg("addon_spent").alias("mean"),
        F.stddev_samp("addon_spent").alias("std"),
        F.min("addon_spent").alias("min"),
        F.max("addon_spent").alias("max"),
    )
    q = exact_quantiles(spend, "addon_spent", [0.25, 0.5, 0.75])
    qrow = q.agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("p75"),
    )
    return moments.select(
        "n", "mean", "std", "min",
        qrow.select("p25").scalar().alias("p25"),
        qrow.select("p50").scalar().alias("p50"),
        qrow.select("p75").scalar().alias("p75"),
        "max",
    )


def approx_addon_spend_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of per-customer add-on spend from a bounded-memory sketch.

    The rank error is at most about 1/accuracy of the number of values.
    """
    probs = [0.25, 0.5, 0.75]
    spend = customer_addon_spend(sales).select("addon_spent")
    est = spend.select(
        F.percentile_approx("addon_spent", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")
    )
    return est.select(
        F.posexplode(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))
        )
    ).select(F.col("col.p").alias("p"), F.col("col.value").alias("value")).where(
        F.col("value").isNotNull()
    )


def addon_spend_histogram(sales: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of positive per-customer add-on spend.

    Bins are closed on the left, the last also on the right; empty bins
    count 0; equal minimum and maximum widen the range by 0.5 each way.
    """
    values = customer_addon_spend(sales).where(F.col("addon_spent") > 0).select(
        F.col("addon_spent").alias("v")
    )
    stats = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo0"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi0"),
    ).where(F.col("lo0").isNotNull())
    stats = stats.withColumn("w", (F.col("hi0") - F.col("lo0")) / F.lit(bins))
    lo0 = stats.select("lo0").scalar()
    w = stats.select("w").scalar()
    nb = F.lit(bins)

    def lo_edge(b: Column) -> Column:
        return lo0 + (b - F.lit(1)) * w

    def hi_edge(b: Column) -> Column:
        return lo0 + b * w

    guess = F.least(F.greatest(F.floor((F.col("v") - lo0) / w).cast("int") + 1, F.lit(1)), nb)
    # Move the guess by one bin where floating-point rounding disagrees with
    # the edges as the report defines them (lo <= v < hi).
    fixed = (
        F.when(F.col("v") < lo_edge(guess), guess - 1)
        .when((F.col("v") >= hi_edge(guess)) & (guess < nb), guess + 1)
        .otherwise(guess)
    )
    counts = values.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select(F.explode(F.sequence(F.lit(1), nb)).alias("bin"), "lo0", "w").select(
        "bin",
        (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
        (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
    )
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lo", "hi",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


# ------------------------------------------------------------ payment methods


def _customer_method_sums(sales: DataFrame) -> DataFrame:
    return sales.groupBy("customer_id", "payment_method").agg(
        F.sum("total_price").alias("tp"),
        F.sum("addon_total").alias("at"),
        F.sum("total_spent").alias("rev"),
        F.count(F.lit(1)).alias("n"),
    )


def _method_map(tp: str = "tp") -> Column:
    entries = F.collect_list(
        F.when(
            F.col("payment_method").isNotNull(),
            F.struct(F.col("payment_method").alias("key"), F.coalesce(F.col(tp), F.lit(0.0)).alias("value")),
        )
    )
    return F.map_from_entries(F.array_sort(entries))


def customer_payment_map(sales: DataFrame) -> DataFrame:
    """Per customer, a map from payment method to summed order price (add-ons excluded)."""
    return (
        _customer_method_sums(sales)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_method_map().alias("spend_by_payment"))
    )


def customer_profile(sales: DataFrame) -> DataFrame:
    """Per customer: summed order price, summed add-on spend and the per-method price map."""
    return (
        _customer_method_sums(sales)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            _sum0("tp").alias("total_price"),
            _sum0("at").alias("addon_total"),
            _method_map().alias("spend_by_payment"),
        )
    )


def _preferred(sales: DataFrame, measure: str, alias: str) -> DataFrame:
    sums = (
        _customer_method_sums(sales)
        .where(F.col("payment_method").isNotNull() & F.col("customer_id").isNotNull())
        .withColumn("rev", F.coalesce(F.col("rev"), F.lit(0.0)))
    )
    w = Window.partitionBy("customer_id").orderBy(F.desc(measure), F.asc("payment_method"))
    return (
        sums.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") == 1)
        .select("customer_id", "payment_method", F.col(measure).alias(alias))
    )


def preferred_payment_method(sales: DataFrame, by: str = "count") -> DataFrame:
    """Each customer's preferred method ``by`` order ``count`` or by ``turnover``."""
    if by == "count":
        return preferred_payment_by_count(sales)
    if by == "turnover":
        return preferred_payment_by_turnover(sales)
    raise ValueError("by must be 'count' or 'turnover'")


def preferred_payment_by_count(sales: DataFrame) -> DataFrame:
    """Each customer's most used payment method; ties go to the first by code points."""
    return _preferred(sales, "n", "orders")


def preferred_payment_by_turnover(sales: DataFrame) -> DataFrame:
    """Each customer's payment method carrying most revenue; ties by code points."""
    return _preferred(sales, "rev", "revenue")


# ------------------------------------------------------------------- add-ons


def addon_items(col: str | Column = "addons_purchased") -> Column:
    """The add-on list split at commas, items stripped, empty items dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(F.split(c, ","), lambda x: ustrip(x)), lambda x: x != F.lit(""))


def explode_addons(sales: DataFrame) -> DataFrame:
    """One row per add-on item of each order; repeats stay, null lists give none."""
    return sales.select(
        "customer_id", "purchase_date", F.explode(addon_items()).alias("addon")
    )


def addon_frequency(sales: DataFrame) -> DataFrame:
    """Occurrences of each add-on item, most frequent first."""
    return (
        explode_addons(sales)
        .groupBy("addon")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "addon")
    )


def payment_method_share_by_month(sales: DataFrame) -> DataFrame:
    """Each payment method's share of the month's revenue.

    ``revenue`` per (month, method) as in :func:`monthly_sales_by_payment`;
    ``share`` = revenue / the month's revenue over all methods, null when
    the month's revenue is 0. The window runs over the small per-month
    aggregate, partitioned by month.
    """
    monthly = monthly_sales_by_payment(sales)
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.when(total != 0, F.col("revenue") / total))
