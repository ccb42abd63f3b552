"""Add-ons that are bought together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.sales import addon_items
from tillpoint.session import stored

LEAST_SUPPORT = 0.01


def addons_bought_together(sales: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """Sets of two or more add-ons that at least this share of all orders with add-ons contain.

    Per set: ``addons`` (names in order, joined by commas), ``size``, ``orders``, ``support`` and ``lift``, the support
    compared with that of independent add-ons. Repeats within an order count once. Spark's FP-growth counts the sets
    exactly, in groups of orders that share an add-on.
    """
    baskets = sales.select(F.array_distinct(addon_items()).alias("items")).where(F.size("items") > 0)
    baskets = stored(baskets, "baskets")
    n = baskets.count()
    if n == 0:
        return sales.sparkSession.createDataFrame([], "addons string, size int, orders bigint, support double, lift double")
    share = Fraction(str(least_support))
    # FP-growth rounds its threshold as a floating-point number, so it gets a lower one and the exact test follows.
    sets = FPGrowth(itemsCol="items", minSupport=least_support * (1 - 1e-9)).fit(baskets).freqItemsets
    sets = stored(sets.where(F.col("freq") * share.denominator >= share.numerator * n), "item_sets")
    # Add-ons with this support: a basket holds only so many, so few of them reach it.
    single = sets.where(F.size("items") == 1).select(F.map_from_entries(F.collect_list(F.struct(F.get("items", F.lit(0)), "freq"))).alias("of")).first()[0]
    alone = F.create_map(*[F.lit(x) for item, freq in single.items() for x in (item, freq / n)]) if single else None
    several = sets.where(F.size("items") > 1)
    independent = F.aggregate("items", F.lit(1.0), lambda p, item: p * F.element_at(alone, item)) if single else F.lit(1.0)
    support = F.col("freq") / F.lit(n)
    return several.select(
        F.array_join(F.array_sort("items"), ",").alias("addons"), F.size("items").alias("size"),
        F.col("freq").alias("orders"), support.alias("support"), (support / independent).alias("lift"),
    )
