"""Customer retention by the month of the first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.sales import completed_orders


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month have completed orders in that and later months.

    Each customer's distinct months are gathered first, so that a busy customer is reduced before the only large
    shuffle. Orders without a customer or a date are left out.
    """
    active = completed_orders(orders).where("customer_id is not null and purchase_date is not null")
    months = active.groupBy("customer_id").agg(F.collect_set(F.trunc("purchase_date", "month")).alias("months"))
    per_month = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # Every customer of a cohort has an order in its first month, which therefore has the most.
    all_customers = F.max("customers").over(Window.partitionBy("cohort_month"))
    return per_month.withColumn("retention", F.col("customers") / all_customers)
