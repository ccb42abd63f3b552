"""The order export as CSV: columns bound by header name and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_TYPES = {
    "customer_id": "bigint", "age": "int", "gender": "string", "loyalty_member": "string",
    "product_type": "string", "sku": "string", "rating": "int", "order_status": "string",
    "payment_method": "string", "total_price": "double", "unit_price": "double",
    "quantity": "int", "purchase_date": "date", "shipping_type": "string",
    "addons_purchased": "string", "addon_total": "double",
}


def read_orders_csv(spark: SparkSession, path: str, order_status: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read an order export CSV with a header in any column order.

    The header names select the columns, so their order in the file does
    not matter. ``purchase_date`` must be ``yyyy-MM-dd``; a value that does
    not parse fails the job. ``order_status`` keeps the orders of that status,
    after the dates of all orders were checked; a filter added later may hide
    bad dates, since Spark drops rows as early as it can. Quoted values may hold
    line breaks; one task then reads a whole file, so give a large export as a folder
    of several files, each with the header. Turn ``multi_line`` off only for
    files known to have none: Spark then splits large files, but cuts such orders.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("enforceSchema", False)
        .csv(path)
    )
    missing = [c for c in ORDER_TYPES if c not in raw.columns]
    if missing:
        raise ValueError(f"order export lacks columns: {missing}")
    text, date = F.col("purchase_date"), F.try_to_date("purchase_date", "yyyy-MM-dd")
    fails = F.raise_error(F.concat(F.lit("purchase_date does not parse: "), text)).cast("boolean")
    wanted = F.lit(True) if order_status is None else F.col("order_status") == F.lit(order_status)
    checked = raw.where(F.when(text.isNotNull() & date.isNull(), fails).otherwise(wanted))
    return checked.select(*[(date if c == "purchase_date" else F.col(c)).cast(kind).alias(c) for c, kind in ORDER_TYPES.items()])
