"""Visit-to-purchase funnel.

Inputs are two logs of ``(line_no, line)`` rows: a JSON-lines purchase log
whose first line is a header, and a two-field CSV visit log. A buyer's
category is the one on their last valid purchase line; each visit by a
buyer is tagged with it. Invalid lines are returned with a reason instead of
stopping the job.

Scale notes: the purchase lookup is reduced to one row per buyer before it
meets the visits, so repeat buyers never multiply visits. The lookup is
written to a table first: Spark then knows its size, broadcasts it only under
the broadcast threshold. Visits of a very busy visitor aren't shuffled: they
meet that visitor's category in the tasks that read them. Reports per source
count each visitor's visits before the join, so a busy visitor is a few rows
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillpoint.functions.text import ustrip
from tillpoint.session import stored

#: Visitors with more visits are joined apart from the others.
BUSY_VISITS = 100_000


def _without_first_line(log: DataFrame, order_col: str = "line_no") -> DataFrame:
    """The log without its header. In logs read from files, whose order begins with the file, every file has one."""
    order = log.schema[order_col].dataType
    if isinstance(order, StructType) and "file" in order.names:
        # The first line of each block comes from a hash aggregate; only these few lines are sorted.
        *outer, last = [F.col(order_col)[name].alias(name) for name in order.names]
        firsts = log.groupBy(*outer).agg(F.min(last).alias(order.names[-1]))
        headers = firsts.groupBy("file").agg(F.min(F.struct(*order.names)).alias(order_col)).select(order_col)
        return log.join(headers, order_col, "left_anti")
    first = log.select(F.min(order_col)).scalar()
    return log.where(F.col(order_col) > first)


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def single_json_value(text: Column) -> Column:
    """The text parsed as exactly one JSON value (outer white space allowed), else null.

    Spark's parser stops after the first complete value and ignores what
    follows. Parsing the text once as an array element and once as an
    object member rejects any trailing content: an unmatched closing
    bracket or brace ends one of the two wrappers early and breaks the other.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), F.try_variant_get(as_member, "$.v", "variant"))


def parse_purchase_lines(purchases: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Every non-header purchase line with ``user_id``, ``category`` and ``reason``.

    ``reason`` is null for a usable line, else ``malformed_json`` (not one
    JSON object, outer white space aside), ``missing_user_id`` or
    ``missing_category`` (absent, null or not a string). Values are kept
    exactly as written.
    """
    v = single_json_value(F.col("line"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    reason = (
        F.when(~is_object, F.lit("malformed_json"))
        .when(F.coalesce(_json_type(v, "$.user_id") != F.lit("STRING"), F.lit(True)), F.lit("missing_user_id"))
        .when(F.coalesce(_json_type(v, "$.category") != F.lit("STRING"), F.lit(True)), F.lit("missing_category"))
    )
    return _without_first_line(purchases, order_col).select(
        F.col(order_col).alias("line_no"),
        F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(v, "$.category", "string").alias("category"),
        reason.alias("reason"),
    )


def latest_purchase(purchases: DataFrame, order_col: str = "line_no") -> DataFrame:
    """One row per buyer: the category of their valid purchase line with the largest order."""
    valid = parse_purchase_lines(purchases, order_col).where(F.col("reason").isNull())
    return valid.groupBy("user_id").agg(
        F.max_by("category", "line_no").alias("category")
    )


def parse_visit_lines(visits: DataFrame, order_col: str = "line_no", keep_line: bool = False) -> DataFrame:
    """Every visit line split into ``user_id`` and ``source``, with ``reason``.

    The line is stripped of outer Unicode white space and split at every
    comma; fields are not trimmed. Anything but exactly two fields is
    ``wrong_field_count`` (an empty line has one field). ``keep_line`` adds
    the text of these lines as ``line``, null for good ones.
    """
    fields = F.split(ustrip(F.col("line")), ",", -1)
    ok = F.size(fields) == F.lit(2)
    return visits.select(
        F.col(order_col).alias("line_no"),
        *([F.when(~ok, F.col("line")).alias("line")] if keep_line else []),
        F.when(ok, fields[0]).alias("user_id"),
        F.when(ok, fields[1]).alias("source"),
        F.when(~ok, F.lit("wrong_field_count")).alias("reason"),
    )


def valid_visits(visits: DataFrame, order_col: str = "line_no") -> DataFrame:
    return parse_visit_lines(visits, order_col).where(F.col("reason").isNull()).drop("reason")


def tag_visits(visits: DataFrame, latest: DataFrame) -> DataFrame:
    """Inner join of parsed visits to the purchase lookup on the exact user id.

    The categories of busy visitors go to every task, so that no task gets all visits of one. Visits are read more than
    once and should be stored or cached.
    """
    busy = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_VISITS).select("user_id")
    busy = F.broadcast(stored(busy.join(latest.withColumn("buys", F.lit(True)), "user_id", "left"), "busy_visitors"))
    of_busy = visits.join(busy.where("buys"), "user_id")
    of_others = visits.join(busy, "user_id", "left_anti").join(latest, "user_id")
    columns = ["line_no", "user_id", "source", "category"]
    return of_busy.select(*columns).unionByName(of_others.select(*columns))


def purchase_funnel(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each valid visit by a buyer with the buyer's last category; repeat visits repeat."""
    return tag_visits(stored(valid_visits(visits), "valid_visits"), stored(latest_purchase(purchases), "latest_purchase"))


def _visits_per_visitor(visits: DataFrame) -> DataFrame:
    """``user_id``, ``source`` and ``n``: how often the visitor came from there."""
    return visits.groupBy("user_id", "source").agg(F.count(F.lit(1)).alias("n"))


def funnel_rejected_lines(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Lines the funnel cannot use: ``log`` (purchase or visit), ``line_no``, ``reason``."""
    p = parse_purchase_lines(purchases).where(F.col("reason").isNotNull()).select(
        F.lit("purchase").alias("log"), "line_no", "reason"
    )
    v = parse_visit_lines(visits).where(F.col("reason").isNotNull()).select(
        F.lit("visit").alias("log"), "line_no", "reason"
    )
    return p.unionByName(v)


def funnel_source_category_counts(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Funnel visits and distinct visiting buyers per (source, category)."""
    return (
        _visits_per_visitor(valid_visits(visits))
        .join(latest_purchase(purchases), "user_id")
        .groupBy("source", "category")
        .agg(F.sum("n").alias("visits"), F.count(F.lit(1)).alias("buyers"))
    )


def buyer_share_by_source(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Visits per source and the share made by users who bought something."""
    body = valid_visits(_without_first_line(visits))
    buyers = latest_purchase(purchases).select("user_id", F.lit(1).alias("_buyer"))
    return (
        _visits_per_visitor(body)
        .join(buyers, "user_id", "left")
        .groupBy("source")
        .agg(
            F.sum("n").alias("visits"),
            F.coalesce(F.sum(F.col("n") * F.col("_buyer")), F.lit(0)).cast("bigint").alias("buyer_visits"),
        )
        .withColumn("buyer_share", F.col("buyer_visits") / F.col("visits"))
    )


def approx_distinct_visitors_by_source(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact visits and a HyperLogLog++ estimate of distinct visitors per source.

    ``rsd`` is the relative standard deviation of the estimate; the default
    keeps the error far inside 5% while the sketch stays a few kilobytes.
    """
    body = valid_visits(_without_first_line(visits))
    return body.groupBy("source").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("visitors"),
    )
