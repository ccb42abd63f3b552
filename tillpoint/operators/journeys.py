"""Site visits and purchases with their times: sessions, and the traffic sources that lead to purchases.

User ids compare exactly. Rows without a user or a time take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.plans.carrying import latest_before, running_max
from tillpoint.session import stored

SESSION_GAP_MINUTES = 30


def _timed(events: DataFrame) -> DataFrame:
    return events.where("user_id is not null and ts is not null")


def purchase_source_attribution(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Credit every purchase to the source of the buyer's last visit up to that moment.

    Of several visits at one time, the one with the largest ``visit_id`` counts. Purchases without an earlier visit keep
    their row, with a null visit. The source is that of the credited visit, even if it is null.
    """
    bought = _timed(purchases).select("purchase_id", "user_id", "category", "ts")
    credited = latest_before(bought, _timed(visits), "user_id", "ts", "visit_id", ["source"], "visit")
    return credited.select(
        "purchase_id", "user_id", "category", F.col("ts").alias("purchased_at"),
        "visit.visit_id", F.col("visit.ts").alias("visited_at"), "visit.source",
    )


def sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's visits as sessions: a visit more than ``gap_minutes`` after the one before starts a new one.

    ``source`` is that of the session's first visit (of several at one time, the smallest ``visit_id``), perhaps null.
    """
    timed = _timed(visits).select("visit_id", "user_id", "source", "ts")
    day = F.to_date("ts")
    after = running_max(timed, ["user_id"], day, ["ts", "visit_id"], F.col("ts"), "previous", with_current=False)
    starts = F.col("previous").isNull() | (F.col("ts") > F.col("previous") + F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = stored(after.select("visit_id", "user_id", "source", "ts", F.when(starts, F.col("ts")).alias("start")), "session_starts")
    within = running_max(marked, ["user_id"], day, ["ts", "visit_id"], F.col("start"), "session_start")
    return within.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("visits"),
        F.min(F.struct("ts", "visit_id", "source"))["source"].alias("source"),
    )


def session_funnel(visits: DataFrame, purchases: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions tagged with the user's last purchase before their start, however old; null if there is none.

    Purchases without a category don't count. Of several at one time, the one with the largest ``purchase_id`` does.
    """
    grouped = stored(sessions(visits, gap_minutes).withColumn("ts", F.col("session_start")), "sessions")
    bought = _timed(purchases).where("category is not null")
    tagged = latest_before(grouped, bought, "user_id", "ts", "purchase_id", ["category"], "purchase", same_time=False)
    return tagged.select(
        "user_id", "session_start", "session_end", "visits", "source", "purchase.category", F.col("purchase.ts").alias("purchased_at")
    )


def purchase_paths(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Which sequences of sources lead to checkouts: ``path``, ``checkouts``, ``purchases`` and ``buyers``.

    A user's purchases at one time form a checkout. Its path names the sources of the visits since the checkout before,
    joined by `` > ``; a source that follows itself is named once, and visits without a source don't count. Without visits
    the path is empty. A path is one text, so its visits are put together in one task; a user's paths aren't.
    """
    checkouts = stored(_timed(purchases).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("purchases")), "checkouts")
    steps = _timed(visits).where("source is not null").select("user_id", "ts", "visit_id", "source")

    def after_checkout(rows: DataFrame) -> DataFrame:
        """``rows`` with ``since``, the time of the user's last checkout before them."""
        found = latest_before(rows, checkouts, "user_id", "ts", "purchases", [], "last", same_time=False)
        return found.withColumn("since", F.col("last.ts")).drop("last")

    # A visit leads to the checkout that has the same checkout before it.
    each = after_checkout(checkouts).alias("c")
    way = after_checkout(steps).select("user_id", "since", F.struct("ts", "visit_id", "source").alias("step")).alias("v")
    same = (F.col("c.user_id") == F.col("v.user_id")) & F.col("c.since").eqNullSafe(F.col("v.since")) & (F.col("v.step.ts") <= F.col("c.ts"))
    ordered = each.join(way, same, "left").groupBy("c.user_id", "c.ts", "c.purchases").agg(F.sort_array(F.collect_list("v.step")).alias("steps"))
    sources = ordered.select("user_id", "purchases", F.transform("steps", lambda s: s["source"]).alias("sources"))
    changes = F.filter("sources", lambda x, i: (i == 0) | (x != F.get("sources", i - 1)))
    return sources.groupBy(F.array_join(changes, " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("checkouts"), F.sum("purchases").alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )
