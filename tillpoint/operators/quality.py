"""Data-quality jobs: publisher dates, date ranges, plates and repeated words.

Each is a per-row column expression over the whole table, or an aggregate
over it; none leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.dates import parse_iso_date, parse_publisher_date
from tillpoint.functions.plates import latin_to_plate_letters, plate_parts
from tillpoint.functions.text import collapse_repeated_words as _collapse
from tillpoint.plans.carrying import running_max
from tillpoint.session import stored


def normalize_publisher_dates(feed: DataFrame, source: str = "source", text: str = "date_text") -> DataFrame:
    """Add ``pub_date`` from each publisher's own format; null when unknown or unparsable."""
    return feed.withColumn("pub_date", parse_publisher_date(source, text))


def valid_periods(periods: DataFrame, key: str = "period_id", start: str = "start_date",
                  end: str = "end_date") -> DataFrame:
    """Periods whose two ends are real ``yyyy-M-d`` dates with start <= end, as ``key, s, e``."""
    return (
        periods.select(
            F.col(key).alias(key),
            parse_iso_date(start).alias("s"),
            parse_iso_date(end).alias("e"),
        )
        .where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    )


def expand_date_ranges(periods: DataFrame, key: str = "period_id", start: str = "start_date",
                       end: str = "end_date") -> DataFrame:
    """One row per period and day, both ends included: ``key, day``."""
    return valid_periods(periods, key, start, end).select(
        key, F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def period_day_coverage(periods: DataFrame) -> DataFrame:
    """Number of valid periods covering each day, by a difference array.

    Each period adds +1 on its start and -1 on the day after its end; the
    per-day sums are aggregated map-side, so the only ordered step runs over
    distinct change days (bounded by the calendar, not by the data), and
    each segment between change days is expanded once.
    """
    v = valid_periods(periods)
    deltas = (
        v.select(F.col("s").alias("day"), F.lit(1).alias("d"))
        .unionByName(v.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("d")))
        .groupBy("day")
        .agg(F.sum("d").alias("d"))
    )
    w = Window.orderBy("day")
    segments = deltas.select(
        "day",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("periods"),
        F.lead("day").over(w).alias("next_day"),
    ).where((F.col("periods") > 0) & F.col("next_day").isNotNull())
    return segments.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1), F.expr("INTERVAL 1 DAY"))).alias("day"),
        F.col("periods").cast("bigint").alias("periods"),
    )


def merged_periods(periods: DataFrame) -> DataFrame:
    """The fewest periods that cover the same days: ``start_day``, ``end_day``, ``days`` and the ``periods`` within.

    Periods that share a day or follow each other without a gap are merged. Only days on which a period starts or has
    just ended are ordered in one task; their number is bounded by the calendar, not by the data.
    """
    v = valid_periods(periods)
    changes = (
        v.select(F.col("s").alias("day"), F.lit(1).alias("change"))
        .unionByName(v.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("change")))
        .groupBy("day")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starting"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    covered = changes.withColumn("after", F.sum("change").over(so_far))
    opens = (F.col("after") > 0) & (F.col("after") == F.col("change"))
    runs = covered.withColumn("run", F.count_if(opens).over(so_far)).groupBy("run").agg(
        F.min("day").alias("start_day"), F.date_sub(F.max("day"), 1).alias("end_day"), F.sum("starting").alias("periods")
    )
    days = (F.date_diff("end_day", "start_day") + 1).cast("bigint")
    return runs.select("start_day", "end_day", days.alias("days"), "periods")


def validate_plates(vehicles: DataFrame, col: str = "plate") -> DataFrame:
    """Add validity, the six-character number and the numeric region of each plate."""
    p = plate_parts(col)
    return vehicles.select(
        "*", p["is_valid"].alias("is_valid"), p["plate_number"].alias("plate_number"), p["region"].alias("region"),
    )


def _valid_plates(vehicles: DataFrame) -> DataFrame:
    p = plate_parts("plate")
    return vehicles.select("vehicle_id", p.alias("p")).where(F.col("p.is_valid")).select(
        "vehicle_id", F.col("p.normalized").alias("plate"), F.col("p.region").alias("region")
    )


def valid_plates_by_region(vehicles: DataFrame) -> DataFrame:
    """Vehicles with a valid plate and distinct valid plates per region."""
    return _valid_plates(vehicles).groupBy("region").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_distinct("plate").alias("plates")
    )


def shared_plates(vehicles: DataFrame) -> DataFrame:
    """Valid plates registered under two or more vehicle ids."""
    return (
        _valid_plates(vehicles)
        .groupBy("plate")
        .agg(F.count_distinct("vehicle_id").alias("vehicles"), F.min("vehicle_id").alias("first_vehicle_id"))
        .where(F.col("vehicles") >= 2)
    )


def plate_region_changes(registrations: DataFrame) -> DataFrame:
    """Registrations of a car under the same plate number as before, but in another region.

    Per car and number, registrations follow each other by date, then id. Rows without a car, a date or a valid plate
    take no part.
    """
    known = registrations.where("car_id is not null and registered_on is not null").withColumn("p", plate_parts("plate"))
    valid = known.where("p.is_valid").select("registration_id", "car_id", "p.plate_number", "registered_on", "p.region")
    valid = stored(valid, "valid_registrations")
    this = F.struct("registered_on", "registration_id", "region")
    order = ["registered_on", "registration_id"]
    compared = running_max(valid, ["car_id", "plate_number"], F.year("registered_on"), order, this, "before", with_current=False)
    return compared.where(F.col("region") != F.col("before.region")).select(
        "registration_id", "car_id", "plate_number", F.col("registered_on").alias("changed_on"),
        F.col("before.region").alias("old_region"), F.col("region").alias("new_region"),
    )


def repaired_plates(vehicles: DataFrame) -> DataFrame:
    """Invalid plates that are valid once their Latin look-alike letters are replaced by the plate's own.

    ``same_plate`` is the number of other vehicles whose plate, as typed or repaired, is the same text.
    """
    typed = vehicles.select("vehicle_id", "plate", plate_parts("plate").alias("typed"))
    repaired = typed.withColumn("fixed", plate_parts(latin_to_plate_letters(F.col("typed.normalized"))))
    valid = repaired.where("typed.is_valid or fixed.is_valid").select(
        "vehicle_id", "plate", (~F.col("typed.is_valid")).alias("was_repaired"),
        F.when(F.col("typed.is_valid"), F.col("typed")).otherwise(F.col("fixed")).alias("p"),
    )
    valid = stored(valid, "plates")
    sharing = valid.groupBy(F.col("p.normalized").alias("text")).agg(F.count_distinct("vehicle_id").alias("vehicles"))
    return valid.where("was_repaired").join(sharing, F.col("p.normalized") == F.col("text")).select(
        "vehicle_id", "plate", F.col("text").alias("repaired_plate"), "p.plate_number", "p.region", (F.col("vehicles") - 1).alias("same_plate")
    )


def collapse_repeated_words(notes: DataFrame, col: str = "text") -> DataFrame:
    """Add ``clean_text``: each run of a repeated word (ignoring case) reduced to its first spelling."""
    return notes.withColumn("clean_text", _collapse(col))
