"""Dates in formats that a table gives for each source, so that a new source needs a row and no code.

A format consists of parts: ``W`` is a full English weekday and ``M`` a full English month name, in any letter case;
``d`` and ``m`` are a day and a month of one or two digits; ``yyyy`` is a year and ``yy`` its last two digits (69-99 are
the 1900s). A blank stands for white space, and any other character for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.dates import MONTHS, WEEKDAYS
from tillpoint.functions.text import WS_CLASS

_PARTS = {
    "W": f"(?i:{'|'.join(WEEKDAYS)})",
    "M": f"((?i:{'|'.join(MONTHS)}))",
    "d": "([0-9]{1,2})",
    "m": "([0-9]{1,2})",
    "yyyy": "([0-9]{4})",
    "yy": "([0-9]{2})",
    " ": f"{WS_CLASS}+",
}
_FIELDS = ["M", "d", "m", "yyyy", "yy"]


def _compiled(fmt: Column) -> Column:
    """Struct of a format's regular expression and the fields that its groups hold, in order."""
    parts = F.regexp_extract_all(fmt, F.lit("(?s)yyyy|yy|."), F.lit(0))
    known = F.create_map(*[F.lit(x) for pair in _PARTS.items() for x in pair])
    regex = F.transform(parts, lambda p: F.coalesce(F.element_at(known, p), F.concat(F.lit(r"\Q"), p, F.lit(r"\E"))))
    return F.struct(
        F.concat(F.lit("(?U)^"), F.array_join(regex, ""), F.lit(r"\z")).alias("regex"),
        F.filter(parts, lambda p: p.isin(_FIELDS)).alias("fields"),
    )


def _parsed(text: Column, fmt: Column) -> Column:
    """The date that ``text`` holds in a compiled format, or null."""

    def field(name: str) -> Column:
        group = F.nullif(F.array_position(fmt["fields"], F.lit(name)).cast("int"), F.lit(0))
        return F.call_function("regexp_extract", text, fmt["regex"], group)

    short = field("yy").try_cast("int")
    year = F.coalesce(field("yyyy").try_cast("int"), F.when(short >= 69, short + 1900).otherwise(short + 2000))
    names = F.array(*[F.lit(m) for m in MONTHS])
    named = F.nullif(F.array_position(names, F.lower(field("M"))).cast("int"), F.lit(0))
    month = F.coalesce(named, field("m").try_cast("int"))
    zero = F.lit(0)
    date = F.try_make_timestamp_ntz(year, month, field("d").try_cast("int"), zero, zero, zero.cast("decimal(16,6)"))
    return F.when(year >= 1, date.cast("date"))


def normalize_dates_by_format(
    feed: DataFrame, formats: DataFrame, source: str = "source", text: str = "date_text"
) -> DataFrame:
    """Add ``pub_date`` to every row of ``feed``, by the formats that the table (source, format) has for its source.

    The whole text must fit. The date is null if the source has no format, the text is null or fits none, or there is
    no such day. If several formats of a source fit, the first in the order of their texts counts.
    """
    compiled = (
        formats.where("source is not null and format is not null")
        .groupBy(F.col("source").alias("_source"))
        .agg(F.array_sort(F.collect_set("format")).alias("_formats"))
        .withColumn("_formats", F.transform("_formats", _compiled))
    )
    dates = F.transform("_formats", lambda fmt: _parsed(F.col(text), fmt))
    joined = feed.join(compiled, F.col(source) == F.col("_source"), "left")
    return joined.withColumn("pub_date", F.get(F.filter(dates, lambda d: d.isNotNull()), F.lit(0))).drop("_source", "_formats")
