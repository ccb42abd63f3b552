"""Date and timestamp parsing with exact, whole-text format rules.

Spark's pattern parser accepts wider fields than these formats allow (for
example ``yyyy`` takes up to ten digits), so each format is matched as a
regular expression first and the fields are assembled with
``try_make_timestamp_ntz``, which yields null for impossible dates and times.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.functions.text import WS_CLASS

# The four transaction formats, tried in order: 1 yyyy-M-d H:m:s,
# 2 yyyy-M-d H:m, 3 d/M/yyyy H:m, 4 d/M/yyyy H:m:s. Fields other than the
# year have one or two digits. The dash and slash families are told apart by
# one shape check each, and the seconds field by the number of fields.
TRANSACTION_FORMATS = ["yyyy-M-d H:m:s", "yyyy-M-d H:m", "d/M/yyyy H:m", "d/M/yyyy H:m:s"]
_DASH_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z"
_SLASH_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z"

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _field(text: Column, regex: str, idx: int) -> Column:
    return F.regexp_extract(text, regex, idx).cast("int")


def parse_transaction_timestamp(col: str | Column) -> Column:
    """Struct ``(ts TIMESTAMP_NTZ, matched_format INT)`` of the first fitting format.

    The text is not stripped; both fields are null when nothing fits.
    Impossible dates and times (month 13, 30 February, hour 24) fit nothing.
    """
    text = _c(col)
    dash = text.rlike(_DASH_SHAPE)
    slash = text.rlike(_SLASH_SHAPE)
    parts = F.split(text, "[-/ :]")
    n = F.size(parts)
    year = F.when(dash, parts[0]).otherwise(parts[2]).cast("int")
    day = F.when(dash, parts[2]).otherwise(parts[0]).cast("int")
    second = F.when(n == 6, parts[5]).otherwise(F.lit("0")).cast("decimal(16,6)")
    # make_timestamp reads second 60 as the next minute and accepts year 0;
    # here both are impossible.
    ts = F.when(
        (dash | slash) & (second < 60) & (year >= 1),
        F.try_make_timestamp_ntz(year, parts[1].cast("int"), day, parts[3].cast("int"), parts[4].cast("int"), second),
    )
    fmt = F.when(
        ts.isNotNull(),
        F.when(dash, F.when(n == 6, F.lit(1)).otherwise(F.lit(2))).otherwise(F.when(n == 5, F.lit(3)).otherwise(F.lit(4))),
    )
    return F.struct(ts.alias("ts"), fmt.alias("matched_format"))


#: Fields of a format, with the digits that each may have.
_FIELDS = {"yyyy": "[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}", "H": "[0-9]{1,2}", "m": "[0-9]{1,2}", "s": "[0-9]{1,2}"}


def parse_timestamp(col: str | Column, formats: Sequence[str]) -> Column:
    """Struct ``(ts TIMESTAMP_NTZ, matched_format INT)`` of the first of ``formats`` that the whole text fits.

    Formats consist of yyyy, M, d, H, m and s, each at most once and the first three always, and other characters, which
    stand for themselves. Fields that a format lacks are 0. Both results are null when nothing fits.
    """
    text, found = _c(col), F.lit(None).cast("struct<ts: timestamp_ntz, matched_format: int>")
    for number, fmt in reversed(list(enumerate(formats, 1))):
        tokens = re.findall(r"yyyy|[a-zA-Z]+|[^a-zA-Z]+", fmt)
        fields = [t for t in tokens if t[0].isalpha()]
        if len(set(fields)) < len(fields) or not {"yyyy", "M", "d"} <= set(fields) <= set(_FIELDS):
            raise ValueError(f"not a timestamp format: {fmt}")
        regex = "^" + "".join(f"({_FIELDS[t]})" if t in _FIELDS else re.escape(t) for t in tokens) + r"\z"
        value = {f: F.regexp_extract(text, regex, i).try_cast("int") for i, f in enumerate(fields, 1)}
        part = lambda f: value.get(f, F.lit(0))
        ts = F.try_make_timestamp_ntz(part("yyyy"), part("M"), part("d"), part("H"), part("m"), part("s").cast("decimal(16,6)"))
        fits = text.rlike(regex) & (part("yyyy") >= 1) & (part("s") < 60) & ts.isNotNull()
        found = F.when(fits, F.struct(ts.alias("ts"), F.lit(number).alias("matched_format"))).otherwise(found)
    return F.struct(found["ts"].alias("ts"), found["matched_format"].alias("matched_format"))


def parse_iso_date(col: str | Column) -> Column:
    """``yyyy-M-d`` matched whole (no blanks) as a real date, else null."""
    text = _c(col)
    regex = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    ts = F.try_make_timestamp_ntz(
        _field(text, regex, 1), _field(text, regex, 2), _field(text, regex, 3),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(regex) & (_field(text, regex, 1) >= 1), ts.cast("date"))


# Publisher formats: W is a full English weekday and M a full English month
# name, in any case; a blank matches one or more white-space characters.
_W = "(?:" + "|".join(WEEKDAYS) + ")"
_M = "(" + "|".join(MONTHS) + ")"
_B = rf"{WS_CLASS}+"
PUBLISHER_FORMATS = {
    # W, M d, yyyy
    "north_gazette": (rf"(?iU)^{_W},{_B}{_M}{_B}([0-9]{{1,2}}),{_B}([0-9]{{4}})\z", ("name", 1), 2, 3),
    # W, d.m.yy
    "river_weekly": (rf"(?iU)^{_W},{_B}([0-9]{{1,2}})\.([0-9]{{1,2}})\.([0-9]{{2}})\z", ("num", 2), 1, 3),
    # W, d M yyyy
    "city_bulletin": (rf"(?iU)^{_W},{_B}([0-9]{{1,2}}){_B}{_M}{_B}([0-9]{{4}})\z", ("name", 2), 1, 3),
}


def _publisher_date(text: Column, regex: str, month: tuple[str, int], day_idx: int, year_idx: int) -> Column:
    kind, m_idx = month
    if kind == "name":
        names = F.array(*[F.lit(m) for m in MONTHS])
        m = F.array_position(names, F.lower(F.regexp_extract(text, regex, m_idx))).cast("int")
    else:
        m = _field(text, regex, m_idx)
    y = _field(text, regex, year_idx)
    if kind == "num":
        # Two-digit years: 69-99 are the 1900s, 00-68 the 2000s.
        y = F.when(y >= 69, y + 1900).otherwise(y + 2000)
    d = _field(text, regex, day_idx)
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(regex) & (y >= 1), ts.cast("date"))


def parse_publisher_date(source: str | Column, text: str | Column) -> Column:
    """The date printed by a known publisher in its own format, else null.

    Sources compare exactly; the weekday is required but not checked
    against the date.
    """
    src, txt = _c(source), _c(text)
    out = F.lit(None).cast("date")
    for name, (regex, month, day_idx, year_idx) in PUBLISHER_FORMATS.items():
        out = F.when(src == F.lit(name), _publisher_date(txt, regex, month, day_idx, year_idx)).otherwise(out)
    return out
