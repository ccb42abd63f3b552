"""Generated inputs for the strict number and timestamp parsers, checked against Python."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillpoint.functions.dates import parse_timestamp, parse_transaction_timestamp
from tillpoint.functions.text import parse_decimal

_NUMBERISH = st.text(alphabet="0123456789+-.eE _,naifNI \t ", max_size=10)


def _python_decimal(s):
    if s is None or not re.fullmatch(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*", s):
        return None
    if any(ch.isdigit() and not ("0" <= ch <= "9") for ch in s):
        return None
    try:
        v = float(s)
    except ValueError:
        return None
    return v if math.isfinite(v) else None


@settings(max_examples=1, deadline=None)
@given(st.lists(_NUMBERISH, min_size=200, max_size=200))
def test_decimal_parser_matches_python(spark, texts):
    texts = texts + ["1e400", "-0", ".5", "5.", "1_000", "12,50", "nan", " 7 ", " 8 ", "+.e1", "1e", "1d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_decimal(t), (t, got[i])


_FIELDS = st.tuples(st.integers(0, 10000), st.integers(0, 14), st.integers(0, 33), st.integers(0, 25),
                    st.integers(0, 61), st.integers(0, 61), st.booleans(), st.booleans(), st.booleans())


def _render(y, mo, d, h, mi, s, slash, with_sec, pad):
    f = (lambda x: f"{x:02d}") if pad else str
    date = f"{f(d)}/{f(mo)}/{y:04d}" if slash else f"{y:04d}-{f(mo)}-{f(d)}"
    time = f"{f(h)}:{f(mi)}" + (f":{f(s)}" if with_sec else "")
    return f"{date} {time}"


def _python_timestamp(y, mo, d, h, mi, s, slash, with_sec):
    if y > 9999 or y < 1:
        return None, None
    try:
        ts = dt.datetime(y, mo, d, h, mi, s if with_sec else 0)
    except ValueError:
        return None, None
    return ts, (4 if with_sec else 3) if slash else (1 if with_sec else 2)


@settings(max_examples=1, deadline=None)
@given(st.lists(_FIELDS, min_size=300, max_size=300))
def test_timestamp_parser_matches_python(spark, fields):
    fields = fields + [(0, 1, 1, 0, 0, 0, False, True, True), (1, 1, 1, 0, 0, 0, False, True, True),
                       (2024, 2, 29, 23, 59, 59, True, True, False), (2023, 2, 29, 1, 1, 1, False, True, False)]
    texts = [_render(*f) for f in fields]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = parse_transaction_timestamp("t")
    got = {r.i: (r.ts, r.fmt) for r in df.select("i", parsed["ts"].alias("ts"), parsed["matched_format"].alias("fmt")).collect()}
    for i, f in enumerate(fields):
        y, mo, d, h, mi, s, slash, with_sec, pad = f
        expected = _python_timestamp(y, mo, d, h, mi, s, slash, with_sec) if len(str(y)) <= 4 else (None, None)
        assert got[i] == expected, (texts[i], got[i], expected)


_PLATE_CHARS = "АВЕКМНОРСТУХаво" + "ABEKMHOPCTYX" + "Б" + "0123456789" + "٠١٢٣٤٥٦٧٨٩" + " \t\n 　"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=_PLATE_CHARS, min_size=6, max_size=12), min_size=300, max_size=300))
def test_plate_rules_match_python(spark, plates):
    from tests.test_quality import _plate_by_python
    from tillpoint.operators.quality import validate_plates

    plates = plates + ["А222ВС96", "а 222 вс 01", "А222ВС٠٩٩", "А222ВС١٠١", "А222ВС100"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(plates)], "vehicle_id long, plate string")
    got = {r.vehicle_id: (r.is_valid, r.plate_number, r.region) for r in validate_plates(df).collect()}
    for i, p in enumerate(plates):
        assert got[i] == _plate_by_python(p), (p, got[i])


def test_timestamps_by_given_formats(spark):
    formats = ["d.M.yyyy H:m", "yyyy/M/d", "M-d-yyyy H:m:s"]
    texts = ["1.2.2025 3:04", "2025/2/30", "2025/2/28", "2-1-2025 3:4:60", "2-1-2025 3:4:59", "x1.2.2025 3:04", None]
    rows = spark.createDataFrame(enumerate(texts), "id long, t string").select("id", parse_timestamp("t", formats).alias("p")).collect()
    got = {r.id: (str(r.p.ts), r.p.matched_format) for r in rows if r.p.ts}
    assert got == {0: ("2025-02-01 03:04:00", 1), 2: ("2025-02-28 00:00:00", 2), 4: ("2025-02-01 03:04:59", 3)}
    usual = ["yyyy-M-d H:m:s", "yyyy-M-d H:m", "d/M/yyyy H:m", "d/M/yyyy H:m:s"]
    texts = ["2025-1-2 3:4:5", "2025-1-2 3:4", "2/1/2025 3:4", "2/1/2025 3:4:5", "2025-13-1 1:1", "0000-1-1 1:1"]
    both = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t", usual), parse_transaction_timestamp("t")).collect()
    assert all(a == b for a, b in both)
    with pytest.raises(ValueError, match="not a timestamp format"):
        parse_timestamp("t", ["yyyy-M"])
