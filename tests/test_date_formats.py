"""Dates by a table of formats; the texts are made up for the test."""

from datetime import date

from tillpoint.operators.date_formats import normalize_dates_by_format

FORMATS = [
    ("gazette", "W, M d, yyyy"),
    ("gazette", "W, M d, yyyy"),
    ("weekly", "W, d.m.yy"),
    ("ledger", "yyyy/m/d (W)"),
    ("ledger", "d M yy"),
    (None, "d.m.yy"),
    ("silent", None),
]
CASES = [
    ("gazette", "Friday, MAY 3,  2019", date(2019, 5, 3)),
    ("gazette", "friday, February 30, 2019", None),
    ("gazette", " Friday, May 3, 2019", None),
    ("gazette", "Friday, May 3, 2019\n", None),
    ("gazette", None, None),
    ("weekly", "Monday, 1.2.69", date(1969, 2, 1)),
    ("weekly", "Monday, 1.2.68", date(2068, 2, 1)),
    ("weekly", "Monday, 1x2.68", None),
    ("ledger", "2020/12/31 (sunday)", date(2020, 12, 31)),
    ("ledger", "7 june 04", date(2004, 6, 7)),
    ("ledger", "0000/12/31 (sunday)", None),
    ("Gazette", "Friday, May 3, 2019", None),
    ("silent", "1.2.03", None),
    (None, "1.2.03", None),
]


def test_formats_come_from_the_table(spark):
    feed = spark.createDataFrame([(i, s, t) for i, (s, t, _) in enumerate(CASES)], "item_id long, source string, date_text string")
    formats = spark.createDataFrame(FORMATS, "source string, format string")
    got = {r.item_id: r.pub_date for r in normalize_dates_by_format(feed, formats).collect()}
    assert got == {i: expected for i, (_, _, expected) in enumerate(CASES)}
