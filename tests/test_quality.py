"""Dates, plates, repeated words and host telemetry."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

import pytest
from tillpoint.operators import quality as Q
from tillpoint.operators import telemetry as TM
from tillpoint.plans import quality_jobs as J
from tillpoint.sources.tables import read_table


def _publisher_date_by_strptime(source, text):
    fmts = {"north_gazette": "%A, %B %d, %Y", "river_weekly": "%A, %d.%m.%y", "city_bulletin": "%A, %d %B %Y"}
    if text is None or source not in fmts or text != text.strip() or not re.search(r",\s", text):
        return None
    if re.search(r"\d{3,}", text.split(",")[1]) and source == "river_weekly":
        return None
    if not re.fullmatch(r"[A-Za-z]+,(\s+[A-Za-z0-9.]+,?)+", text):
        return None
    try:
        return dt.datetime.strptime(text, fmts[source]).date()
    except ValueError:
        return None


def test_publisher_dates_against_strptime(spark, sf_small):
    got = {r.item_id: r.pub_date for r in J.normalize_publisher_dates(spark, sf_small).collect()}
    rows = read_table(spark, sf_small, "date_feed").collect()
    bad = [(r.item_id, r.source, r.date_text, got[r.item_id]) for r in rows
           if got[r.item_id] != _publisher_date_by_strptime(r.source, r.date_text)]
    assert not bad, bad[:5]


def test_publisher_examples(spark):
    # Made-up feed rows for the test, some malformed on purpose.
    df = spark.createDataFrame([
        (1, "north_gazette", "Wednesday, October 2, 2002"), (2, "river_weekly", "Friday, 11.10.13"),
        (3, "city_bulletin", "Thursday, 18 August 1977"), (4, "river_weekly", "friday,  1.2.77"),
        (5, "city_bulletin", " Thursday, 18 August 1977"), (6, "North_gazette", "Wednesday, October 2, 2002"),
        (7, "north_gazette", "October 2, 2002"), (8, "city_bulletin", "Monday, 30 February 2001"),
    ], "item_id long, source string, date_text string")
    got = {r.item_id: r.pub_date for r in Q.normalize_publisher_dates(df).collect()}
    assert got == {1: dt.date(2002, 10, 2), 2: dt.date(2013, 10, 11), 3: dt.date(1977, 8, 18),
                   4: dt.date(1977, 2, 1), 5: None, 6: None, 7: None, 8: None}


def test_date_range_examples(spark):
    df = spark.createDataFrame([(1, "2022-01-01", "2022-01-03"), (2, "2022-01-03", "2022-01-01"),
                                (3, "2022-02-30", "2022-02-31"), (4, "2022-1-5", "2022-1-5"),
                                (5, " 2022-01-01", "2022-01-02"), (6, None, "2022-01-02")],
                               "period_id long, start_date string, end_date string")
    got = sorted((r.period_id, r.day) for r in Q.expand_date_ranges(df).collect())
    assert got == [(1, dt.date(2022, 1, 1)), (1, dt.date(2022, 1, 2)), (1, dt.date(2022, 1, 3)),
                   (4, dt.date(2022, 1, 5))]


PLATE_LETTERS = "АВЕКМНОРСТУХ"


def _plate_by_python(plate):
    if plate is None:
        return (False, None, None)
    n = "".join(ch for ch in plate if not ch.isspace()).upper()
    m = re.fullmatch(rf"[{PLATE_LETTERS}]\d{{3}}[{PLATE_LETTERS}]{{2}}(\d{{2,3}})", n)
    if not m:
        return (False, None, None)
    region = m.group(1)
    value = int("".join(str(unicodedata.digit(c)) for c in region))
    ok = (len(region) == 2 and value >= 1) or (len(region) == 3 and region[0] not in "0" and unicodedata.digit(region[0]) != 0 and value >= 101)
    return (ok, n[:6] if ok else None, value if ok else None)


def test_plates_against_python(spark, sf_small):
    got = {r.vehicle_id: (r.is_valid, r.plate_number, r.region) for r in J.validate_plates(spark, sf_small).collect()}
    rows = read_table(spark, sf_small, "vehicles").collect()
    bad = [(r.plate, got[r.vehicle_id]) for r in rows if got[r.vehicle_id] != _plate_by_python(r.plate)]
    assert not bad, bad[:5]


def test_plate_examples(spark):
    # Made-up plates for the test.
    df = spark.createDataFrame([(1, "А222ВС96"), (2, "А222BС96"), (3, "АБ22ВВ193"), (4, "А222ВС9646"),
                                (5, "а 222 вс\t01"), (6, "А222ВС00"), (7, "А222ВС099"), (8, "А222ВС100"),
                                (9, "А222ВС101"), (10, None), (11, "А222ВС٩٦")], "vehicle_id long, plate string")
    got = {r.vehicle_id: (r.is_valid, r.plate_number, r.region) for r in Q.validate_plates(df).collect()}
    assert got[1] == (True, "А222ВС", 96) and got[5] == (True, "А222ВС", 1)
    assert got[9] == (True, "А222ВС", 101) and got[11] == (True, "А222ВС", 96)
    for k in (2, 3, 4, 6, 7, 8, 10):
        assert got[k] == (False, None, None)


def test_plate_aggregates(spark, sf_small):
    v = J.validate_plates(spark, sf_small).where("is_valid").toPandas()
    v["norm"] = [ "".join(ch for ch in p if not ch.isspace()).upper() for p in v["plate"]]
    by_region = v.groupby("region").agg(vehicles=("vehicle_id", "count"), plates=("norm", "nunique"))
    got = {r.region: (r.vehicles, r.plates) for r in J.valid_plates_by_region(spark, sf_small).collect()}
    assert got == {k: (int(a), int(b)) for k, a, b in by_region.itertuples()}
    shared = v.groupby("norm").agg(n=("vehicle_id", "nunique"), first=("vehicle_id", "min"))
    shared = shared[shared.n >= 2]
    got = {r.plate: (r.vehicles, r.first_vehicle_id) for r in J.shared_plates(spark, sf_small).collect()}
    assert got == {k: (int(a), int(b)) for k, a, b in shared.itertuples()}


def _collapse_by_python(text):
    if text is None:
        return None
    kept, last, gap = [], None, ""
    for part in re.findall(r"\w+|\W+", text):
        if not re.match(r"\w", part):
            gap = part
        elif part.lower() == last:
            gap = ""
        else:
            kept += [gap, part]
            last, gap = part.lower(), ""
    return "".join(kept) + gap


def test_collapse_against_python(spark, sf_small):
    got = {r.note_id: r.clean_text for r in J.collapse_repeated_words(spark, sf_small).collect()}
    rows = read_table(spark, sf_small, "text_notes").collect()
    bad = [r.note_id for r in rows if got[r.note_id] != _collapse_by_python(r.text)]
    assert not bad, bad[:5]


def test_collapse_examples_and_laws(spark):
    # Made-up notes for the test.
    texts = ["Привет, привет мир", "да да да.", "дом домик", "Привет мир Привет привет", None, "",
             "the the\nThe end", " ".join(["слово"] * 20000), "да\u203fда нет_нет"]
    df = spark.createDataFrame(list(enumerate(texts)), "note_id long, text string")
    once = Q.collapse_repeated_words(df)
    got = {r.note_id: r.clean_text for r in once.collect()}
    assert got[0] == "Привет мир" and got[1] == "да." and got[2] == "дом домик"
    assert got[3] == "Привет мир Привет" and got[4] is None and got[5] == "" and got[6] == "the end"
    assert got[7] == "слово" and got[8] == "да нет_нет"
    twice = Q.collapse_repeated_words(once.select("note_id", once["clean_text"].alias("text")))
    assert {r.note_id: r.clean_text for r in twice.collect()} == got


def test_memory_threshold_is_strict(spark):
    # Made-up host samples for the test.
    import datetime as dt
    df = spark.createDataFrame([
        (1, "h", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), 10.0, 1000, 191, 5, []),
        (2, "h", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), None, 1000, 189, 5, None),
        (3, "h", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), 10.0, 0, 10, 5, []),
        (3, "h", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), 10.0, 0, 10, 5, []),
    ], "sample_id long, host string, ts timestamp_ntz, arrived_at timestamp_ntz, cpu_idle double, "
       "mem_total_kb long, mem_available_kb long, disk_pct int, "
       "processes array<struct<pid:long,command:string,mem_pct:double,cpu_pct:double>>")
    got = {r.sample_id: (r.mem_pct, r.state, r.cpu_pct) for r in TM.utilization_alerts(df).collect()}
    assert got == {1: (80, "ok", 90.0), 2: (81, "alert", None), 3: (None, "invalid", 90.0)}
    rate = TM.host_alert_rate(df).collect()[0]
    assert (rate.samples, rate.alerts, rate.invalid, rate.alert_share) == (3, 1, 1, 0.5)


def test_invalid_samples_do_not_end_an_incident(spark):
    at = lambda minute: dt.datetime(2024, 6, 1, 23, 50) + dt.timedelta(minutes=minute)
    sample = lambda i, minute, free: (i, "h", at(minute), at(0), 50.0, 100 if free is not None else None, free, 10, [])
    rows = [sample(1, 0, 5), sample(2, 5, None), sample(3, 15, 10), sample(3, 15, 10), sample(4, 16, 20), sample(5, 17, 19), sample(6, 17, 50)]
    schema = ("sample_id long, host string, ts timestamp_ntz, arrived_at timestamp_ntz, cpu_idle double, mem_total_kb long, "
              "mem_available_kb long, disk_pct int, processes array<string>")
    got = TM.host_memory_incidents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, "h", at(0), at(15), 2, 95), (5, "h", at(17), at(17), 1, 81)]


def test_merging_merged_periods_changes_nothing(spark, sf_small):
    merged = J.merged_periods(spark, sf_small)
    again = Q.merged_periods(merged.selectExpr("1 AS period_id", "string(start_day) AS start_date", "string(end_day) AS end_date"))
    days = lambda df: sorted((r.start_day, r.end_day, r.days) for r in df.collect())
    assert days(again) == days(merged) and {r.periods for r in again.collect()} == {1}
    assert merged.agg({"days": "sum"}).first()[0] == J.period_day_coverage(spark, sf_small).count()


def _plate(text):
    """The six-character number and the region of a valid plate, in plain Python."""
    text = "".join((text or "").split()).upper()
    m = re.fullmatch(r"([АВЕКМНОРСТУХ]\d{3}[АВЕКМНОРСТУХ]{2})(\d{2,3})", text)
    digits = "".join(str(unicodedata.digit(c)) for c in m[2]) if m else ""
    if not m or int(digits) == 0 or (len(digits) == 3 and int(digits) < 101):
        return None
    return m[1], int(digits), text


def test_plate_region_changes_against_plain_python(spark, sf_small):
    last, expected = {}, []
    rows = [r for r in read_table(spark, sf_small, "plate_registrations").collect() if r.car_id is not None and r.registered_on and _plate(r.plate)]
    for r in sorted(rows, key=lambda r: (r.registered_on, r.registration_id)):
        number, region, _ = _plate(r.plate)
        if last.get((r.car_id, number), region) != region:
            expected.append((r.registration_id, r.car_id, number, r.registered_on, last[r.car_id, number], region))
        last[r.car_id, number] = region
    assert expected and sorted(map(tuple, J.plate_region_changes(spark, sf_small).collect())) == sorted(expected)


def test_repaired_plates_against_plain_python(spark, sf_small):
    repair = str.maketrans("ABEKMHOPCTYX", "АВЕКМНОРСТУХ")
    rows = read_table(spark, sf_small, "vehicles").select("vehicle_id", "plate").collect()
    fixed = {r.vehicle_id: _plate(r.plate) or _plate("".join((r.plate or "").split()).upper().translate(repair)) for r in rows}
    same = [p[2] for p in fixed.values() if p]
    expected = [(r.vehicle_id, r.plate, p[2], p[0], p[1], same.count(p[2]) - 1) for r in rows if (p := fixed[r.vehicle_id]) and not _plate(r.plate)]
    assert expected and sorted(map(tuple, J.repaired_plates(spark, sf_small).collect())) == sorted(expected)
