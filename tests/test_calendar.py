from __future__ import annotations

import datetime as dt

from crashlens.operators.calendar import duplicate_dates, holiday_calendar, keep_region, reject_region

SCHEMA = "year int, date string, localName string, counties array<string>, global boolean"


def test_region_rule_cases(spark):
    rows = [
        (2020, "2020-01-01", "a", [], False),
        (2020, "2020-01-02", "b", [], True),
        (2020, "2020-01-03", "c", None, False),
        (2020, "2020-01-04", "d", ["US-CA"], None),
        (2020, "2020-01-05", "e", ["US-NYQ"], False),
        (2020, "2020-01-06", "f", ["us-ny"], False),
        (2020, "2020-01-07", "g", [None, "US-NY"], False),
        (2020, "2020-01-08", "h", [None], None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = {r.localName for r in keep_region(df).collect()}
    rejected = {r.localName for r in reject_region(df).collect()}
    assert kept == {"b", "c", "e", "g"}
    assert rejected == {"a", "d", "f", "h"}
    assert kept.isdisjoint(rejected) and len(kept) + len(rejected) == len(rows)


def test_names_merged_by_code_point(spark):
    rows = [(2020, "2020-05-01", n, None, True) for n in ["b", "B", "a", "b"]]
    rows += [(2020, "2020-05-02", None, None, True), (2020, None, "x", None, True)]
    cal = holiday_calendar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.holiday_date, r.holiday_name) for r in cal] == [(dt.date(2020, 5, 1), "B / a / b")]
    dups = duplicate_dates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.stage, r.date, r.occurrences) for r in dups] == [("before", "2020-05-01", 4)]
