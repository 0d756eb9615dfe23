from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crashlens.functions.dates import month_name, parse_date, time_parts, time_text, weekday_name
from crashlens.functions.text import clean_factor, fold_street, fold_vehicle, null_tokens, strip_space


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_matches_python_str_strip(spark):
    values = [" a ", "\tb\n", "　c ", "\x1cd\x1f", "e​", "  ", None, " f ", "x y"]
    got = _col(spark, values, strip_space)
    assert got == [v.strip() if v is not None else None for v in values]


def test_clean_factor_rules(spark):
    values = ["Unspecified", "UNSPECIFIED", "Illnes", "80", "180", "  ", " Unspecified", "1", None, "ILLNES\t"]
    got = _col(spark, values, clean_factor)
    assert got == [None, "unspecified", "illness", None, "180", "", "unspecified", None, None, "illness"]


def test_folds(spark):
    assert _col(spark, ["  SEDAN ", "Sedan", "Station　 Wagon", "   ", None], fold_vehicle) == [
        "sedan",
        "sedan",
        "station wagon",
        None,
        None,
    ]
    assert _col(spark, [" main  st ", "MAIN ST", ""], fold_street) == ["MAIN ST", "MAIN ST", None]


def test_null_tokens_exact_match_only(spark):
    values = ["N/A", "n/a", "NA ", "", "  ", "null", "Null", "x"]
    assert _col(spark, values, null_tokens) == [None, None, "NA ", None, "  ", None, "Null", "x"]


def test_parse_date_formats(spark):
    values = ["07/04/2023", "7/4/2023", "2023-07-04", "2023-07-04T00:00:00.000", "00/00/0000", "2/30/2020", None]
    got = _col(spark, values, parse_date)
    d = dt.date(2023, 7, 4)
    assert got == [d, d, d, d, None, None, None]


def test_time_parts(spark):
    df = spark.createDataFrame([(v,) for v in ["9:05", "23:59", "24:00", "7:5", "07:45", "x", None]], "t string")
    h, m = time_parts(F.col("t"))
    rows = df.select(time_text(h, m).alias("s"), h.alias("h")).collect()
    assert [(r.s, r.h) for r in rows] == [
        ("09:05:00", 9),
        ("23:59:00", 23),
        (None, None),
        (None, None),
        ("07:45:00", 7),
        (None, None),
        (None, None),
    ]


def test_calendar_names(spark):
    df = spark.createDataFrame([(dt.date(2023, 7, 4),)], "d date")
    r = df.select(weekday_name("d").alias("w"), month_name("d").alias("m")).first()
    assert (r.w, r.m) == ("Tuesday", "July")
