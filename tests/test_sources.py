from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import types as T

from crashlens.sources.crash_reports import CRASH_REPORTS_SCHEMA, load_crash_reports
from crashlens.sources.holidays import feed_coverage, holidays_from_coverage


def _landed(spark, rows, tmp_path, extra=None):
    schema = CRASH_REPORTS_SCHEMA
    if extra:
        schema = T.StructType(schema.fields + [extra])
    d = tmp_path / "tables"
    spark.createDataFrame(rows, schema).write.parquet(str(d / "crash_reports.parquet"))
    return str(d)


def _row(**kw):
    base = {f.name: None for f in CRASH_REPORTS_SCHEMA.fields}
    base.update(collision_id=1, ingested_at=dt.datetime(2024, 1, 2, 3, 4, 5))
    base.update(kw)
    return tuple(base[f.name] for f in CRASH_REPORTS_SCHEMA.fields)


def test_tokens_nan_and_whole_counts(spark, tmp_path):
    rows = [
        _row(collision_id=1, borough="N/A", zip_code="  ", latitude=math.nan, number_of_persons_injured=2.0),
        _row(collision_id=2, borough="NA ", location="", number_of_persons_killed=math.nan),
        _row(collision_id=3, number_of_persons_injured=None),
    ]
    out = sorted(load_crash_reports(spark, _landed(spark, rows, tmp_path)).collect(), key=lambda r: r.collision_id)
    assert out[0].borough is None and out[0].zip_code == "  " and out[0].latitude is None
    assert out[0].number_of_persons_injured == 2
    assert out[1].borough == "NA " and out[1].location is None and out[1].number_of_persons_killed is None
    assert out[2].number_of_persons_injured is None
    assert dict(load_crash_reports(spark, _landed(spark, rows, tmp_path / "b")).dtypes)["number_of_persons_injured"] == "bigint"


def test_fractional_count_fails_naming_column(spark, tmp_path):
    tables = _landed(spark, [_row(number_of_persons_killed=1.5)], tmp_path)
    with pytest.raises(Exception, match="number_of_persons_killed"):
        load_crash_reports(spark, tables).collect()
    lenient = load_crash_reports(spark, tables, strict=False).first()
    assert lenient.number_of_persons_killed == 1.5


def test_extra_columns_pass_through_and_missing_fail(spark, tmp_path):
    extra = T.StructField("officer_note", T.StringType())
    rows = [_row() + ("NULL",), _row() + ("kept",)]
    tables = _landed(spark, rows, tmp_path, extra)
    df = load_crash_reports(spark, tables)
    assert df.columns[-1] == "officer_note"
    assert sorted((r.officer_note for r in df.collect()), key=repr) == sorted([None, "kept"], key=repr)
    d = tmp_path / "nocoords"
    spark.read.parquet(f"{tables}/crash_reports.parquet").drop("longitude").write.parquet(str(d / "crash_reports.parquet"))
    with pytest.raises(ValueError, match="longitude"):
        load_crash_reports(spark, str(d))


def _responses(spark, rows):
    return spark.createDataFrame(
        rows, "year int, country_code string, requested_at timestamp_ntz, http_status int, body string"
    )


# Made-up feed responses for the test.
OK = '[{"date": "%d-01-01", "localName": "New Year", "global": true, "counties": null}]'


def test_walk_stops_at_first_empty_year(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (2025, "US", t, 200, OK % 2025),
        (2024, "US", t, 200, "[]"),
        (2023, "US", t, 200, OK % 2023),
        (2022, "US", t, 503, None),
        (2021, "US", t, 200, '[{"date": "2021-01-01"'),
    ]
    cov = feed_coverage(_responses(spark, rows), 2025, 5)
    got = {r.year: (r.status, r.holidays, r.used) for r in cov.collect()}
    assert got == {
        2025: ("ok", 1, True),
        2024: ("empty", 0, False),
        2023: ("ok", 1, False),
        2022: ("failed", 0, False),
        2021: ("malformed", 0, False),
        2020: ("missing", 0, False),
    }
    holidays = holidays_from_coverage(cov).collect()
    assert [(h.year, h.date, h.localName) for h in holidays] == [(2025, "2025-01-01", "New Year")]


def test_walk_keeps_all_years_without_gap(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(y, "US", t, 200, OK % y) for y in (2023, 2024, 2025)]
    cov = feed_coverage(_responses(spark, rows), 2025, 2)
    assert sorted(r.year for r in cov.where("used").collect()) == [2023, 2024, 2025]
    assert holidays_from_coverage(cov).count() == 3


def test_walk_can_keep_years_below_a_gap(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(2025, "US", t, 200, OK % 2025), (2024, "US", t, 503, None), (2023, "US", t, 200, OK % 2023)]
    cov = feed_coverage(_responses(spark, rows), 2025, 2, stop_at_gap=False)
    assert sorted(r.year for r in cov.where("used").collect()) == [2023, 2025]
