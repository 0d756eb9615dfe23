from __future__ import annotations

import logging

import pytest

from crashlens.operators.calendar import check_unique_dates
from crashlens.plans.etl import FINAL_COLUMNS, JobParams, final_collisions, read_final_table, run_job
from crashlens.plans.star import STAR_DIMENSIONS, star_schema, write_star_schema


def rows(df):
    return sorted(map(repr, df.select(*FINAL_COLUMNS).collect()))


def test_job_writes_partitioned_table_and_rerun_replaces_it(spark, sf001, tmp_path):
    out = str(tmp_path / "final")
    params = JobParams(start_year=2020)
    first = run_job(spark, sf001, out, params, profile=False)
    expected = rows(final_collisions(spark, sf001, start_year=2020))
    assert rows(first) == expected
    assert (tmp_path / "final" / "crash_year=2020").is_dir()
    second = run_job(spark, sf001, out, params, profile=True)
    assert rows(second) == expected


def test_star_schema_written_together(spark, sf001, tmp_path):
    out = str(tmp_path / "final")
    run_job(spark, sf001, out, JobParams(start_year=2020), profile=False)
    final = read_final_table(spark, out)
    star_dir = tmp_path / "star"
    write_star_schema(star_schema(final), str(star_dir))
    for spec in STAR_DIMENSIONS:
        dim = spark.read.parquet(str(star_dir / spec.name))
        assert dim.columns == [spec.id_col, spec.desc_col]
    fact = spark.read.parquet(str(star_dir / "fact_collisions"))
    assert fact.count() == final.count()


def test_job_fails_without_coordinates(spark, sf001, tmp_path):
    tables = tmp_path / "tables"
    for name in ("holiday_responses", "zone_boundaries"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    spark.read.parquet(f"{sf001}/crash_reports.parquet").drop("latitude").write.parquet(
        str(tables / "crash_reports.parquet")
    )
    with pytest.raises(ValueError, match="latitude"):
        run_job(spark, str(tables), str(tmp_path / "out"))


def test_shared_holiday_dates_are_logged(spark, caplog):
    columns = "year int, date string, localName string, counties array<string>, global boolean"
    days = [(2023, "2023-01-01", "A", None, True), (2023, "2023-01-01", "B", None, True), (2023, "2023-07-04", "C", None, True)]
    with caplog.at_level(logging.INFO, logger="crashlens.operators.calendar"):
        check_unique_dates(spark.createDataFrame(days, columns))
    assert [r.getMessage() for r in caplog.records] == ["holiday date 2023-01-01 occurs 2 times before merging names"]
