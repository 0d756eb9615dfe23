"""Queries see newly landed data, whatever ran before in the same session."""

from __future__ import annotations

import datetime
from crashlens.plans import etl


def test_rerun_replaces_old_years_and_may_be_empty(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        etl.run_job(spark, sf001, str(tmp_path / "out"), etl.JobParams(2023, 2), profile=False)
        last = etl.run_job(spark, sf001, str(tmp_path / "out"), etl.JobParams(2024, 0, end_year=2024), profile=False)
        assert {r[0] for r in last.select("crash_year").distinct().collect()} == {2024}
        assert etl.run_job(spark, sf001, str(tmp_path / "out"), etl.JobParams(2090, 0), profile=False).count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_moments_have_no_time_zone(spark):
    from crashlens.plans.incremental import moment

    at = datetime.datetime(2024, 3, 1, 12, 30, 0, 5)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(moment(at)).first()[0] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
