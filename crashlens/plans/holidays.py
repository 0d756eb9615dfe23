"""Queries on the regional holiday calendar and the job's date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import calendar as cal_ops
from crashlens.operators.prepare import prepare_collisions
from crashlens.plans.etl import JobParams, calendar_for
from crashlens.sources.crash_reports import load_crash_reports
from crashlens.sources.holidays import load_holiday_responses


def region_rejects(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Holiday rows the region rule rejects (the complement of the calendar's input)."""
    return cal_ops.reject_region(load_holiday_responses(spark, tables_dir, start_year, num_years), region)


def holiday_calendar(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """One row per holiday date of the region, names merged (cached per session)."""
    return calendar_for(spark, tables_dir, JobParams(start_year, num_years, region))


def duplicate_dates(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Holiday dates occurring more than once before and after merging names."""
    return cal_ops.duplicate_dates(load_holiday_responses(spark, tables_dir, start_year, num_years), region)


def earliest_date(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Earliest kept collision date and earliest calendar date (one row)."""
    prepared = prepare_collisions(load_crash_reports(spark, tables_dir), start_year, num_years)
    cal = calendar_for(spark, tables_dir, JobParams(start_year, num_years, region))
    return spark.range(1).select(
        prepared.agg(F.min("crash_date")).scalar().alias("earliest_crash_date"),
        cal.agg(F.min("holiday_date")).scalar().alias("earliest_holiday_date"),
    )
