"""The collision job: prepare, holiday join, clean, locate, write.

``final_collisions`` returns the final table as one lazy plan; ``run_job``
writes it as Parquet partitioned by ``crash_year``, replacing earlier output,
and logs stage profiles. The holiday calendar has at most one row per day of
the requested years and is broadcast; the zone band index depends only on
the boundary layer and is broadcast behind a size check. Collision rows
therefore cross no shuffle on the way to the sink.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.calendar import check_unique_dates, holiday_calendar, log_rejected
from crashlens.operators.clean import clean_collisions
from crashlens.operators.prepare import prepare_collisions
from crashlens.sources import staged, work_dir
from crashlens.sources.crash_reports import CRASH_REPORTS_SCHEMA, FACTOR_COLUMNS, VEHICLE_COLUMNS, load_crash_reports
from crashlens.sources.holidays import (
    feed_coverage,
    holidays_from_coverage,
    load_holiday_responses,
    log_feed_coverage,
    read_holiday_responses,
)
from crashlens.sources.files import land_crash_csv
from crashlens.sources.zones import load_zone_boundaries

log = logging.getLogger(__name__)

FINAL_COLUMNS = (
    "collision_id",
    "crash_date",
    "crash_time",
    "zip_code",
    "latitude",
    "longitude",
    "location",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    *FACTOR_COLUMNS,
    *VEHICLE_COLUMNS,
    "ingested_at",
    "crash_hour",
    "crash_day",
    "crash_month",
    "crash_year",
    "holiday_name",
    "is_public_holiday",
    "Number_of_involved_Vehicles",
    "geometry",
    "BoroName",
    "total_injured",
    "total_killed",
    "severity",
    "location_type",
)

REQUIRED_FINAL = ("BoroName", "longitude", "location", "latitude")


@dataclass(frozen=True)
class JobParams:
    """Years from ``start_year - num_years`` on (up to ``end_year`` if given)
    and the region code whose holidays count."""

    start_year: int = 2023
    num_years: int = 0
    region: str = "US-NY"
    end_year: int | None = None


def calendar_for(spark: SparkSession, tables_dir: str, p: JobParams) -> DataFrame:
    """The regional calendar: at most one row per day of the requested years."""
    holidays = load_holiday_responses(spark, tables_dir, p.start_year, p.num_years)
    return holiday_calendar(holidays, p.region)


def join_holidays(prepared: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join on the crash date; the calendar is unique per date, so the
    row count is unchanged. Adds holiday_date, holiday_name, is_public_holiday."""
    joined = prepared.join(
        F.broadcast(calendar), prepared["crash_date"] == calendar["holiday_date"], "left"
    )
    return joined.withColumn("is_public_holiday", F.col("holiday_date").isNotNull().cast("int"))


def finalize(cleaned: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Drop helper columns and rows that could not be located; ``extra``
    columns of the input are passed through behind the job's own."""
    keep = F.lit(True)
    for c in REQUIRED_FINAL:
        keep = keep & F.col(c).isNotNull()
    return cleaned.where(keep).select(*FINAL_COLUMNS, *extra)


def unknown_columns(crashes: DataFrame) -> list[str]:
    """Columns of the landed table that its declaration does not know."""
    return [c for c in crashes.columns if c not in CRASH_REPORTS_SCHEMA.names]


def stages(
    spark: SparkSession, tables_dir: str, p: JobParams = JobParams(), keep_prepared: bool = False, crashes: str | None = None
) -> dict[str, DataFrame]:
    """The job's four inspection points: raw, prepared, joined, final.

    With ``keep_prepared`` the prepared rows (already cut to the requested
    years) are staged, so profiling the later stages does not parse the
    landed table again. ``crashes`` is the path of the landed records, if they
    do not lie with the other tables.
    """
    raw = load_crash_reports(spark, tables_dir, path=crashes)
    prepared = prepare_collisions(raw, p.start_year, p.num_years, p.end_year)
    if keep_prepared:
        prepared = staged(prepared, "prepared")
    joined = join_holidays(prepared, calendar_for(spark, tables_dir, p))
    zones = load_zone_boundaries(spark, tables_dir)
    final = finalize(clean_collisions(joined, zones, how="inner"), unknown_columns(raw))
    return {"raw": raw, "prepared": prepared, "joined": joined, "final": final}


def final_from_crashes(spark: SparkSession, crashes: DataFrame, tables_dir: str, p: JobParams) -> DataFrame:
    """Final rows for already loaded collision records (used by incremental runs)."""
    prepared = prepare_collisions(crashes, p.start_year, p.num_years, p.end_year)
    joined = join_holidays(prepared, calendar_for(spark, tables_dir, p))
    zones = load_zone_boundaries(spark, tables_dir)
    return finalize(clean_collisions(joined, zones, how="inner"), unknown_columns(crashes))


def final_collisions(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = 2023,
    num_years: int = 0,
    region: str = "US-NY",
    end_year: int | None = None,
) -> DataFrame:
    """The final collision table as a lazy DataFrame.

    A collision inside two overlapping zones gives two rows; repeated
    landings stay as repeated rows.
    """
    p = JobParams(start_year, num_years, region, end_year)
    return final_from_crashes(spark, load_crash_reports(spark, tables_dir), tables_dir, p)


def joined_stage(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Prepared rows with the holiday calendar joined, before cleaning."""
    return stages(spark, tables_dir, JobParams(start_year, num_years, region))["joined"]


def write_final_table(final: DataFrame, path: str) -> None:
    """Parquet partitioned by crash_year; a rerun replaces the whole table,
    years it no longer has included, whatever the session's overwrite mode."""
    final.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("crash_year").parquet(path)


def read_final_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written final table back in its column order. With the schema it
    was written with, a table without rows can be read too."""
    reader = spark.read.schema(schema) if schema else spark.read
    written = reader.parquet(path)
    return written.select(*FINAL_COLUMNS, *(c for c in written.columns if c not in FINAL_COLUMNS))


def run_csv_job(spark: SparkSession, export: str, tables_dir: str, landed: str, output_path: str, params: JobParams = JobParams(), profile: bool = True) -> DataFrame:
    """The job from its true start: land the city's CSV export, then run on it.

    ``tables_dir`` holds the holiday and zone tables; the landed records are
    written to ``landed``, which must be new, and stay there.
    """
    land_crash_csv(spark, export, landed)
    return run_job(spark, tables_dir, output_path, params, profile, crashes=landed)


def final_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the final table holds after a run for one more year and a rerun
    without it over the same place."""
    place = work_dir(spark, "final-table")
    run_job(spark, tables_dir, place, JobParams(num_years=1), profile=False)
    return run_job(spark, tables_dir, place)


def run_job(
    spark: SparkSession,
    tables_dir: str,
    output_path: str,
    params: JobParams = JobParams(),
    profile: bool = True,
    crashes: str | None = None,
) -> DataFrame:
    """Run the whole job and return the written table read back. ``crashes`` is
    the path of the landed records, if they do not lie with the other tables.

    Steps: read the three inputs with declared schemas, log the holiday
    feed's unused years, the rejected holidays and the dates that several
    holidays share (merged, they must be unique), write the final table, and
    (optionally) log row and column counts and null shares at every stage.
    """
    from crashlens.operators.profile import log_profiles

    responses = read_holiday_responses(spark, tables_dir)
    coverage = feed_coverage(responses, params.start_year, params.num_years)
    log_feed_coverage(coverage)
    holidays = holidays_from_coverage(coverage)
    log_rejected(holidays, params.region)
    check_unique_dates(holidays, params.region)
    st = stages(spark, tables_dir, params, crashes=crashes)
    write_final_table(st["final"], output_path)
    written = read_final_table(spark, output_path, st["final"].schema)
    if profile:
        log_profiles({**st, "final": written})
    return written
