"""Shared plumbing for reports that read the final collision table."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans.etl import JobParams, final_collisions

#: Reads what a report needs beside the final table, such as the calendar.
SideInput = Callable[[SparkSession, str, JobParams], DataFrame]


def over_final(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Turn ``report(final, **options)`` into ``query(spark, tables_dir, ...)``.

    The query builds the final table from the landed inputs with the job's
    parameters (start_year, num_years, region, end_year) and applies the
    report. Jobs that already wrote the final table call ``query.on_written``
    on the table read back instead, so the cleaning and zone join run once.
    """
    return _query(report, None)


def over_final_and(side_input: SideInput) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Like ``over_final``, for ``report(final, side, **options)`` with one more
    input that ``side_input`` reads from the landed tables."""
    return lambda report: _query(report, side_input)


def _query(report: Callable[..., DataFrame], side_input: SideInput | None) -> Callable[..., DataFrame]:
    def on_written(final: DataFrame, tables_dir: str | None = None, params: JobParams = JobParams(), **options) -> DataFrame:
        if side_input is None:
            return report(final, **options)
        if tables_dir is None:
            raise ValueError(f"{report.__name__} also reads the landed tables: name their folder")
        return report(final, side_input(final.sparkSession, tables_dir, params), **options)

    @functools.wraps(report)
    def query(
        spark: SparkSession,
        tables_dir: str,
        start_year: int = 2023,
        num_years: int = 0,
        region: str = "US-NY",
        end_year: int | None = None,
        **options,
    ) -> DataFrame:
        final = final_collisions(spark, tables_dir, start_year, num_years, region, end_year)
        return on_written(final, tables_dir, JobParams(start_year, num_years, region, end_year), **options)

    query.report = report
    query.on_written = on_written
    return query
