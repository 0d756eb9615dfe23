"""Structured Streaming versions of the collision job.

Landed collision files arrive in a landing folder; each job reads them as a
file stream with the declared schema, in arrival order, and keeps its
progress in a checkpoint folder so a restarted query resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.crash_reports import CRASH_REPORTS_SCHEMA, clean_landed


def landed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Typed stream of landed records (null tokens and NaN as null)."""
    raw = (
        spark.readStream.schema(CRASH_REPORTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    return clean_landed(raw)
