"""Incremental maintenance of the final collision table.

Landed records are applied in batches of ``ingested_at`` intervals, in
order. For every collision_id in a batch, its latest landing is run through
the job (prepare, holiday join, clean, locate) and replaces that id's rows in
the target; an id whose latest version no longer passes the cleaning rules
is removed. After every batch the upper bound of its interval is appended to
a log of batches next to the table, so a restarted run resumes after the last
logged batch; applying one again is harmless because the merge replaces rows
by key.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.merge import DEFAULT_BUCKETS, merge_by_key, read_merged
from crashlens.plans.etl import JobParams, final_from_crashes
from crashlens.plans.quality import latest_versions
from crashlens.sources import ledger, work_dir
from crashlens.sources.crash_reports import load_crash_reports

log = logging.getLogger(__name__)


def batch_bounds(landed: DataFrame, batches: int) -> list[tuple]:
    """Upper bounds of ``batches`` equal ingested_at intervals (two scalars)."""
    lo, hi = landed.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def committed_bound(spark: SparkSession, target: str):
    """Upper bound of the last committed batch, or None before the first."""
    done = ledger.steps(spark, f"{target.rstrip('/')}/_batches")
    return datetime.fromisoformat(done[-1].name) if done else None


def moment(value: datetime) -> Column:
    """A landing time as a literal without a time zone, as the table has it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def apply_batch(
    spark: SparkSession,
    landed: DataFrame,
    tables_dir: str,
    target: str,
    lower,
    upper,
    params: JobParams,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Merge the latest versions landed in (lower, upper] into the target and commit."""
    cond = F.col("ingested_at") <= moment(upper)
    if lower is not None:
        cond = cond & (F.col("ingested_at") > moment(lower))
    batch = latest_versions(landed.where(cond)).persist()
    try:
        rows = final_from_crashes(spark, batch, tables_dir, params)
        merge_by_key(target, rows, ["collision_id"], touched=batch.select("collision_id"), buckets=buckets)
    finally:
        batch.unpersist()
    ledger.commit(spark, f"{target.rstrip('/')}/_batches", upper.isoformat(), target)
    log.info("applied landings up to %s", upper)


def upsert_batches(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    batches: int = 4,
    params: JobParams = JobParams(),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply every landed record in ``batches`` time-ordered batches, resuming
    after the last committed one, and return the target table."""
    landed = load_crash_reports(spark, tables_dir)
    done = committed_bound(spark, target)
    for upper in batch_bounds(landed, batches):
        if done is not None and upper <= done:
            continue
        apply_batch(spark, landed, tables_dir, target, done, upper, params, buckets)
        done = upper
    if done is None:
        return final_from_crashes(spark, landed, tables_dir, params)
    return read_merged(spark, target)


def upsert_collision_batches(
    spark: SparkSession,
    tables_dir: str,
    start_year: int = 2023,
    num_years: int = 0,
    region: str = "US-NY",
    batches: int = 4,
) -> DataFrame:
    """Run the incremental job into a fresh table under spark.checkpoint.dir."""
    target = work_dir(spark, "final-upserted")
    return upsert_batches(spark, tables_dir, target, batches, JobParams(start_year, num_years, region))
