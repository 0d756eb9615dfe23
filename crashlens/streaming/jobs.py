"""Streaming jobs over landed collision files.

* ``enrich`` appends every landed record, prepared, holiday-joined, cleaned
  and located, to a Parquet sink. The file sink's commit log makes each
  micro-batch visible exactly once, also after a restart.
* ``latest_versions`` upserts each record into a table keyed by
  collision_id, keeping the newest landing.
* ``daily_zone_counts`` and ``hourly_severity_windows`` keep running counts
  in Spark's checkpointed state store (no watermark: late records still
  count, and the state is bounded by zones x days or hours) and upsert the
  changed groups into keyed tables.

The holiday calendar and the zone band index are static, broadcast inputs.
Upserts go through ``merge_by_key``, which is idempotent, so a micro-batch
re-run after a failure changes nothing.

A micro-batch takes ``files_per_trigger`` landed files. Each has a fixed cost, so
where landings come in many files, give the number of one landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions.dates import crash_moment
from crashlens.operators.clean import clean_collisions
from crashlens.operators.merge import merge_by_key
from crashlens.operators.prepare import prepare_collisions
from crashlens.plans.etl import JobParams, calendar_for, finalize, join_holidays, unknown_columns
from crashlens.sources.zones import load_zone_boundaries
from crashlens.streaming import landed_stream


def enriched_stream(spark: SparkSession, landing_dir: str, tables_dir: str, params: JobParams, files_per_trigger: int = 1) -> DataFrame:
    """Landed records as a stream, prepared, holiday-joined, cleaned and located."""
    stream = landed_stream(spark, landing_dir, files_per_trigger)
    prepared = prepare_collisions(stream, params.start_year, params.num_years, params.end_year)
    joined = join_holidays(prepared, calendar_for(spark, tables_dir, params))
    zones = load_zone_boundaries(spark, tables_dir)
    return finalize(clean_collisions(joined, zones, how="inner"), unknown_columns(stream))


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def enrich(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    params: JobParams = JobParams(),
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Append enriched rows to ``sink_dir`` (Parquet, partitioned by crash_year)."""
    rows = enriched_stream(spark, landing_dir, tables_dir, params, files_per_trigger)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("crash_year")
        .option("path", sink_dir)
    )
    return _run(writer, available_now)


def latest_versions(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Keep one row per collision_id in ``sink_dir``: its newest landing."""
    stream = landed_stream(spark, landing_dir, files_per_trigger)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_by_key(sink_dir, batch, ["collision_id"], version_col="ingested_at")

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now)


def _upsert_counts(
    counts: DataFrame, keys: list[str], sink_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_by_key(sink_dir, batch, keys)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def daily_zone_counts(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    params: JobParams = JobParams(),
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Running collisions per (zone, crash date), late records included."""
    rows = enriched_stream(spark, landing_dir, tables_dir, params, files_per_trigger)
    counts = rows.groupBy("BoroName", "crash_date").agg(F.count("*").alias("collisions"))
    return _upsert_counts(counts, ["BoroName", "crash_date"], sink_dir, checkpoint_dir, available_now)


def hourly_severity_windows(
    spark: SparkSession,
    landing_dir: str,
    tables_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    params: JobParams = JobParams(),
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Tumbling one-hour windows of crash time per zone and severity."""
    rows = enriched_stream(spark, landing_dir, tables_dir, params, files_per_trigger)
    timed = rows.where(F.col("crash_time").isNotNull()).withColumn("event_time", crash_moment())
    counts = timed.groupBy(F.window("event_time", "1 hour"), "BoroName", "severity").agg(
        F.count("*").alias("collisions")
    )
    flat = counts.select(F.col("window.start").alias("window_start"), "BoroName", "severity", "collisions")
    return _upsert_counts(flat, ["window_start", "BoroName", "severity"], sink_dir, checkpoint_dir, available_now)
