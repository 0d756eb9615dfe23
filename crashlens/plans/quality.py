"""Data-quality audits of landed collision records and the job's stages.

Rule checks are row-local expressions (no shuffle); monthly scorecards are
one partial aggregation keyed by landing month. Version audits group by
collision_id, which holds at most a few landings each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.dates import parse_date, time_parts
from crashlens.functions.text import clean_factor
from crashlens.operators import profile as prof
from crashlens.operators.clean import PLACE_COLUMNS, ZERO_LOCATION
from crashlens.operators.prepare import prepare_collisions
from crashlens.plans.etl import JobParams, stages
from crashlens.sources.crash_reports import FACTOR_COLUMNS, PERSON_COUNTS, load_crash_reports

RULES = ("bad_date", "null_date", "bad_time", "fractional_count", "zero_location", "no_place", "incomplete")


def _fractional(c: Column) -> Column:
    return c.isNotNull() & (c != F.floor(c))


def rule_checks(landed: DataFrame) -> list[tuple[str, Column, Column]]:
    """(rule, broken?, offending text) for each rule, over lenient-loaded rows."""
    date_ok = parse_date(F.col("crash_date")).isNotNull()
    hour, _ = time_parts(F.col("crash_time"))
    inj, kil = (F.col(c) for c in PERSON_COUNTS)
    frac_value = F.when(_fractional(inj), inj.cast("string")).when(_fractional(kil), kil.cast("string"))
    no_place = F.lit(True)
    for c in PLACE_COLUMNS:
        no_place = no_place & F.col(c).isNull()
    incomplete = F.col("vehicle_type_code_1").isNull() | inj.isNull() | kil.isNull()
    return [
        ("bad_date", F.col("crash_date").isNotNull() & ~date_ok, F.col("crash_date")),
        ("null_date", F.col("crash_date").isNull(), F.lit(None).cast("string")),
        ("bad_time", F.col("crash_time").isNotNull() & hour.isNull(), F.col("crash_time")),
        ("fractional_count", _fractional(inj) | _fractional(kil), frac_value),
        ("zero_location", F.col("location").eqNullSafe(ZERO_LOCATION), F.lit(None).cast("string")),
        ("no_place", no_place, F.lit(None).cast("string")),
        ("incomplete", incomplete, F.lit(None).cast("string")),
    ]


def broken_rules(landed: DataFrame) -> DataFrame:
    """One row per (landed row, broken rule): collision_id, ingested_at, rule, bad_value."""
    checks = rule_checks(landed)
    hits = F.array(
        *[
            F.when(broken, F.struct(F.lit(rule).alias("rule"), value.alias("bad_value")))
            for rule, broken, value in checks
        ]
    )
    return landed.select(
        "collision_id", "ingested_at", F.inline(F.filter(hits, lambda h: h.isNotNull()))
    )


def validate_crash_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report of every landed record that breaks a data rule."""
    return broken_rules(load_crash_reports(spark, tables_dir, strict=False))


def write_quarantine(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the rule violations of every landed record to ``path``."""
    validate_crash_reports(spark, tables_dir).write.mode("overwrite").parquet(path)


def quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of landed rows breaking each rule, per landing month."""
    landed = load_crash_reports(spark, tables_dir, strict=False)
    checks = rule_checks(landed)
    month = F.trunc(F.col("ingested_at").cast("date"), "month").alias("landing_month")
    sums = landed.groupBy(month).agg(
        F.count("*").alias("rows_landed"),
        *[F.sum(F.coalesce(broken, F.lit(False)).cast("long")).alias(rule) for rule, broken, _ in checks],
    )
    entries = F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("rows_broken")) for rule in RULES]
    )
    long = sums.select("landing_month", "rows_landed", F.inline(entries))
    return long.select(
        "landing_month",
        "rule",
        "rows_landed",
        F.col("rows_broken").cast("bigint").alias("rows_broken"),
        (F.col("rows_broken") / F.col("rows_landed")).alias("share"),
    )


def late_arrival_report(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per landing month: rows, rows later than ``late_days``, undated rows, max lag."""
    landed = load_crash_reports(spark, tables_dir)
    d = parse_date(F.col("crash_date"))
    lag = F.datediff(F.col("ingested_at").cast("date"), d)
    month = F.trunc(F.col("ingested_at").cast("date"), "month").alias("landing_month")
    return landed.groupBy(month).agg(
        F.count("*").alias("rows_landed"),
        F.count(F.when(lag > late_days, 1)).alias("late_rows"),
        F.count(F.when(d.isNull(), 1)).alias("undated_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def latest_versions(landed: DataFrame) -> DataFrame:
    """Keep the latest landing of each collision_id (identical copies count once).

    A per-key top-1: Spark sorts within the shuffle on collision_id and keeps
    one row per key, discarding earlier versions before and after the shuffle.
    """
    w = Window.partitionBy("collision_id").orderBy(F.desc("ingested_at"))
    return landed.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def latest_crash_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landing of every collision_id."""
    return latest_versions(load_crash_reports(spark, tables_dir))


def row_fingerprint(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two independent hashes (64 and 32 bit) of ``columns``, nulls compared as
    equal: each value is hashed together with its null flag, so a null and an
    empty or zero value never hash alike."""
    fields = [F.struct(F.col(c).isNull(), F.col(c)) for c in columns]
    return [F.xxhash64(*fields), F.hash(*fields)]


def duplicate_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """collision_ids landed more than once, with versions and whether they changed.

    Two hash aggregations on narrow rows: first per (collision_id,
    ingested_at), keeping a fingerprint of the other columns (copies share
    it), then per collision_id. ``changed`` is true when the fingerprints of
    an id differ; a change goes unnoticed only if 96 hash bits collide.
    """
    landed = load_crash_reports(spark, tables_dir)
    others = [c for c in landed.columns if c not in ("collision_id", "ingested_at")]
    h64, h32 = row_fingerprint(landed, others)
    per_version = landed.groupBy("collision_id", "ingested_at").agg(
        F.count("*").alias("copies"),
        F.min(h64).alias("lo64"),
        F.max(h64).alias("hi64"),
        F.min(h32).alias("lo32"),
        F.max(h32).alias("hi32"),
    )
    per_id = per_version.groupBy("collision_id").agg(
        F.sum("copies").alias("landings"),
        F.count("*").alias("versions"),
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"),
        ((F.min("lo64") != F.max("hi64")) | (F.min("lo32") != F.max("hi32"))).alias("changed"),
    )
    return per_id.where("landings > 1").select(
        "collision_id",
        F.col("landings").cast("bigint").alias("landings"),
        "versions",
        "first_landed",
        "last_landed",
        "changed",
    )


def null_numeric_columns(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """Blank numeric and boolean values of the chosen columns; text is kept."""
    df = load_crash_reports(spark, tables_dir)
    return null_numeric(df, list(FACTOR_COLUMNS) if columns is None else columns)


def null_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null out the numeric and boolean columns among ``columns``; other columns unchanged."""
    chosen = set(columns)
    cols = []
    for f in df.schema.fields:
        numeric = isinstance(f.dataType, (T.NumericType, T.BooleanType))
        if f.name in chosen and numeric:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def factor_cleanup_audit(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0
) -> DataFrame:
    """How each raw cause text maps to its cleaned value, with occurrences."""
    prepared = prepare_collisions(load_crash_reports(spark, tables_dir), start_year, num_years)
    raw = prepared.select(F.explode(F.array(*FACTOR_COLUMNS)).alias("raw_value")).where(
        F.col("raw_value").isNotNull()
    )
    counts = raw.groupBy("raw_value").agg(F.count("*").alias("occurrences"))
    cleaned = clean_factor(F.col("raw_value"))
    return counts.select(
        "raw_value",
        cleaned.alias("cleaned_value"),
        "occurrences",
        (cleaned.isNull() | (cleaned != F.col("raw_value"))).alias("changed"),
    )


def _stage_frames(spark, tables_dir, start_year, num_years, region) -> dict[str, DataFrame]:
    return stages(spark, tables_dir, JobParams(start_year, num_years, region), keep_prepared=True)


def profile_table(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Row count, column count and each column's name, type and position per stage."""
    frames = _stage_frames(spark, tables_dir, start_year, num_years, region)
    out = None
    for name, df in frames.items():
        part = prof.shape_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def profile_nulls(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """Percent missing per column per stage, ranked highest first."""
    frames = _stage_frames(spark, tables_dir, start_year, num_years, region)
    out = None
    for name, df in frames.items():
        part = prof.null_profile(df, name).withColumn("rank", F.col("rank").cast("int"))
        out = part if out is None else out.unionByName(part)
    return out


def null_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of null indicators for every pair of raw columns."""
    return prof.null_correlation(load_crash_reports(spark, tables_dir))
