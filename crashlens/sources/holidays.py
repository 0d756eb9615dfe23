"""Landed responses of the public-holiday feed.

Each row is one yearly request with its HTTP status and raw JSON body. A walk
runs backwards from ``start_year`` over ``num_years`` earlier years and stops
at the first year that gave nothing (missing, failed, malformed or empty);
that year and every earlier one are left out. The walk is a small aggregate
over the requested years, not a driver loop.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources import HOLIDAY_RESPONSES, read_declared, table_path

log = logging.getLogger(__name__)

HOLIDAY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# One holiday object of the feed's JSON array.
HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("localName", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("fixed", T.BooleanType()),
        T.StructField("global", T.BooleanType()),
        T.StructField("counties", T.ArrayType(T.StringType())),
        T.StructField("launchYear", T.IntegerType()),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]
)

HOLIDAY_FIELDS = [f.name for f in HOLIDAY_SCHEMA.fields]


def read_holiday_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed responses with the declared schema."""
    return read_declared(spark, table_path(tables_dir, HOLIDAY_RESPONSES), HOLIDAY_RESPONSES_SCHEMA)


def _requested_years(spark: SparkSession, start_year: int, num_years: int) -> DataFrame:
    if num_years < 0:
        raise ValueError("num_years must be >= 0")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start_year), F.lit(start_year - num_years), F.lit(-1))).alias("year")
    )


def feed_coverage(
    responses: DataFrame, start_year: int = 2023, num_years: int = 0, stop_at_gap: bool = True
) -> DataFrame:
    """Status of every requested year and whether the walk used it.

    Columns: year, status ('missing', 'failed', 'malformed', 'empty', 'ok'),
    holidays (objects in the array, 0 unless ok), used, body. With
    ``stop_at_gap=False`` every ok year is used, also below a gap.
    """
    spark = responses.sparkSession
    years = _requested_years(spark, start_year, num_years)
    wanted = responses.where(
        F.col("year").between(start_year - num_years, start_year)
    ).select("year", "http_status", "body")
    n = F.json_array_length("body")
    status = (
        F.when(F.col("http_status").isNull() & F.col("body").isNull(), "missing")
        .when((F.col("http_status") != 200) | F.col("body").isNull(), "failed")
        .when(n.isNull(), "malformed")
        .when(n == 0, "empty")
        .otherwise("ok")
    )
    # The year is unique in the landed table, so this join keeps one row per year.
    joined = years.join(F.broadcast(wanted), "year", "left").select(
        "year",
        status.alias("status"),
        F.when(status == "ok", n).otherwise(0).cast("int").alias("holidays"),
        "body",
    )
    if not stop_at_gap:
        return joined.withColumn("used", F.col("status") == "ok")
    stop = joined.where(F.col("status") != "ok").agg(F.max("year")).scalar()
    used = (F.col("status") == "ok") & (F.col("year") > F.coalesce(stop, F.lit(start_year - num_years - 1)))
    return joined.withColumn("used", used)


def holidays_from_coverage(coverage: DataFrame) -> DataFrame:
    """Explode the used years' JSON arrays into one row per holiday object."""
    parsed = coverage.where("used").select(
        "year", F.explode(F.from_json("body", T.ArrayType(HOLIDAY_SCHEMA))).alias("h")
    )
    return parsed.select("year", *[F.col("h")[f].alias(f) for f in HOLIDAY_FIELDS])


def load_holiday_responses(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0
) -> DataFrame:
    """Holiday rows of the years the backward walk used, duplicates kept."""
    return holidays_from_coverage(
        feed_coverage(read_holiday_responses(spark, tables_dir), start_year, num_years)
    )


def holiday_feed_coverage(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0
) -> DataFrame:
    """Report of the walk: year, status, holidays, used."""
    cov = feed_coverage(read_holiday_responses(spark, tables_dir), start_year, num_years)
    return cov.select("year", "status", "holidays", "used")


def log_feed_coverage(coverage: DataFrame) -> None:
    """Log the years that failed or ended the walk (a handful of rows)."""
    for r in coverage.where(~F.col("used")).select("year", "status").collect():
        log.warning("holiday feed year %s not used: %s", r["year"], r["status"])
