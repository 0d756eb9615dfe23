"""Regional holiday calendar: one row per date with merged names.

The region rule keeps a holiday if any element of ``counties`` contains the
region code as a case-sensitive substring (so ``US-NYQ`` matches ``US-NY``),
if ``counties`` is null, or if ``global`` is true. The predicate is never
null, so kept and rejected rows partition the input exactly.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

NAME_SEPARATOR = " / "


def region_rule(region: str = "US-NY") -> Column:
    """Never-null predicate: the holiday applies to ``region``."""
    matches = F.coalesce(F.exists("counties", lambda c: c.contains(region)), F.lit(False))
    return matches | F.col("counties").isNull() | F.coalesce(F.col("global"), F.lit(False))


def keep_region(holidays: DataFrame, region: str = "US-NY") -> DataFrame:
    """Holiday rows the region rule keeps."""
    return holidays.where(region_rule(region))


def reject_region(holidays: DataFrame, region: str = "US-NY") -> DataFrame:
    """Exact complement of :func:`keep_region`, for the audit log."""
    return holidays.where(~region_rule(region)).select("year", "date", "localName", "counties", "global")


def merge_names(holidays: DataFrame) -> DataFrame:
    """One row per parsed date; distinct names sorted by code point, joined."""
    named = holidays.where(F.col("date").isNotNull() & F.col("localName").isNotNull()).select(
        F.to_date(F.try_to_timestamp("date", F.lit("yyyy-MM-dd"))).alias("holiday_date"),
        "localName",
    )
    return (
        named.where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.array_join(F.array_sort(F.collect_set("localName")), NAME_SEPARATOR).alias("holiday_name"))
    )


def holiday_calendar(holidays: DataFrame, region: str = "US-NY") -> DataFrame:
    """holiday_date (unique), holiday_name."""
    return merge_names(keep_region(holidays, region))


def duplicate_dates(holidays: DataFrame, region: str = "US-NY") -> DataFrame:
    """Dates occurring more than once before merging (raw text) and after.

    The 'after' stage must be empty; a non-empty one means the calendar would
    multiply collision rows in the join.
    """
    before = (
        keep_region(holidays, region)
        .groupBy(F.col("date").alias("date"))
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
        .select(F.lit("before").alias("stage"), "date", "occurrences")
    )
    after = (
        holiday_calendar(holidays, region)
        .groupBy(F.date_format("holiday_date", "yyyy-MM-dd").alias("date"))
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
        .select(F.lit("after").alias("stage"), "date", "occurrences")
    )
    return before.unionByName(after)


def log_rejected(holidays: DataFrame, region: str = "US-NY") -> None:
    """Write the rejected holiday rows to the log (the feed is small)."""
    for r in reject_region(holidays, region).collect():
        log.info("holiday outside region %s: %s %s %s", region, r["date"], r["localName"], r["counties"])


def check_unique_dates(holidays: DataFrame, region: str = "US-NY") -> None:
    """Log dates that several holidays share; fail if merging left any of them twice."""
    for r in duplicate_dates(holidays, region).collect():
        if r["stage"] == "after":
            raise ValueError(f"holiday date {r['date']} occurs {r['occurrences']} times in the calendar")
        log.info("holiday date %s occurs %s times before merging names", r["date"], r["occurrences"])
