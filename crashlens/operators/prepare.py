"""Parse crash date and time, derive calendar parts, keep years from a start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.dates import month_name, parse_date, time_parts, time_text, weekday_name

PREPARED_EXTRA = ("crash_hour", "crash_day", "crash_month", "crash_year")


def prepare_collisions(
    df: DataFrame, start_year: int = 2023, num_years: int = 0, end_year: int | None = None
) -> DataFrame:
    """Typed crash date, ``HH:mm:ss`` crash time and calendar columns.

    Rows whose date does not parse are dropped by the year filter
    ``crash_year >= start_year - num_years``; by default there is no upper
    bound, and ``end_year`` adds one. Other columns pass through unchanged,
    repeated rows stay.
    """
    hour, minute = time_parts(F.col("crash_time"))
    d = parse_date(F.col("crash_date"))
    out = df.withColumns(
        {
            "crash_date": d,
            "crash_time": time_text(hour, minute),
            "crash_hour": hour,
        }
    )
    out = out.withColumns(
        {
            "crash_day": weekday_name("crash_date"),
            "crash_month": month_name("crash_date"),
            "crash_year": F.year("crash_date"),
        }
    )
    keep = F.col("crash_date") >= F.make_date(F.lit(start_year - num_years), F.lit(1), F.lit(1))
    if end_year is not None:
        keep = keep & (F.col("crash_date") <= F.make_date(F.lit(end_year), F.lit(12), F.lit(31)))
    return out.where(keep)
