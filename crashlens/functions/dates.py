"""Date and time-of-day parsing that never raises, even with ANSI mode on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts a landed crash date may have: US month/day/year, ISO date, and ISO
# date with a midnight time part.
CRASH_DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss.SSS")

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

_TIME_PATTERN = r"^(\d{1,2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: tuple[str, ...] = CRASH_DATE_FORMATS) -> Column:
    """First format that parses the whole text wins; anything else is null."""
    c = _col(c)
    parsed = [F.to_date(F.try_to_timestamp(c, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*parsed)


def time_parts(c: Column | str) -> tuple[Column, Column]:
    """Parse ``H:mm`` (hour 0-23, minute 00-59).

    Returns ``(hour, minute)`` as ints, both null for anything else.
    """
    c = _col(c)
    h = F.regexp_extract(c, _TIME_PATTERN, 1)
    m = F.regexp_extract(c, _TIME_PATTERN, 2)
    ok = c.rlike(_TIME_PATTERN) & (h.cast("int") <= 23) & (m.cast("int") <= 59)
    return F.when(ok, h.cast("int")), F.when(ok, m.cast("int"))


def time_text(hour: Column, minute: Column) -> Column:
    """``HH:mm:ss`` text from hour and minute; null if either is null."""
    two_digits = lambda c: F.lpad(c.cast("string"), 2, "0")
    return F.concat(two_digits(hour), F.lit(":"), two_digits(minute), F.lit(":00"))


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name ('Tuesday')."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name ('July')."""
    return F.date_format(_col(d), "MMMM")


def first_of_month(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def crash_moment(date_col: str = "crash_date", hour_col: str = "crash_hour", time_col: str = "crash_time") -> Column:
    """Crash date plus its ``HH:mm:ss`` time as a timestamp without zone;
    null when the time is unknown."""
    d = F.col(date_col)
    minute = F.substring(time_col, 4, 2).cast("int")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.col(hour_col), minute, F.lit(0))
