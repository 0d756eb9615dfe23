"""Cleaning and feature derivation for prepared collisions.

Row filters run before the zone join (they only read the record's own
columns), so the join sees fewer rows; the result is the same as joining
first, since a filter on left-side columns commutes with a left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import clean_factor
from crashlens.operators.spatial import zone_join
from crashlens.sources.crash_reports import FACTOR_COLUMNS, PERSON_COUNTS, VEHICLE_COLUMNS

ZERO_LOCATION = "(0.0, 0.0)"
PLACE_COLUMNS = ("location", "longitude", "latitude", "borough", "zip_code")
REQUIRED_COLUMNS = ("vehicle_type_code_1",) + PERSON_COUNTS
DERIVED_COLUMNS = ("total_injured", "total_killed", "severity", "location_type")


def vehicle_count(cols: tuple[str, ...] = VEHICLE_COLUMNS) -> Column:
    """Number of non-null vehicle type slots (0-5)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def casualty_total(df: DataFrame, word: str) -> Column:
    """Sum of every column whose lower-cased name contains ``word``, nulls as 0.

    Derived totals are excluded so a second pass cannot count them again.
    """
    cols = [c for c in df.columns if word in c.lower() and c not in DERIVED_COLUMNS]
    total = F.lit(0).cast("bigint")
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("bigint"), F.lit(0))
    return total


def severity(killed: Column, injured: Column) -> Column:
    """'Fatal' if anyone was killed, else 'Injury' if anyone was hurt, else 'No Casualty'."""
    return F.when(killed > 0, "Fatal").when(injured > 0, "Injury").otherwise("No Casualty")


def location_type(on_street: Column, cross_street: Column) -> Column:
    """'intersection' with both streets, 'mid_block' with the on-street only, else 'off_street'."""
    return (
        F.when(on_street.isNotNull() & cross_street.isNotNull(), "intersection")
        .when(on_street.isNotNull(), "mid_block")
        .otherwise("off_street")
    )


def clean_factors(df: DataFrame, cols: tuple[str, ...] = FACTOR_COLUMNS) -> DataFrame:
    """Apply the cause-text rule to the five factor columns."""
    return df.withColumns({c: clean_factor(F.col(c)) for c in cols})


def drop_unusable(df: DataFrame) -> DataFrame:
    """Drop the no-fix sentinel, rows with no place at all, incomplete rows."""
    not_zero = ~F.col("location").eqNullSafe(ZERO_LOCATION)
    has_place = F.lit(False)
    for c in PLACE_COLUMNS:
        has_place = has_place | F.col(c).isNotNull()
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return df.where(not_zero & has_place & complete)


def attach_zones(df: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Zone join renamed to the table's columns: geometry, index__borough, BoroName."""
    geometry = F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")),
    )
    joined = zone_join(df, zones, how=how)
    return joined.withColumn("geometry", geometry).withColumnsRenamed(
        {"zone_id": "index__borough", "zone_name": "BoroName"}
    )


def add_casualty_features(df: DataFrame) -> DataFrame:
    """Add total_injured, total_killed, severity and location_type."""
    out = df.withColumns(
        {"total_injured": casualty_total(df, "injured"), "total_killed": casualty_total(df, "killed")}
    )
    return out.withColumns(
        {
            "severity": severity(F.col("total_killed"), F.col("total_injured")),
            "location_type": location_type(F.col("on_street_name"), F.col("cross_street_name")),
        }
    )


def clean_collisions(df: DataFrame, zones: DataFrame, how: str = "left") -> DataFrame:
    """Vehicle count, cleaned causes, zones, row filters, casualty features.

    ``zones`` holds polygons in degrees. Column order: the input columns, then
    Number_of_involved_Vehicles, geometry, index__borough, BoroName,
    total_injured, total_killed, severity, location_type.
    """
    base_cols = df.columns
    out = df.withColumn("Number_of_involved_Vehicles", vehicle_count())
    out = clean_factors(out)
    out = drop_unusable(out)
    out = attach_zones(out, zones, how=how)
    out = add_casualty_features(out)
    return out.select(
        *base_cols,
        "Number_of_involved_Vehicles",
        "geometry",
        "index__borough",
        "BoroName",
        *DERIVED_COLUMNS,
    )
