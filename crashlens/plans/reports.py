"""Aggregate reports over the final collision table.

Every report is one or two hash aggregations with map-side partial
aggregation, so a hot zone or street collapses before the shuffle. Ranks and
shares are windows over the *aggregated* rows (one row per group), never over
collision rows; top-k per group uses ``row_number`` filters that Spark limits
before and after its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import MONTH_NAMES
from crashlens.functions.text import fold_street, fold_vehicle
from crashlens.plans.common import over_final, over_final_and
from crashlens.sources.crash_reports import FACTOR_COLUMNS, VEHICLE_COLUMNS
from crashlens.sources.zones import read_zone_boundaries

SQ_FT_PER_SQ_MI = 27878400.0


def _count(name: str = "collisions") -> Column:
    return F.count("*").alias(name)


def _sum_long(c: str, name: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)


@over_final
def count_by_borough(final: DataFrame) -> DataFrame:
    """Collisions per zone; a collision in two overlapping zones counts in both."""
    return final.groupBy("BoroName").agg(_count())


@over_final
def count_by_year(final: DataFrame) -> DataFrame:
    """Collisions per crash year; zone-duplicated and repeated rows each count."""
    return final.groupBy("crash_year").agg(_count())


@over_final
def count_by_severity(final: DataFrame) -> DataFrame:
    """Collisions per severity class."""
    return final.groupBy("severity").agg(_count())


@over_final
def count_by_location_type(final: DataFrame) -> DataFrame:
    """Collisions, injured and killed per zone and location type."""
    return final.groupBy("BoroName", "location_type").agg(
        _count(), _sum_long("total_injured", "injured"), _sum_long("total_killed", "killed")
    )


@over_final
def casualty_trend(final: DataFrame) -> DataFrame:
    """Persons injured and killed per year from the person counts only."""
    return final.groupBy("crash_year").agg(
        _sum_long("number_of_persons_injured", "persons_injured"),
        _sum_long("number_of_persons_killed", "persons_killed"),
    )


def _holiday_counts(final: DataFrame) -> DataFrame:
    return final.where(F.col("holiday_name").isNotNull())


@over_final
def count_by_holiday(final: DataFrame) -> DataFrame:
    """Collisions per holiday name, ranked most first (ties by name)."""
    counts = _holiday_counts(final).groupBy("holiday_name").agg(_count("collision_count"))
    w = Window.orderBy(F.desc("collision_count"), F.asc("holiday_name"))
    return counts.withColumn("rank", F.row_number().over(w))


def holiday_year_counts(final: DataFrame) -> DataFrame:
    """Collisions per holiday name and year (holiday rows only)."""
    return _holiday_counts(final).groupBy("holiday_name", "crash_year").agg(_count("collision_count"))


@over_final
def count_by_holiday_year(final: DataFrame) -> DataFrame:
    """Collisions per holiday and year; years without any are absent."""
    return holiday_year_counts(final)


@over_final
def avg_by_holiday(final: DataFrame) -> DataFrame:
    """Mean yearly count per holiday over the years that had a collision."""
    means = holiday_year_counts(final).groupBy("holiday_name").agg(
        F.avg("collision_count").alias("collision_count")
    )
    w = Window.orderBy(F.desc("collision_count"), F.asc("holiday_name"))
    return means.withColumn("rank", F.row_number().over(w))


@over_final
def monthly_pivot(final: DataFrame) -> DataFrame:
    """Year x month counts of non-null collision_id, all twelve months, 0-filled."""
    pivoted = (
        final.groupBy("crash_year")
        .pivot("crash_month", list(MONTH_NAMES))
        .agg(F.count("collision_id"))
    )
    return pivoted.select(
        "crash_year", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in MONTH_NAMES]
    )


@over_final
def severity_by_zone_year(final: DataFrame) -> DataFrame:
    """Collisions per zone, year and severity with the severity's share of the zone-year."""
    counts = final.groupBy("BoroName", "crash_year", "severity").agg(_count())
    w = Window.partitionBy("BoroName", "crash_year")
    return counts.withColumn("share", F.col("collisions") / F.sum("collisions").over(w))


@over_final
def hourly_weekday_profile(final: DataFrame) -> DataFrame:
    """Collisions, injured and killed per weekday and hour (rows with a known hour)."""
    return (
        final.where(F.col("crash_hour").isNotNull())
        .groupBy("crash_day", "crash_hour")
        .agg(_count(), _sum_long("total_injured", "injured"), _sum_long("total_killed", "killed"))
    )


@over_final
def holiday_severity_mix(final: DataFrame) -> DataFrame:
    """Severity shares on holidays and on other days."""
    counts = final.groupBy("is_public_holiday", "severity").agg(_count())
    w = Window.partitionBy("is_public_holiday")
    return counts.withColumn("share", F.col("collisions") / F.sum("collisions").over(w))


@over_final
def vehicle_count_casualties(final: DataFrame) -> DataFrame:
    """Collisions, mean injured and fatal share by number of vehicles involved."""
    return final.groupBy("Number_of_involved_Vehicles").agg(
        _count(),
        F.avg("total_injured").alias("mean_injured"),
        F.avg((F.col("severity") == "Fatal").cast("double")).alias("fatal_share"),
    )


@over_final
def density_grid(final: DataFrame, cell_size: float = 0.005) -> DataFrame:
    """Collisions per (floor(lon / size), floor(lat / size)) cell."""
    cs = F.lit(cell_size)
    cells = final.select(
        F.floor(F.col("longitude") / cs).alias("cell_x"), F.floor(F.col("latitude") / cs).alias("cell_y")
    )
    return cells.groupBy("cell_x", "cell_y").agg(_count()).select(
        "cell_x",
        "cell_y",
        "collisions",
        (F.col("cell_x") * cs).alias("min_lon"),
        (F.col("cell_y") * cs).alias("min_lat"),
    )


@over_final
def preview(final: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order, with their rank.

    Spark plans order-by-limit as a per-partition top-n followed by one merge
    of ``n`` rows per partition; the rank is numbered on those ``n`` rows.
    """
    order = [
        F.asc("crash_date"),
        F.asc_nulls_last("crash_time"),
        F.asc("collision_id"),
        F.asc("ingested_at"),
        F.asc("BoroName"),
    ]
    head = final.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _street_rows(final: DataFrame) -> DataFrame:
    return final.withColumn("street", fold_street("on_street_name")).where(F.col("street").isNotNull())


@over_final
def street_hotspots(final: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` streets with most collisions per zone, with casualties."""
    per = _street_rows(final).groupBy("BoroName", "street").agg(
        _count(), _sum_long("total_injured", "injured"), _sum_long("total_killed", "killed")
    )
    w = Window.partitionBy("BoroName").orderBy(F.desc("collisions"), F.asc("street"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


@over_final
def intersection_hotspots(final: DataFrame, k: int = 25) -> DataFrame:
    """Top street pairs by harmful collisions (then collisions), overall."""
    a, b = fold_street("on_street_name"), fold_street("cross_street_name")
    named = final.where(F.col("location_type") == "intersection").select(
        "BoroName",
        a.alias("_a"),
        b.alias("_b"),
        (F.col("severity") != "No Casualty").cast("long").alias("_harm"),
        "total_injured",
    )
    pairs = named.where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).select(
        "BoroName",
        F.least("_a", "_b").alias("street_a"),
        F.greatest("_a", "_b").alias("street_b"),
        "_harm",
        "total_injured",
    )
    per = (
        pairs.groupBy("BoroName", "street_a", "street_b")
        .agg(_count(), F.sum("_harm").alias("harmful"), _sum_long("total_injured", "injured"))
    )
    order = [F.desc("harmful"), F.desc("collisions"), F.asc("BoroName"), F.asc("street_a"), F.asc("street_b")]
    head = per.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _distinct_with_multiplicity(values: Column, name: str) -> list[Column]:
    """Explode the distinct non-null values of an array with their count in it."""
    v = F.filter(values, lambda x: x.isNotNull())
    return [
        F.explode(F.array_distinct(v)).alias(name),
        v.alias("_all"),
    ]


def _with_multiplicity(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("_mult", F.size(F.filter("_all", lambda x: x == F.col(name)))).drop("_all")


@over_final
def factor_frequency(final: DataFrame) -> DataFrame:
    """Citations of each cleaned factor per zone, rows citing it, their injuries."""
    cited = final.select(
        "BoroName", "total_injured", *_distinct_with_multiplicity(F.array(*FACTOR_COLUMNS), "factor")
    )
    cited = _with_multiplicity(cited, "factor")
    return cited.groupBy("BoroName", "factor").agg(
        F.sum("_mult").cast("bigint").alias("citations"),
        _count(),
        _sum_long("total_injured", "injured"),
    )


@over_final
def vehicle_type_frequency(final: DataFrame) -> DataFrame:
    """Folded vehicle types: slots holding them, rows with them, deaths."""
    folded = F.array(*[fold_vehicle(c) for c in VEHICLE_COLUMNS])
    rows = final.select("total_killed", *_distinct_with_multiplicity(folded, "vehicle_type"))
    rows = _with_multiplicity(rows, "vehicle_type")
    return rows.groupBy("vehicle_type").agg(
        F.sum("_mult").cast("bigint").alias("appearances"),
        _count(),
        _sum_long("total_killed", "killed"),
    )


@over_final
def vehicle_pair_counts(final: DataFrame) -> DataFrame:
    """Unordered pairs of folded vehicle types among a collision's five slots."""
    t = [fold_vehicle(c) for c in VEHICLE_COLUMNS]
    pairs = []
    for i in range(len(t)):
        for j in range(i + 1, len(t)):
            pairs.append(
                F.when(
                    t[i].isNotNull() & t[j].isNotNull(),
                    F.struct(F.least(t[i], t[j]).alias("type_a"), F.greatest(t[i], t[j]).alias("type_b")),
                )
            )
    rows = final.select(*_distinct_with_multiplicity(F.array(*pairs), "pair"))
    rows = _with_multiplicity(rows, "pair")
    return rows.groupBy(F.col("pair.type_a").alias("type_a"), F.col("pair.type_b").alias("type_b")).agg(
        F.sum("_mult").cast("bigint").alias("pairs"), _count()
    )


@over_final
def factor_severity_lift(final: DataFrame, min_collisions: int = 30) -> DataFrame:
    """Harmful share of rows citing a factor, relative to the overall share."""
    harmful = (F.col("severity") != "No Casualty").cast("double")
    overall = final.agg(F.avg(harmful)).scalar()
    cited = final.select(
        harmful.alias("_harm"),
        F.explode(F.array_distinct(F.filter(F.array(*FACTOR_COLUMNS), lambda x: x.isNotNull()))).alias("factor"),
    )
    per = cited.groupBy("factor").agg(_count(), F.avg("_harm").alias("harmful_share"))
    return per.where(F.col("collisions") >= min_collisions).withColumn(
        "lift", F.try_divide(F.col("harmful_share"), overall)
    )


@over_final_and(lambda spark, tables_dir, _params: read_zone_boundaries(spark, tables_dir))
def zone_collision_density(final: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Collisions and injuries per square mile of every zone of the layer,
    zones without collisions included (area in US survey square feet)."""
    per = final.groupBy("BoroName").agg(_count(), _sum_long("total_injured", "injured"))
    zones = boundaries.select("zone_id", "zone_name", "shape_area_sqft")
    joined = zones.join(per, zones["zone_name"] == per["BoroName"], "left")
    area = F.col("shape_area_sqft") / F.lit(SQ_FT_PER_SQ_MI)
    collisions = F.coalesce(F.col("collisions"), F.lit(0)).cast("bigint")
    return joined.select(
        "zone_id",
        "zone_name",
        collisions.alias("collisions"),
        area.alias("area_sq_mi"),
        F.try_divide(collisions, area).alias("per_sq_mi"),
        F.coalesce(F.col("injured"), F.lit(0)).cast("bigint").alias("injured"),
    )


ROAD_USERS = ("pedestrians", "cyclist", "motorist")


@over_final
def road_user_casualties(final: DataFrame) -> DataFrame:
    """Injured and killed per zone and year by road-user type (pedestrians,
    cyclists, motorists), from the breakdown columns, one row per type."""
    per = final.groupBy("BoroName", "crash_year").agg(
        *[
            _sum_long(f"number_of_{u}_{what}", f"{u}_{what}")
            for u in ROAD_USERS
            for what in ("injured", "killed")
        ]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(u).alias("road_user"),
                F.col(f"{u}_injured").alias("injured"),
                F.col(f"{u}_killed").alias("killed"),
            )
            for u in ROAD_USERS
        ]
    )
    return per.select("BoroName", "crash_year", F.inline(entries))


@over_final
def factor_trend(final: DataFrame) -> DataFrame:
    """Citations of each cleaned cause per year and its share of that year's
    citations, to see which causes grow or fade."""
    cited = final.select("crash_year", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor")).where(
        F.col("factor").isNotNull()
    )
    counts = cited.groupBy("crash_year", "factor").agg(F.count("*").alias("citations"))
    w = Window.partitionBy("crash_year")
    return counts.withColumn("share", F.col("citations") / F.sum("citations").over(w))
