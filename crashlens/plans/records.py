"""Jobs over the landed collision records themselves: their versions over time,
collisions that followed others, and positions for those that lack one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.dates import crash_moment, parse_date
from crashlens.functions.geo import EARTH_METRES
from crashlens.functions.text import fold_street
from crashlens.operators.clean import PLACE_COLUMNS, REQUIRED_COLUMNS, ZERO_LOCATION
from crashlens.operators.prepare import prepare_collisions
from crashlens.operators.spatial import nearest_zone, zone_join
from crashlens.plans.quality import latest_versions
from crashlens.sources import staged
from crashlens.sources.crash_reports import load_crash_reports
from crashlens.sources.zones import load_zone_boundaries

#: Side of the cubes, in metres, and length of the spans, in minutes, in which
#: collisions look for earlier ones; both are a few times the usual reach.
CUBE_METRES, SPAN_MINUTES = 3000, 360


def version_history(landed: DataFrame) -> DataFrame:
    """Every landed version with the time it was valid and what it changed.

    ``landed`` holds loaded records; copies of a landing make one version. One
    shuffle brings the landings of a collision together, and they are compared
    in their sorted order.
    """
    others = [c for c in landed.columns if c not in ("collision_id", "ingested_at")]
    in_order = Window.partitionBy("collision_id").orderBy("ingested_at")
    first = ~F.lag("ingested_at").over(in_order).eqNullSafe(F.col("ingested_at"))
    versions = landed.withColumn("_first", first).where("_first").drop("_first")
    before = F.lag(F.struct(*others)).over(in_order)
    compared = versions.withColumns(
        {"_before": before, "version": F.row_number().over(in_order).cast("int"), "valid_to": F.lead("ingested_at").over(in_order)}
    )
    changes = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.`{c}`")), F.lit(c)) for c in others]), lambda name: name.isNotNull()
    )
    return compared.select(
        "collision_id",
        "version",
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.when(F.col("version") > 1, changes).alias("changed_columns"),
        *others,
    )


def collision_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history of all landed records, written and read back."""
    return staged(version_history(load_crash_reports(spark, tables_dir)), "version-history")


def _metres_apart(a: str, b: str) -> Column:
    lat = lambda side: F.radians(F.col(f"{side}_latitude"))
    half = lambda angle: F.sin(angle / 2) * F.sin(angle / 2)
    turn = half(lat(b) - lat(a)) + F.cos(lat(a)) * F.cos(lat(b)) * half(F.radians(F.col(f"{b}_longitude") - F.col(f"{a}_longitude")))
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(turn, F.lit(1.0))))


def followed_collisions(collisions: DataFrame, minutes: int = 120, metres: float = 1000.0) -> DataFrame:
    """Collisions with at least one earlier one within ``minutes`` and ``metres``.

    ``collisions``: ``collision_id, crash_at, latitude, longitude``, none null.
    Space is cut into cubes around the earth's centre, so neither the poles nor
    the date line need care, and time into spans. An earlier collision is sent to
    every cube and span that its reach touches, a later one only to its own, so
    each pair meets once. Collisions at one place and minute travel as one row.

    Pairs grow faster than collisions, so each costs little: distances are
    compared along the chord, and the spots are numbered in the order in which
    they are preferred, so that the primary of a collision is a greatest number.
    """
    minute = F.floor(F.unix_seconds(F.col("crash_at").cast("timestamp")) / 60)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = ["crash_at", "latitude", "longitude"]
    preferred = Window.partitionBy("minute").orderBy("least_id", *place)
    spots = (
        collisions.groupBy(*place)
        .agg(F.count("*").alias("n"), F.min("collision_id").alias("least_id"))
        .withColumn("minute", minute)
        .withColumn("spot", F.shiftleft(F.col("minute") + 1, 31) - F.row_number().over(preferred))
        .withColumns({"x": EARTH_METRES * F.cos(lat) * F.cos(lon), "y": EARTH_METRES * F.cos(lat) * F.sin(lon), "z": EARTH_METRES * F.sin(lat)})
    )
    spots = staged(spots, "collision-spots")
    axes = ("x", "y", "z")
    cell = lambda value: F.floor(value / CUBE_METRES)
    later = spots.select(
        F.floor(F.col("minute") / SPAN_MINUTES).alias("span"), *[cell(F.col(a)).alias(f"c{a}") for a in axes],
        F.col("minute").alias("b_minute"), *[F.col(a).alias(f"b_{a}") for a in axes], *place,
    )
    earlier = spots.select("n", "spot", F.col("minute").alias("a_minute"), *[F.col(a).alias(f"a_{a}") for a in axes])
    earlier = earlier.withColumn("span", F.explode(F.sequence(F.floor((F.col("a_minute") + 1) / SPAN_MINUTES), F.floor((F.col("a_minute") + minutes) / SPAN_MINUTES))))
    for a in axes:
        earlier = earlier.withColumn(f"c{a}", F.explode(F.sequence(cell(F.col(f"a_{a}") - metres - 1), cell(F.col(f"a_{a}") + metres + 1))))
    after = F.col("b_minute") - F.col("a_minute")
    gaps = [F.col(f"b_{a}") - F.col(f"a_{a}") for a in axes]
    chord = 2 * EARTH_METRES * math.sin(min(metres / EARTH_METRES, math.pi) / 2)
    near = later.join(earlier, ["span", *(f"c{a}" for a in axes)]).where(after.between(1, minutes) & (sum(gap * gap for gap in gaps) <= chord * chord))
    found = near.groupBy(*place, "b_minute").agg(F.sum("n").alias("preceding"), F.max("spot").alias("spot"))
    primary = spots.select("spot", F.col("least_id").alias("primary_id"), F.col("minute").alias("a_minute"), F.col("latitude").alias("a_latitude"), F.col("longitude").alias("a_longitude"))
    followed = found.join(primary, "spot").withColumns({"minutes_after": after.cast("int"), "b_latitude": F.col("latitude"), "b_longitude": F.col("longitude")})
    followed = followed.select(*place, "preceding", "primary_id", "minutes_after", _metres_apart("a", "b").alias("metres"))
    return collisions.join(followed, place).select("collision_id", "crash_at", "preceding", "primary_id", "minutes_after", "metres")


def _located() -> Column:
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return known & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))


def secondary_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions within two hours and one kilometre after an earlier one."""
    prepared = prepare_collisions(latest_versions(load_crash_reports(spark, tables_dir)), start_year=1)
    placed = prepared.where(_located()).select("collision_id", crash_moment().alias("crash_at"), "latitude", "longitude")
    # filtered once written: a filter before that would parse every date and time again
    return followed_collisions(staged(placed, "placed-collisions").where("crash_at is not null"))


def recover_positions(collisions: DataFrame) -> DataFrame:
    """A position for every collision that lacks one but names its intersection:
    the median latitude and longitude of the located ones there.

    The order of the two streets does not matter, nor do case and spacing.
    """
    on, cross = fold_street("on_street_name"), fold_street("cross_street_name")
    named = collisions.select("collision_id", "latitude", "longitude", on.alias("_on"), cross.alias("_cross")).where("_on is not null and _cross is not null")
    named = named.select("collision_id", "latitude", "longitude", F.least("_on", "_cross").alias("street_a"), F.greatest("_on", "_cross").alias("street_b"))
    pair = ["street_a", "street_b"]
    missing = named.where(~_located()).select("collision_id", *pair)
    medians = named.where(_located()).join(missing.select(*pair).distinct(), pair, "left_semi").groupBy(*pair).agg(
        F.count("*").alias("witnesses"), F.median("latitude").alias("latitude"), F.median("longitude").alias("longitude")
    )
    return missing.join(medians, pair, "left").select(
        "collision_id", *pair, F.coalesce("witnesses", F.lit(0)).cast("long").alias("witnesses"), "latitude", "longitude"
    )


def recover_missing_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovered positions among the latest versions of all collisions."""
    return recover_positions(latest_versions(load_crash_reports(spark, tables_dir)))


def dropped_collisions(spark: SparkSession, tables_dir: str, start_year: int = 2023) -> DataFrame:
    """Every landed record that gives no row of the final table, with the first
    rule that dropped it; written and read back."""
    prepared = load_crash_reports(spark, tables_dir).withColumn("crash_year", F.year(parse_date("crash_date")))
    nowhere, lacking, unplaced = F.lit(True), F.lit(False), F.lit(False)
    for c in PLACE_COLUMNS:
        nowhere = nowhere & F.col(c).isNull()
    for c in REQUIRED_COLUMNS:
        lacking = lacking | F.col(c).isNull()
    for c in ("location", "longitude", "latitude"):
        unplaced = unplaced | F.col(c).isNull()
    reason = (
        F.when(F.col("crash_year").isNull(), "undated")
        .when(F.col("crash_year") < start_year, "before_start_year")
        .when(F.col("location") == ZERO_LOCATION, "zero_location")
        .when(nowhere, "no_place")
        .when(lacking, "incomplete")
        .when(unplaced, "no_position")
    )
    judged = prepared.select("collision_id", "ingested_at", "crash_year", "longitude", "latitude", reason.alias("reason"))
    open_ = zone_join(judged.where("reason is null"), load_zone_boundaries(spark, tables_dir), how="left")
    outside = open_.where("zone_id is null").withColumn("reason", F.lit("no_zone"))
    columns = ["collision_id", "ingested_at", "crash_year", "reason"]
    return staged(judged.where("reason is not null").select(*columns).unionByName(outside.select(*columns)), "dropped-collisions")


def nearest_zone_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest zone of every located collision that lies in none."""
    zones = load_zone_boundaries(spark, tables_dir)
    located = latest_versions(load_crash_reports(spark, tables_dir)).where(_located()).select("collision_id", "latitude", "longitude")
    outside = zone_join(located, zones, how="left").where("zone_id is null").drop("zone_id", "zone_name")
    return nearest_zone(staged(outside, "outside-zones"), zones)


def figure_revisions(landed: DataFrame) -> DataFrame:
    """How the collisions, injured and killed of each crash month changed from
    one landing month to the next.

    A collision counts in the latest version landed by the end of a month. One
    shuffle by collision finds the versions that closed a month; each adds its
    figures to its crash month and takes those of the version before it away.
    What is summed from there on has one row per crash month and landing month.
    """
    in_order = Window.partitionBy("collision_id").orderBy("ingested_at")
    figures = ("collisions", "injured", "killed")
    versions = landed.select(
        "collision_id",
        "ingested_at",
        F.trunc("ingested_at", "month").alias("landing_month"),
        F.struct(
            F.trunc(parse_date("crash_date"), "month").alias("crash_month"),
            F.lit(1).cast("bigint").alias("collisions"),
            F.coalesce("number_of_persons_injured", F.lit(0)).cast("bigint").alias("injured"),
            F.coalesce("number_of_persons_killed", F.lit(0)).cast("bigint").alias("killed"),
        ).alias("now"),
    )
    closing = versions.withColumn("next", F.lead("landing_month").over(in_order)).where(~F.col("next").eqNullSafe(F.col("landing_month")))
    both = closing.withColumn("before", F.lag("now").over(in_order))
    part = lambda side, sign: F.struct(F.col(f"{side}.crash_month").alias("crash_month"), *[(F.col(f"{side}.{c}") * sign).alias(c) for c in figures])
    deltas = both.select("landing_month", F.inline(F.array(part("now", 1), part("before", -1)))).where("crash_month is not null")
    changes = deltas.groupBy("crash_month", "landing_month").agg(*[F.sum(c).alias(c) for c in figures])
    changes = changes.where(" or ".join(f"{c} != 0" for c in figures))
    month = Window.partitionBy("crash_month").orderBy("landing_month")
    known = changes.select("crash_month", "landing_month", F.row_number().over(month).cast("int").alias("revision"), *[F.sum(c).over(month).alias(c) for c in figures])
    final = F.max_by("collisions", "revision").over(Window.partitionBy("crash_month"))
    return known.withColumn("completeness", F.try_divide(F.col("collisions"), final))


def monthly_figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions of each month's figures as late records and corrections landed."""
    return figure_revisions(load_crash_reports(spark, tables_dir))
