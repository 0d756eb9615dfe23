"""Point-in-polygon zone join.

Catalyst has no spatial index, so the zone layer is turned into a *band
index*: the plane is cut into horizontal bands of ``band_deg`` degrees of
latitude, and every zone keeps, per band, only the edges whose latitude range
meets that band. A horizontal ray from a point can only cross edges that span
the point's latitude, and all of those lie in the point's band, so the
even-odd test over one band's edges is exact while touching only a few dozen
edges even for ragged shorelines.

The join is then an equi-join on the band number plus a residual predicate
(x-range check and the crossing test). The band index depends only on the
zone layer, never on the collision data; its size is measured before it is
broadcast. Beyond the limit it is joined by a shuffle on (band, salt): each
band row is repeated for ``salt_buckets`` salts and every point takes a salt
from a hash of its coordinates, so a dense area (one band holding a large
share of the points) is spread over that many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.geo import EARTH_METRES, polygon_edges, strictly_inside

DEFAULT_BAND_DEG = 0.0005
# Largest band index, in edge entries, that is broadcast (about 32 bytes each).
MAX_BROADCAST_EDGES = 4_000_000
SALT_BUCKETS = 16


def zone_edges(zones: DataFrame) -> DataFrame:
    """One row ``zone_id, zone_name, e`` per edge of the layer; two equal
    successive vertices make no edge."""
    e = zones.select("zone_id", "zone_name", F.explode(polygon_edges(F.col("polygons"))).alias("e"))
    return e.where((F.col("e.x1") != F.col("e.x2")) | (F.col("e.y1") != F.col("e.y2")))


def zone_bands(zones: DataFrame, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """zone_id, zone_name, band, xmin, xmax, edges for every band a zone meets."""
    e = zone_edges(zones)
    lo = F.floor(F.least(e["e.y1"], e["e.y2"]) / F.lit(band_deg))
    hi = F.floor(F.greatest(e["e.y1"], e["e.y2"]) / F.lit(band_deg))
    banded = e.select("zone_id", "zone_name", "e", F.explode(F.sequence(lo, hi)).alias("band"))
    return banded.groupBy("zone_id", "zone_name", "band").agg(
        F.min(F.least("e.x1", "e.x2")).alias("xmin"),
        F.max(F.greatest("e.x1", "e.x2")).alias("xmax"),
        F.collect_list("e").alias("edges"),
    )


def band_index_edges(bands: DataFrame) -> int:
    """Edge entries in a band index (an aggregate over the small zone layer)."""
    return bands.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0]


def zone_join(
    points: DataFrame,
    zones: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    how: str = "left",
    band_deg: float = DEFAULT_BAND_DEG,
    max_broadcast_edges: int = MAX_BROADCAST_EDGES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Attach ``zone_id`` and ``zone_name`` of every zone strictly containing
    the point; one row per containing zone, or (left join) one row with null
    zone columns if none. Points on an edge or vertex, in a hole, or with a
    null coordinate are in no zone.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    missing = {lon, lat} - set(points.columns)
    if missing:
        raise ValueError(f"missing required columns: {sorted(missing)}")
    bands = zone_bands(zones, band_deg)
    small = band_index_edges(bands) <= max_broadcast_edges
    bands = bands.select(
        F.col("zone_id"),
        F.col("zone_name"),
        F.col("band").alias("_zb_band"),
        F.col("xmin").alias("_zb_xmin"),
        F.col("xmax").alias("_zb_xmax"),
        F.col("edges").alias("_zb_edges"),
    )
    px, py = F.col(lon), F.col(lat)
    keyed = points.withColumn("_zb_point_band", F.floor(py / F.lit(band_deg)))
    cond = (
        (F.col("_zb_point_band") == F.col("_zb_band"))
        & (px > F.col("_zb_xmin"))
        & (px < F.col("_zb_xmax"))
        & strictly_inside(F.col("_zb_edges"), px, py)
    )
    if small:
        bands = F.broadcast(bands)
    else:
        bands = bands.withColumn("_zb_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        keyed = keyed.withColumn("_zb_point_salt", F.pmod(F.xxhash64(px, py), F.lit(salt_buckets)).cast("int"))
        cond = cond & (F.col("_zb_point_salt") == F.col("_zb_salt"))
    joined = keyed.join(bands, cond, how)
    return joined.drop(
        "_zb_point_band", "_zb_band", "_zb_xmin", "_zb_xmax", "_zb_edges", "_zb_salt", "_zb_point_salt"
    )


def _edge_metres(lon, lat, e):
    """Least distance from a point to an edge, on the plane that touches the
    earth at the point: east-west lengths shrink with the point's latitude."""
    east = lambda x: F.lit(EARTH_METRES) * F.cos(F.radians(lat)) * F.radians(x - lon)
    north = lambda y: F.lit(EARTH_METRES) * F.radians(y - lat)
    x1, y1 = east(e["x1"]), north(e["y1"])
    dx, dy = east(e["x2"]) - x1, north(e["y2"]) - y1
    along = F.coalesce(F.try_divide(-(x1 * dx + y1 * dy), dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(x1 + along * dx, y1 + along * dy)


def nearest_zone(points: DataFrame, zones: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """The zone whose boundary is nearest to each point, with the distance.

    ``points``: ``collision_id, latitude, longitude``, none null. Zones less than
    a millimetre farther than the nearest count as equally near; the least
    ``zone_id`` wins.

    The points' cells are found first. From the middle of a cell every edge has
    a distance, and no point of the cell is nearer to the edge or farther from it
    by more than a bound that follows from the cell's size. Edges that cannot be
    nearest to any point of the cell drop out, so that each point meets only the
    few left in its own cell. The work on all edges grows with the area that the
    points cover, not with their number.
    """
    cell = lambda c: F.floor(F.col(c) / F.lit(cell_deg))
    keys = ["cell_x", "cell_y"]
    placed = points.withColumns({"cell_x": cell("longitude"), "cell_y": cell("latitude")})
    layer = zone_edges(zones).agg(F.collect_list(F.struct("zone_id", "zone_name", "e"))).scalar()
    middle = lambda c: (F.col(c) + 0.5) * F.lit(cell_deg)
    seen = placed.select(*keys).distinct().select(*keys, F.inline(layer))
    half = F.lit(math.radians(cell_deg / 2))
    reach = F.greatest(*[F.abs(F.radians(F.col(f"e.{x}") - middle("cell_x"))) for x in ("x1", "x2")])
    slack = F.lit(EARTH_METRES) * half * F.hypot(reach + half + F.cos(F.radians(middle("cell_y"))), F.lit(1.0)) + 0.001
    bounded = seen.select("*", _edge_metres(middle("cell_x"), middle("cell_y"), F.col("e")).alias("metres"), slack.alias("slack"))
    least = F.min(F.col("metres") + F.col("slack")).over(Window.partitionBy(*keys))
    able = bounded.withColumn("least", least).where(F.col("metres") - F.col("slack") <= F.col("least")).select(*keys, "zone_id", "zone_name", "e")
    measured = placed.join(able, keys).withColumn("metres", _edge_metres(F.col("longitude"), F.col("latitude"), F.col("e")))
    point = ["collision_id", "latitude", "longitude"]
    per_zone = measured.groupBy(*point, "zone_id", "zone_name").agg(F.min("metres").alias("metres"))
    nearest = F.min("metres").over(Window.partitionBy(*point))
    return (
        per_zone.withColumn("nearest", nearest)
        .where(F.col("metres") < F.col("nearest") + 0.001)
        .groupBy(*point)
        .agg(F.min(F.struct("zone_id", "zone_name", "metres")).alias("zone"))
        .select(*point, "zone.*")
    )
