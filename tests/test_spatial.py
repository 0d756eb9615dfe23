from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from crashlens.functions.geo import ZONE_LAYER_PROJECTION as LCC
from crashlens.operators.spatial import nearest_zone, zone_edges, zone_join
from crashlens.sources.zones import load_zone_boundaries

# Invented zones on a 1/128-degree grid: Alder and Birch share an edge, Birch
# has a hole, Cedar is concave, Dogwood has two parts and a diagonal edge,
# Elm overlaps Dogwood. Rings are (gx, gy) lists, closed by the loader rule.
GRID_ZONES = {
    (0, "Alder"): [[[(2, 2), (30, 2), (30, 28), (2, 28), (2, 2)]]],
    (1, "Birch"): [[[(30, 2), (64, 2), (64, 28), (30, 28), (30, 2)], [(42, 10), (42, 18), (50, 18), (50, 10), (42, 10)]]],
    (2, "Cedar"): [[[(2, 28), (30, 28), (30, 42), (16, 42), (16, 58), (2, 58), (2, 28)]]],
    (3, "Dogwood"): [
        [[(32, 30), (64, 30), (64, 58), (32, 30)]],
        [[(20, 46), (28, 46), (28, 56), (20, 56)]],
    ],
    (4, "Elm"): [[[(32, 36), (48, 36), (48, 58), (32, 58), (32, 36)]]],
}


def deg(gx, gy):
    return (-74.25 + gx / 128, 40.5 + gy / 128)


def grid_zones(spark):
    rows = []
    for (zid, name), parts in GRID_ZONES.items():
        poly = [[[deg(*v) for v in ring] for ring in part] for part in parts]
        rows.append((zid, name, poly))
    return spark.createDataFrame(rows, "zone_id bigint, zone_name string, polygons array<array<array<struct<x:double,y:double>>>>")


def points(spark, pts):
    rows = [(i,) + (deg(*p) if p is not None else (None, None)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "pid int, longitude double, latitude double")


@pytest.mark.parametrize("kwargs", [{}, {"band_deg": 0.05}, {"band_deg": 0.0001}, {"max_broadcast_edges": 0}])
def test_grid_cases(spark, kwargs):
    pts = [(10, 10), (24, 50), (46, 38), (30, 10), (2, 2), (46, 14), (18, 50), (56, 51), None, (40, 20), (100, 100)]
    out = zone_join(points(spark, pts), grid_zones(spark), **kwargs).collect()
    got = {}
    for r in out:
        got.setdefault(r.pid, set()).add(r.zone_name)
    assert got == {
        0: {"Alder"},
        1: {"Dogwood"},
        2: {"Dogwood", "Elm"},
        3: {None},
        4: {None},
        5: {None},
        6: {None},
        7: {None},
        8: {None},
        9: {"Birch"},
        10: {None},
    }


def test_inner_join_drops_unmatched(spark):
    out = zone_join(points(spark, [(10, 10), (100, 100)]), grid_zones(spark), how="inner").collect()
    assert [(r.pid, r.zone_name) for r in out] == [(0, "Alder")]


def test_missing_coordinate_column_raises(spark):
    with pytest.raises(ValueError, match="latitude"):
        zone_join(points(spark, [(1, 1)]).drop("latitude"), grid_zones(spark))


def test_projection_origin_and_round_trip(spark):
    lon0, lat0 = LCC.forward(-74.0, 40.0 + 10 / 60)
    assert abs(lon0 - 984250.0) < 1e-6 and abs(lat0) < 1e-6
    pts = [(-74.0, 40.0 + 10 / 60), (-73.9, 40.75), (-74.25, 40.5), (-73.7, 40.9)]
    feet = [LCC.forward(*p) for p in pts]
    df = spark.createDataFrame(feet, "x double, y double")
    lon, lat = LCC.inverse_columns(F.col("x"), F.col("y"))
    got = df.select(lon.alias("lon"), lat.alias("lat")).collect()
    for (elon, elat), r in zip(pts, got):
        assert abs(r.lon - elon) < 1e-9 and abs(r.lat - elat) < 1e-9


def _inside(px, py, rings):
    crossings, on = 0, False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                on = True
            if (y1 > py) != (y2 > py):
                xi = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if xi > px:
                    crossings += 1
    return (crossings % 2 == 1) and not on


def _near_edge(px, py, rings, tol=1e-7):
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            dx, dy = x2 - x1, y2 - y1
            t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy or 1.0)))
            if ((x1 + t * dx - px) ** 2 + (y1 + t * dy - py) ** 2) ** 0.5 < tol:
                return True
    return False


def test_real_layer_matches_brute_force(spark, sf001):
    zones = load_zone_boundaries(spark, sf001)
    layer = {}
    for z in zones.collect():
        layer[z.zone_name] = [[(v.x, v.y) for v in ring] for part in z.polygons for ring in part]
    xs = [v[0] for rings in layer.values() for ring in rings for v in ring]
    ys = [v[1] for rings in layer.values() for ring in rings for v in ring]
    rnd = random.Random(7)
    pts = [(rnd.uniform(min(xs), max(xs)), rnd.uniform(min(ys), max(ys))) for _ in range(3000)]
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(pts)], "pid int, longitude double, latitude double")
    got = {}
    for r in zone_join(df, zones).collect():
        got.setdefault(r.pid, set()).add(r.zone_name)
    checked = 0
    for i, (x, y) in enumerate(pts):
        if any(_near_edge(x, y, rings) for rings in layer.values()):
            continue
        expected = {name for name, rings in layer.items() if _inside(x, y, rings)} or {None}
        assert got[i] == expected, (i, x, y)
        checked += 1
    assert checked > 2900


def metres_to_edge(lon, lat, e):
    east = lambda x: 6371008.8 * math.cos(math.radians(lat)) * math.radians(x - lon)
    north = lambda y: 6371008.8 * math.radians(y - lat)
    (ax, ay), (bx, by) = (east(e["x1"]), north(e["y1"])), (east(e["x2"]), north(e["y2"]))
    dx, dy = bx - ax, by - ay
    t = min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return math.hypot(ax + t * dx, ay + t * dy)


@pytest.mark.parametrize("layer", ["grid", "landed"])
def test_nearest_zone_equals_brute_force(spark, odd, layer):
    draw = random.Random(11)
    zones = grid_zones(spark) if layer == "grid" else load_zone_boundaries(spark, odd)
    places = [(draw.uniform(40.3, 41.1), draw.uniform(-74.5, -73.5)) for _ in range(150)]
    # Far from every zone, on other sides of the earth, and at one place twice.
    places += [(-33.0, 151.0), (89.9, 10.0), (0.0, -74.0), (40.0, 179.99), places[0]]
    points = [(i, *p) for i, p in enumerate(places)]
    edges = [(r.zone_id, r.zone_name, r.e) for r in zone_edges(zones).collect()]
    got = {r.collision_id: (r.zone_id, r.zone_name, r.metres) for r in nearest_zone(spark.createDataFrame(points, "collision_id long, latitude double, longitude double"), zones).collect()}
    assert set(got) == {p[0] for p in points}
    for i, lat, lon in points:
        apart = {}
        for zone, name, e in edges:
            apart[zone, name] = min(apart.get((zone, name), math.inf), metres_to_edge(lon, lat, e))
        least = min(apart.values())
        zone = min(z for z, d in apart.items() if d < least + 0.001)
        assert got[i] == (*zone, pytest.approx(apart[zone], rel=1e-9, abs=1e-6))
