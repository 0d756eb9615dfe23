"""Planar geometry as Column expressions.

* ``LambertConformalConic`` converts projected vertices (feet or metres) back
  to longitude / latitude degrees with the ellipsoidal inverse formulas of
  Snyder, *Map Projections: A Working Manual* (1987), section 15. Latitude is
  found by the fixed-point iteration of equation (7-9), run inside Spark with
  the ``aggregate`` higher-order function, so it converges to machine
  precision with no Python in the loop.
* ``strictly_inside`` is the even-odd crossing test for a point against an
  array of edges (Hormann and Agathos, 2001). It uses no division, so
  horizontal edges are safe under ANSI arithmetic, and a point lying on any
  edge is reported as not inside.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT_M = 0.3048006096012192
EARTH_METRES = 6371008.8

EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double>"
POINT_TYPE = "struct<x:double,y:double>"
POLYGONS_TYPE = f"array<array<array<{POINT_TYPE}>>>"


def _dms(deg: float, minutes: float = 0.0) -> float:
    return deg + minutes / 60.0


@dataclass(frozen=True)
class LambertConformalConic:
    """Two-standard-parallel Lambert conformal conic on an ellipsoid."""

    semi_major_m: float
    inverse_flattening: float
    lat1_deg: float
    lat2_deg: float
    lat0_deg: float
    lon0_deg: float
    false_easting: float
    false_northing: float
    unit_m: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """``(n, F, rho0)`` with rho0 in metres."""
        p1, p2, p0 = (math.radians(v) for v in (self.lat1_deg, self.lat2_deg, self.lat0_deg))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        rho0 = self.semi_major_m * big_f * t0**n
        return n, big_f, rho0

    def forward(self, lon_deg: float, lat_deg: float) -> tuple[float, float]:
        """Degrees to projected units, in plain Python (used to build test data)."""
        n, big_f, rho0 = self.constants
        phi = math.radians(lat_deg)
        rho = self.semi_major_m * big_f * self._t(phi) ** n
        theta = n * (math.radians(lon_deg) - math.radians(self.lon0_deg))
        x = rho * math.sin(theta) / self.unit_m + self.false_easting
        y = (rho0 - rho * math.cos(theta)) / self.unit_m + self.false_northing
        return x, y

    def inverse_columns(self, x: Column, y: Column, iterations: int = 10) -> tuple[Column, Column]:
        """Projected ``(x, y)`` columns to ``(longitude, latitude)`` in degrees."""
        n, big_f, rho0 = self.constants
        e = self.e
        sign = 1.0 if n > 0 else -1.0
        xm = (x - F.lit(self.false_easting)) * F.lit(self.unit_m)
        dy = F.lit(rho0) - (y - F.lit(self.false_northing)) * F.lit(self.unit_m)
        rho = F.lit(sign) * F.sqrt(xm * xm + dy * dy)
        theta = F.atan2(F.lit(sign) * xm, F.lit(sign) * dy)
        t = F.pow(rho / F.lit(self.semi_major_m * big_f), F.lit(1.0 / n))
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0_deg)
        half_pi = F.lit(math.pi / 2)
        chi = half_pi - F.lit(2.0) * F.atan(t)

        def step(phi: Column, _i: Column) -> Column:
            es = F.lit(e) * F.sin(phi)
            return half_pi - F.lit(2.0) * F.atan(
                t * F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
            )

        phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), chi, step)
        return lon, F.degrees(phi)

    def unproject_polygons(self, polygons: Column) -> Column:
        """Map every vertex of a parts / rings / vertices array to degrees."""

        def vertex(v: Column) -> Column:
            lon, lat = self.inverse_columns(v["x"], v["y"])
            return F.struct(lon.alias("x"), lat.alias("y"))

        return F.transform(
            polygons, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex))
        )


# The boundary layer's projection: GRS 1980 ellipsoid, standard parallels
# 40 deg 40 min N and 41 deg 02 min N, origin 40 deg 10 min N 74 deg W, false
# easting 984250 ft, false northing 0, US survey feet.
ZONE_LAYER_PROJECTION = LambertConformalConic(
    semi_major_m=6378137.0,
    inverse_flattening=298.257222101,
    lat1_deg=_dms(40, 40),
    lat2_deg=_dms(41, 2),
    lat0_deg=_dms(40, 10),
    lon0_deg=-74.0,
    false_easting=984250.0,
    false_northing=0.0,
    unit_m=US_SURVEY_FOOT_M,
)


def ring_edges(ring: Column) -> Column:
    """Edges ``(x1, y1, x2, y2)`` of a ring; an open ring is closed first."""
    closed = F.when(
        (F.size(ring) > 0) & (ring[0] != F.element_at(ring, -1)),
        F.concat(ring, F.array(ring[0])),
    ).otherwise(ring)
    return F.zip_with(
        F.slice(closed, 1, F.greatest(F.size(closed) - 1, F.lit(0))),
        F.slice(closed, 2, F.greatest(F.size(closed) - 1, F.lit(0))),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )


def polygon_edges(polygons: Column) -> Column:
    """All edges of all rings of all parts, flattened to one array."""
    return F.flatten(
        F.transform(polygons, lambda part: F.flatten(F.transform(part, ring_edges)))
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """True if the point lies on the edge (zero cross product, inside its box)."""
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """True if the ray from the point towards +x crosses the edge."""
    return ((e["y1"] > py) != (e["y2"] > py)) & (
        (_cross(e, px, py) > 0) == (e["y2"] > e["y1"])
    )


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd rule over ``edges``; false on any edge and for null points."""
    crossings = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(crosses_ray(e, px, py), 1).otherwise(0)
    )
    touching = F.exists(edges, lambda e: on_edge(e, px, py))
    return F.coalesce(~touching & (crossings % 2 == 1), F.lit(False))
