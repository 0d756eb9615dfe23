"""Zone boundary layer: named polygons in a projected plane.

Vertices are stored in US survey feet of a Lambert conformal conic
projection; loading converts them to longitude / latitude degrees so they can
be compared with collision coordinates. The layer is small and fixed, so the
conversion runs as higher-order functions over the nested vertex arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.geo import ZONE_LAYER_PROJECTION, LambertConformalConic
from crashlens.sources import ZONE_BOUNDARIES, read_declared, table_path

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

ZONE_BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("shape_area_sqft", T.DoubleType()),
        T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(_POINT)))),
    ]
)


def read_zone_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boundary layer as landed (vertices in feet) with the declared schema."""
    return read_declared(spark, table_path(tables_dir, ZONE_BOUNDARIES), ZONE_BOUNDARIES_SCHEMA)


def unproject_zones(
    zones: DataFrame, projection: LambertConformalConic = ZONE_LAYER_PROJECTION
) -> DataFrame:
    """Same rows, ``polygons`` in degrees (x = longitude, y = latitude)."""
    return zones.withColumn("polygons", projection.unproject_polygons(F.col("polygons")))


def load_zone_boundaries(
    spark: SparkSession,
    tables_dir: str,
    projection: LambertConformalConic = ZONE_LAYER_PROJECTION,
) -> DataFrame:
    """zone_id, zone_name and the polygons in degrees, nesting and order kept."""
    zones = unproject_zones(read_zone_boundaries(spark, tables_dir), projection)
    return zones.select("zone_id", "zone_name", "polygons")
