"""Readers for the raw file formats the landed tables come from.

* ``read_crash_csv``: the city's CSV export. Every field is read as text (no
  schema inference pass over the data), headers are normalised (spaces to
  ``_``, lower case), quoted fields may hold commas, line breaks and doubled
  quotes, and declared columns are cast to their landed types. Whole numbers
  may be written with a point (``2.0``). ``land_crash_csv`` writes such an
  export as the landed table that the job starts from.
* ``read_holiday_json``: one JSON document per requested year, laid out as
  ``<root>/year=<yyyy>/<file>.json``; each file becomes one response row with
  its text as ``body``.
* ``read_zone_geojson``: a GeoJSON FeatureCollection of Polygon and
  MultiPolygon features, turned into the parts / rings / vertices layout.

Each returns a DataFrame with the columns of the matching landed table, so
the rest of the job is unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.crash_reports import CRASH_REPORTS_SCHEMA, clean_landed


def normalize_header(name: str) -> str:
    """Header text to a column name: spaces to underscores, lower case."""
    return name.replace(" ", "_").lower()


def _number(text: Column, name: str, kind: T.DataType, strict: bool) -> Column:
    """Text as a number of exactly its value. Other text is null, or with
    ``strict`` fails the job, naming the column."""
    if isinstance(kind, T.LongType):
        exact = text.try_cast("decimal(38,10)")
        number = F.when(exact == F.floor(exact), exact.try_cast(kind))
    else:
        number = text.try_cast(kind)
    if not strict:
        return number
    error = F.raise_error(F.concat(F.lit(f"no number in {name}: "), text)).cast(kind)
    return F.when(text.isNotNull() & number.isNull(), error).otherwise(number)


def read_crash_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Landed collision records from CSV files with a header row.

    Text that is no number in a number column becomes null, or fails the job
    with ``strict``. One file is read by one task, since a line break may lie
    within a record: hand large exports over in several files.
    """
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    names = [normalize_header(c) for c in text.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"columns collide after normalising headers: {clashes}")
    text = text.toDF(*names)
    declared = {f.name: f.dataType for f in CRASH_REPORTS_SCHEMA.fields}
    cols = []
    for name in names:
        dtype = declared.get(name)
        if dtype is None or isinstance(dtype, T.StringType):
            cols.append(F.col(name))
        elif isinstance(dtype, (T.LongType, T.DoubleType)):
            cols.append(_number(F.col(name), name, dtype, strict).alias(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return text.select(*cols)


def load_crash_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """CSV export loaded like the landed table: tokens and NaN to null,
    whole person counts. Unless ``strict`` is off, a fractional count or text
    in a number column fails the job."""
    return clean_landed(read_crash_csv(spark, path, strict), strict=strict)


def land_crash_csv(spark: SparkSession, path: str, landed: str, moment: datetime | None = None) -> None:
    """Write an export as a landed table at ``landed``; all records of this load
    get the same ``ingested_at`` (default: now, in UTC)."""
    moment = moment or datetime.now(timezone.utc).replace(tzinfo=None)
    records = read_crash_csv(spark, path, strict=True)
    missing = sorted(set(CRASH_REPORTS_SCHEMA.names) - set(records.columns) - {"ingested_at"})
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    stamped = records.withColumn("ingested_at", F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))
    stamped.select(*CRASH_REPORTS_SCHEMA.names, *(c for c in records.columns if c not in CRASH_REPORTS_SCHEMA.names)).write.parquet(landed)


def read_holiday_json(spark: SparkSession, root: str, country_code: str = "US") -> DataFrame:
    """One row per yearly JSON file: year, country_code, requested_at, http_status, body."""
    files = spark.read.option("wholetext", True).text(root)
    return files.select(
        F.col("year").cast("int").alias("year"),
        F.lit(country_code).alias("country_code"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


# A Polygon's coordinates: rings of positions of numbers.
_POLYGON = "array<array<array<double>>>"
# Only what the layer needs: properties as text and the geometry's raw JSON.
_COLLECTION = (
    "features array<struct<properties: map<string,string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_zone_geojson(
    spark: SparkSession,
    path: str,
    name_property: str = "BoroName",
    id_property: str | None = None,
    area_property: str | None = None,
) -> DataFrame:
    """zone_id, zone_name, shape_area_sqft, polygons from a FeatureCollection.

    A Polygon becomes one part; a MultiPolygon keeps its parts. Coordinates
    stay in the file's units. Without ``id_property`` the feature's position
    in the collection is its zone_id.
    """
    doc = spark.read.option("wholetext", True).text(path).select(F.from_json("value", _COLLECTION).alias("d"))
    features = doc.select(F.posexplode("d.features").alias("pos", "f"))
    coords = F.col("f.geometry.coordinates")
    parts = F.when(F.col("f.geometry.type") == "Polygon", F.array(F.from_json(coords, _POLYGON))).otherwise(
        F.from_json(coords, f"array<{_POLYGON}>")
    )

    def to_point(v):
        return F.struct(v[0].alias("x"), v[1].alias("y"))

    polygons = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, to_point)))
    props = F.col("f.properties")
    zone_id = props[id_property].cast("bigint") if id_property else F.col("pos").cast("bigint")
    area = props[area_property].cast("double") if area_property else F.lit(None).cast("double")
    return features.select(
        zone_id.alias("zone_id"),
        props[name_property].alias("zone_name"),
        area.alias("shape_area_sqft"),
        polygons.alias("polygons"),
    )
