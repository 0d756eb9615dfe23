"""Landed collision records.

Loading turns the missing-value tokens of every text column and NaN of every
double column into null and makes the two person counts whole ``bigint``
values. A fractional count fails the job with an error naming the column, so
nothing is written from a bad landing; ``strict=False`` keeps the raw double
instead, for audits that report such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.text import NULL_TOKENS, null_tokens
from crashlens.sources import CRASH_REPORTS, read_declared, table_path

PERSON_COUNTS = ("number_of_persons_injured", "number_of_persons_killed")
FACTOR_COLUMNS = tuple(f"contributing_factor_vehicle_{i}" for i in range(1, 6))
VEHICLE_COLUMNS = tuple(f"vehicle_type_code_{i}" for i in range(1, 6))
COORDINATES = ("longitude", "latitude")

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# Landed layout of the collision export.
CRASH_REPORTS_SCHEMA = T.StructType(
    [
        T.StructField("collision_id", _L),
        T.StructField("crash_date", _S),
        T.StructField("crash_time", _S),
        T.StructField("borough", _S),
        T.StructField("zip_code", _S),
        T.StructField("latitude", _D),
        T.StructField("longitude", _D),
        T.StructField("location", _S),
        T.StructField("on_street_name", _S),
        T.StructField("cross_street_name", _S),
        T.StructField("off_street_name", _S),
        T.StructField("number_of_persons_injured", _D),
        T.StructField("number_of_persons_killed", _D),
        T.StructField("number_of_pedestrians_injured", _L),
        T.StructField("number_of_pedestrians_killed", _L),
        T.StructField("number_of_cyclist_injured", _L),
        T.StructField("number_of_cyclist_killed", _L),
        T.StructField("number_of_motorist_injured", _L),
        T.StructField("number_of_motorist_killed", _L),
    ]
    + [T.StructField(c, _S) for c in FACTOR_COLUMNS]
    + [T.StructField(c, _S) for c in VEHICLE_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampNTZType())]
)


def whole_count(c: Column, name: str, strict: bool = True) -> Column:
    """Double count to bigint; a fractional value raises naming ``name``."""
    if not strict:
        return c
    fractional = c.isNotNull() & (c != F.floor(c))
    return F.when(
        fractional,
        F.raise_error(F.concat(F.lit(f"fractional value in {name}: "), c.cast("string"))),
    ).otherwise(c.cast("bigint"))


def clean_landed(df: DataFrame, strict: bool = True, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Null tokens and NaN to null, person counts to whole integers."""
    cols = []
    for f in df.schema.fields:
        c = df[f.name]
        if isinstance(f.dataType, T.StringType):
            c = null_tokens(c, tokens)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        if f.name in PERSON_COUNTS:
            c = whole_count(c, f.name, strict)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def load_crash_reports(spark: SparkSession, tables_dir: str, strict: bool = True, path: str | None = None) -> DataFrame:
    """One row per landed record, repeated rows kept, typed and de-tokenized.
    ``path`` names the landed table if it does not lie with the others."""
    raw = read_declared(spark, path or table_path(tables_dir, CRASH_REPORTS), CRASH_REPORTS_SCHEMA)
    return clean_landed(raw, strict=strict)
