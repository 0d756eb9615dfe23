"""Readers for the landed inputs, each enforcing a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRASH_REPORTS = "crash_reports"
HOLIDAY_RESPONSES = "holiday_responses"
ZONE_BOUNDARIES = "zone_boundaries"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet and enforce ``declared``.

    Every declared column must exist (``ValueError`` names the missing ones)
    and is cast to its declared type; columns the declaration does not know
    are passed through unchanged, in their landed position.
    """
    df = spark.read.parquet(path)
    return enforce_schema(df, declared)


def enforce_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check and cast the declared columns, pass the others through."""
    present = {f.name: f for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    wanted = {f.name: f.dataType for f in declared.fields}
    cols = []
    for f in df.schema.fields:
        if f.name in wanted and f.dataType != wanted[f.name]:
            cols.append(df[f.name].cast(wanted[f.name]).alias(f.name))
        else:
            cols.append(df[f.name])
    return df.select(*cols)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's checkpoint directory.

    Jobs that stage tables, keep streaming checkpoints or cut lineage use the
    shared folder the cluster names in ``spark.checkpoint.dir``; the library
    never falls back to a machine-local folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that stage data"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result that several plans read to the shared folder, and read it back.

    Unlike a cache it belongs to this one run: later queries never see it in
    place of newer data, and it outlives lost executors.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
