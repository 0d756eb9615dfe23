"""Star schema over the final collision table.

Five numbered dimensions (factors, vehicle types, zones, location types,
severities) and a fact table that swaps thirteen text columns for ids. The
dimensions hold distinct values only and are written before the facts look
their ids up, so Spark knows their size and broadcasts those that are small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import strip_space
from crashlens.operators.dimensions import MAX_SINGLE_TASK, build_dimension, number_values
from crashlens.plans.etl import final_collisions
from crashlens.sources import staged
from crashlens.sources.crash_reports import FACTOR_COLUMNS, VEHICLE_COLUMNS


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    columns: tuple[str, ...]
    id_col: str
    desc_col: str


FACTORS = DimensionSpec("dim_factors", FACTOR_COLUMNS, "factor_id", "factor_description")
VEHICLE_TYPES = DimensionSpec("dim_vehicle_types", VEHICLE_COLUMNS, "Vehicle_type_id", "Vehicle_type_description")
BOROUGHS = DimensionSpec("dim_boroughs", ("BoroName",), "borough_id", "borough_name")
LOCATION_TYPES = DimensionSpec("dim_location_type", ("location_type",), "location_type_id", "location_type_description")
SEVERITIES = DimensionSpec("dim_severity", ("severity",), "severity_id", "severity_description")
HOLIDAYS = DimensionSpec("dim_holidays", ("holiday_name",), "Holiday_id", "Holiday_description")

STAR_DIMENSIONS = (FACTORS, VEHICLE_TYPES, BOROUGHS, LOCATION_TYPES, SEVERITIES)


def dimension(final: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The numbered dimension ``spec`` over a final table."""
    return build_dimension(final, list(spec.columns), spec.id_col, spec.desc_col)


def _lookup(fact: DataFrame, dim: DataFrame, spec: DimensionSpec, column: str) -> DataFrame:
    key = f"_k_{column}"
    right = dim.select(F.col(spec.desc_col).alias(key), F.col(spec.id_col).alias(f"{column}_id"))
    keyed = fact.withColumn(key, strip_space(column))
    return keyed.join(right, key, "left").drop(key)


def fact_table(final: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Final rows with every dimension column replaced by its id (null stays
    null); all other columns stay."""
    fact = final
    id_cols = []
    for spec in STAR_DIMENSIONS:
        for column in spec.columns:
            fact = _lookup(fact, dims[spec.name], spec, column)
            id_cols.append(f"{column}_id")
    replaced = {c for spec in STAR_DIMENSIONS for c in spec.columns}
    keep = [c for c in final.columns if c not in replaced]
    return fact.select(*keep, *id_cols)


@dataclass
class StarSchema:
    fact: DataFrame
    dimensions: dict[str, DataFrame]


def dimension_values(final: DataFrame) -> DataFrame:
    """``(_dim, _value)``: the distinct values of all thirteen dimension columns,
    found in one pass and deduplicated before the shuffle."""
    pairs = F.array(
        *[
            F.struct(F.lit(spec.name).alias("_dim"), strip_space(c).alias("_value"))
            for spec in STAR_DIMENSIONS
            for c in spec.columns
        ]
    )
    return final.select(F.inline(pairs)).where(F.col("_value").isNotNull()).distinct()


def numbered_values(values: DataFrame, max_single_task: int = MAX_SINGLE_TASK) -> DataFrame:
    """``(_dim, _id, _value)``: values numbered from 1 within their dimension, in
    code-point order. The counts per dimension (five numbers) decide between one
    sorted task each and the staged range numbering. Pass a written table."""
    sizes = {r["_dim"]: r["count"] for r in values.groupBy("_dim").count().collect()}
    if all(n <= max_single_task for n in sizes.values()):
        w = Window.partitionBy("_dim").orderBy(F.col("_value").cast("binary"))
        return values.select("_dim", F.row_number().over(w).cast("int").alias("_id"), "_value")
    parts = [
        number_values(values.where(F.col("_dim") == name).select("_value"), "_value", "_id", max_single_task).select(F.lit(name).alias("_dim"), "_id", "_value")
        for name in sizes
    ]
    return reduce(DataFrame.unionByName, parts)


def as_dimensions(numbered: DataFrame) -> dict[str, DataFrame]:
    """Each dimension's own table from ``(_dim, _id, _value)``."""
    return {
        spec.name: numbered.where(F.col("_dim") == spec.name).select(F.col("_id").alias(spec.id_col), F.col("_value").alias(spec.desc_col))
        for spec in STAR_DIMENSIONS
    }


def star_schema(final: DataFrame, max_single_task: int = MAX_SINGLE_TASK) -> StarSchema:
    """Build all five dimensions and the fact table from one final table.

    Pass a written final table: the fact table reads it again.
    """
    values = staged(dimension_values(final), "star-values")
    dims = as_dimensions(staged(numbered_values(values, max_single_task), "star-dimensions"))
    return StarSchema(fact_table(final, dims), dims)


def write_star_schema(star: StarSchema, path: str) -> None:
    """Write fact and dimensions under ``path``, each replacing its earlier table.
    ``star_tables.publish`` replaces them as one set instead."""
    base = path.rstrip("/")
    for name, d in star.dimensions.items():
        d.write.mode("overwrite").parquet(f"{base}/{name}")
    facts = star.fact.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("crash_year")
    facts.parquet(f"{base}/fact_collisions")


def _dimension_query(spec: DimensionSpec):
    def query(
        spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
    ) -> DataFrame:
        return dimension(final_collisions(spark, tables_dir, start_year, num_years, region), spec)

    query.__name__ = spec.name
    query.__doc__ = f"{spec.desc_col} values of the final table numbered 1..N as {spec.id_col}."
    return query


dim_factors = _dimension_query(FACTORS)
dim_vehicle_types = _dimension_query(VEHICLE_TYPES)
dim_boroughs = _dimension_query(BOROUGHS)
dim_location_type = _dimension_query(LOCATION_TYPES)
dim_severity = _dimension_query(SEVERITIES)
dim_holidays = _dimension_query(HOLIDAYS)


def collision_star_schema(
    spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY"
) -> DataFrame:
    """The fact table of the star schema (dimensions as in the dim_* queries)."""
    final = staged(final_collisions(spark, tables_dir, start_year, num_years, region), "star-final")
    return star_schema(final).fact
