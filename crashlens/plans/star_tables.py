"""The star schema as written tables: published as one set, or grown load by load.

``publish`` writes the fact table and its five dimensions together; readers get
the old six or the new six, never a mix. ``append_load`` adds one load's rows and
the dimension values they bring, with ids that no later load changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.etl import final_collisions
from crashlens.plans.star import STAR_DIMENSIONS, StarSchema, as_dimensions, dimension_values, fact_table, numbered_values, star_schema
from crashlens.sources import ledger, staged, work_dir

ENTRIES = "_dim string, _id int, _value string, _load int"


def publish(star: StarSchema, root: str) -> None:
    """Write all six tables, then make them the readable set under ``root``."""
    folder = ledger.new_folder(root, "set")
    for name, table in star.dimensions.items():
        table.write.parquet(f"{folder}/{name}")
    star.fact.write.parquet(f"{folder}/fact_collisions")
    ledger.commit(star.fact.sparkSession, root, "set", folder)


def read_published(spark: SparkSession, root: str) -> StarSchema:
    """The set published last. ``ValueError`` if there was none."""
    sets = ledger.steps(spark, root)
    if not sets:
        raise ValueError(f"no star schema was published under {root} yet")
    dims = {spec.name: spark.read.parquet(f"{sets[-1].folder}/{spec.name}") for spec in STAR_DIMENSIONS}
    return StarSchema(spark.read.parquet(f"{sets[-1].folder}/fact_collisions"), dims)


def id_uses(fact: DataFrame) -> DataFrame:
    """``(dimension, id, uses)``: fact cells that hold each id."""
    cells = F.array(*[F.struct(F.lit(spec.name).alias("dimension"), F.col(f"{c}_id").alias("id")) for spec in STAR_DIMENSIONS for c in spec.columns])
    return fact.select(F.inline(cells)).where("id is not null").groupBy("dimension", "id").agg(F.count("*").alias("uses"))


def entry_uses(star: StarSchema) -> DataFrame:
    """Every dimension entry with the number of fact cells that refer to it.

    An id that the facts use and its dimension lacks has no description."""
    entries = reduce(
        DataFrame.unionByName,
        [table.toDF("id", "description").withColumn("dimension", F.lit(name)) for name, table in star.dimensions.items()],
    )
    uses = entries.join(id_uses(star.fact), ["dimension", "id"], "full")
    return uses.select("dimension", "id", "description", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"))


def star_schema_tables(spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY") -> DataFrame:
    """Publish the star schema of the final table and report how it is used."""
    root = work_dir(spark, "star-tables")
    final = staged(final_collisions(spark, tables_dir, start_year, num_years, region), "star-final")
    publish(star_schema(final), root)
    return entry_uses(read_published(spark, root))


def loaded_entries(spark: SparkSession, root: str) -> DataFrame:
    """``(_dim, _id, _value, _load)``: the dimension entries of all loads."""
    folders = [f"{step.folder}/entries" for step in ledger.steps(spark, root)]
    return spark.read.schema(ENTRIES).parquet(*folders) if folders else spark.createDataFrame([], ENTRIES)


def append_load(root: str, load: int, final: DataFrame) -> None:
    """Add one load's final rows to the facts, and their new values to the dimensions.

    New values get the next ids in code-point order. A load that is already
    committed changes nothing; one that stopped before that left nothing to read.
    """
    spark = final.sparkSession
    if str(load) in {step.name for step in ledger.steps(spark, root)}:
        return
    known = loaded_entries(spark, root)
    fresh = staged(dimension_values(final).join(known, ["_dim", "_value"], "left_anti"), "new-values")
    tops = known.groupBy("_dim").agg(F.max("_id").alias("_top"))
    numbered = numbered_values(fresh).join(tops, "_dim", "left")
    next_id = (F.col("_id") + F.coalesce("_top", F.lit(0))).cast("int")
    folder = ledger.new_folder(root, "load")
    numbered.select("_dim", next_id.alias("_id"), "_value", F.lit(load).alias("_load")).write.parquet(f"{folder}/entries")
    entries = known.unionByName(spark.read.schema(ENTRIES).parquet(f"{folder}/entries"))
    fact_table(final, as_dimensions(entries)).write.parquet(f"{folder}/facts")
    ledger.commit(spark, root, str(load), folder)


def grow_by_year(final: DataFrame, root: str) -> DataFrame:
    """Load a written final table year by year of landing; returns every
    dimension entry with the year that brought it and its uses in all loads."""
    spark = final.sparkSession
    year = F.year("ingested_at")
    for (load,) in final.select(year.alias("load")).distinct().orderBy("load").collect():
        append_load(root, load, final.where(year == load))
    entries = loaded_entries(spark, root).select(
        F.col("_dim").alias("dimension"), F.col("_id").alias("id"), F.col("_value").alias("description"), F.col("_load").alias("first_year")
    )
    loads = ledger.steps(spark, root)
    if not loads:
        return entries.withColumn("uses", F.lit(0).cast("long"))
    facts = spark.read.parquet(*[f"{step.folder}/facts" for step in loads])
    return entries.join(id_uses(facts), ["dimension", "id"], "left").select("dimension", "id", "description", "first_year", F.coalesce("uses", F.lit(0)).cast("long").alias("uses"))


def star_schema_increments(spark: SparkSession, tables_dir: str, start_year: int = 2023, num_years: int = 0, region: str = "US-NY") -> DataFrame:
    """The star schema grown by one load per year of landing."""
    final = staged(final_collisions(spark, tables_dir, start_year, num_years, region), "star-final")
    return grow_by_year(final, work_dir(spark, "star-loads"))
