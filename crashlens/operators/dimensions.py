"""Numbered dimensions: distinct stripped values sorted by code point, 1..N.

Distinct values are found with a shuffle that deduplicates map-side. Dense
ordered ids then need a global order. When the number of distinct values is
within ``max_single_task`` (checked with one count), a single sorted window
numbers them. Beyond that, the values are range-partitioned and written once
to a staging table under ``spark.checkpoint.dir``; each staged file holds one
sorted value range, per-file counts give offsets (one number per file), and
each file is numbered in its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.text import strip_space
from crashlens.sources import staged, work_dir

MAX_SINGLE_TASK = 2_000_000


def distinct_stripped(df: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """Stack ``columns``, strip Unicode white space, drop nulls, deduplicate."""
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("_v"))
    return stacked.select(strip_space("_v").alias(value)).where(F.col(value).isNotNull()).distinct()


def number_values(
    values: DataFrame, value: str, id_col: str, max_single_task: int = MAX_SINGLE_TASK
) -> DataFrame:
    """Add ``id_col`` = 1-based rank of ``value`` in code-point order (values distinct)."""
    n = values.count()
    if n <= max_single_task:
        w = Window.orderBy(F.col(value).cast("binary"))
        return values.select(F.row_number().over(w).cast("int").alias(id_col), value)
    return _number_staged(values, value, id_col, n)


def _number_staged(values: DataFrame, value: str, id_col: str, n: int) -> DataFrame:
    spark = values.sparkSession
    path = work_dir(spark, "dimension")
    parts = max(1, n // 1_000_000 + 1)
    (
        values.repartitionByRange(parts, F.col(value).cast("binary"))
        .sortWithinPartitions(F.col(value).cast("binary"))
        .write.parquet(path)
    )
    sorted_values = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    files = sorted_values.groupBy("_file").agg(F.min(F.col(value).cast("binary")).alias("_lo"), F.count("*").alias("_n"))
    offsets = files.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_file", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_file").orderBy(F.col(value).cast("binary"))
    numbered = sorted_values.join(F.broadcast(offsets), "_file").withColumn(
        id_col, (F.col("_offset") + F.row_number().over(within)).cast("int")
    )
    return numbered.select(id_col, value)


def build_dimension(
    df: DataFrame,
    columns: list[str],
    id_col: str,
    desc_col: str,
    max_single_task: int = MAX_SINGLE_TASK,
) -> DataFrame:
    """(id_col, desc_col) over the stripped distinct values of ``columns``."""
    values = staged(distinct_stripped(df, columns, desc_col), "dimension-values")
    return number_values(values, desc_col, id_col, max_single_task)
