"""Keyed merge into a Parquet table that is only ever added to.

A merge writes the new rows, and a mark for every key it touches, to a folder of
its own and commits that folder in the table's ledger. Reading keeps, for each
key, the rows of the latest merge that touched it. So a merge costs what its own
rows cost, however large the table is; a stop at any point leaves the table as it
was before or after the merge; and replaying a merge gives the same table.

Reading has to look at all merges, so after ``COMPACT_AFTER`` of them the table is
written out once as a snapshot, and readers start from there. Folders that
readers no longer use stay until ``unused_folders`` are cleared by their owner.

With ``version_col`` the table keeps, per key, only the row with the greatest
version (identical copies count once), so an older row can never replace a
newer one.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources import ledger

#: Files that a merge writes, each with some of the keys.
DEFAULT_BUCKETS = 16

#: Merges after which reading starts from a new snapshot.
COMPACT_AFTER = 8

TOUCHED, MERGE = "_touched", "_merge"


def merge_by_key(
    target: str,
    rows: DataFrame,
    keys: list[str],
    touched: DataFrame | None = None,
    version_col: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Replace the target's rows for every touched key with ``rows``.

    ``touched`` lists the keys to replace (default: the keys of ``rows``);
    a touched key without new rows is deleted. All merges into a table have the
    same columns, keys and ``version_col``.
    """
    spark = rows.sparkSession
    changes = rows.withColumn(TOUCHED, F.lit(False))
    if touched is not None and version_col is None:
        marks = touched.select(*keys).distinct().withColumn(TOUCHED, F.lit(True))
        changes = changes.unionByName(marks, allowMissingColumns=True)
    folder = ledger.new_folder(target, "merge")
    changes.repartition(buckets, *keys).write.parquet(folder)
    details = json.dumps({"schema": rows.schema.jsonValue(), "keys": keys, "version_col": version_col})
    ledger.commit(spark, target, "merge", folder, details)
    if len(_current(ledger.steps(spark, target))) > COMPACT_AFTER:
        snapshot = ledger.new_folder(target, "snapshot")
        read_merged(spark, target).withColumn(TOUCHED, F.lit(False)).write.parquet(snapshot)
        ledger.commit(spark, target, "snapshot", snapshot, details)


def _current(steps: list[ledger.Step]) -> list[ledger.Step]:
    """The steps that readers need: the last snapshot and the merges after it."""
    last = max((i for i, step in enumerate(steps) if step.name == "snapshot"), default=0)
    return steps[last:]


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """Folders of committed steps that readers starting now do not look at."""
    steps = ledger.steps(spark, target)
    return [step.folder for step in steps[: len(steps) - len(_current(steps))]]


def read_merged(spark: SparkSession, target: str, columns: list[str] | None = None) -> DataFrame:
    """The table as of its last merge. ``ValueError`` if there was none."""
    steps = _current(ledger.steps(spark, target))
    if not steps:
        raise ValueError(f"nothing was merged into {target} yet")
    details = json.loads(steps[-1].details)
    schema = T.StructType.fromJson(details["schema"])
    written = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema), T.StructField(TOUCHED, T.BooleanType())])
    parts = [spark.read.schema(written).parquet(step.folder).withColumn(MERGE, F.lit(step.number)) for step in steps]
    table = reduce(DataFrame.unionByName, parts)
    of_key = Window.partitionBy(*details["keys"])
    if version_col := details["version_col"]:
        order = of_key.orderBy(F.desc(version_col), F.desc(MERGE))
        table = table.withColumn("_nth", F.row_number().over(order)).where("_nth = 1")
    elif len(steps) > 1:
        table = table.withColumn("_last", F.max(MERGE).over(of_key)).where(F.col(MERGE) == F.col("_last"))
    return table.where(~F.col(TOUCHED)).select(*(columns or schema.names))
