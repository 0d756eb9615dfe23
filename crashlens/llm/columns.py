"""Names and keys for the columns that operators add while they work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Each row with a number of its own, whatever its id, and that column's name.

    The numbers follow from where the rows lie, so ``docs`` should be a table
    read from files: reading it again gives the same ones.
    """
    key = unused_name(docs, "row_key")
    return docs.withColumn(key, F.monotonically_increasing_id()), key
