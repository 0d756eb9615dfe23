"""Tables that are replaced or grown in steps which readers see whole or not at all.

Every step writes to a new folder under the table's root and then adds one
entry to the ledger there. Readers only follow the ledger, so a run that stops
midway leaves the table as it was, and nothing that is readable is ever
overwritten or deleted. One writer at a time may add entries.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

LEDGER = "_ledger"
_SCHEMA = "number long, name string, folder string, details string"


@dataclass(frozen=True)
class Step:
    """A committed step: its place in the order, what it was called, where it wrote."""

    number: int
    name: str
    folder: str
    details: str | None = None


def steps(spark: SparkSession, root: str) -> list[Step]:
    """All committed steps in order; none if nothing was written yet."""
    try:
        entries = spark.read.schema(_SCHEMA).parquet(f"{root.rstrip('/')}/{LEDGER}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [Step(*row) for row in entries.orderBy("number").collect()]


def new_folder(root: str, name: str) -> str:
    """A folder for one step's files, not used by any step before."""
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, root: str, name: str, folder: str, details: str | None = None) -> Step:
    """Make what was written to ``folder`` readable: one entry, in one file."""
    done = steps(spark, root)
    step = Step(done[-1].number + 1 if done else 1, name, folder, details)
    entry = spark.createDataFrame([astuple(step)], _SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{LEDGER}")
    return step
