"""Keeping rows at home that a join would only shuffle to drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.columns import unused_name

#: Bits of the filter, as a power of two. Its size is fixed: a fuller filter lets
#: more rows through, never fewer.
BITS = 23


def _marked(rows: DataFrame, wanted: DataFrame, column: str) -> tuple[DataFrame, str]:
    """The rows with a flag, and its name: whether their ``column`` may occur in
    ``wanted``. It does not where the flag is false."""
    place, word, bits, maybe = (unused_name(rows, name) for name in ("place", "word", "bits", "maybe"))
    hashed = F.shiftrightunsigned(F.xxhash64(column), 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast({place} & 63L as int))")
    known = wanted.select(hashed.alias(place)).groupBy(F.shiftright(place, 6).alias(word)).agg(F.bit_or(bit).alias(bits))
    placed = rows.withColumn(place, hashed).withColumn(word, F.shiftright(place, 6))
    held = F.coalesce(F.col(bits).bitwiseAND(bit) != 0, F.lit(False))
    return placed.join(F.broadcast(known), word, "left").select(*rows.columns, held.alias(maybe)), maybe


def likely_among(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` occurs in ``wanted``, and few others.

    ``wanted`` is folded into a bitmap of hashes, which is broadcast; the join
    that follows settles the rest. Make it an inner join: Spark moves a semi-join
    ahead of the filter, and then every row travels. Read ``wanted`` from
    something written.
    """
    marked, maybe = _marked(rows, wanted, column)
    return marked.where(maybe).drop(maybe)


def without(rows: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is not in ``dropped``, a written table of that
    one column. Only rows that the filter cannot clear are shuffled to find out.
    ``rows`` are read twice, so they should be a table read from files."""
    marked, maybe = _marked(rows, dropped, column)
    gone = unused_name(marked, "gone")
    doubtful = marked.where(maybe).join(dropped.withColumn(gone, F.lit(True)), column, "left").where(F.col(gone).isNull())
    return marked.where(~F.col(maybe)).select(*rows.columns).unionByName(doubtful.select(*rows.columns))
