"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of the corpus, and each of its documents the
same expected number of copies (target size over source size). Documents stand
in order of size; their expected copies are summed along that order, one
offset is added, and a document is emitted once for each whole number that its
stretch of the sum crosses. Neighbours in that order are of like size, so the
words taken come near the target. No document is taken more often than its
expected copies, rounded up.

The running sum is distributed: rows are range-partitioned in that order, each
partition counts its rows per source, and only those counts are summed up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.columns import unused_name
from crashlens.sources import table_path

WORD = "[^\\x20\\x09-\\x0D]+"

#: A source's target is at most so many times its own size.
MOST_REPEATS = 3

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)

#: Orders looked at for each source; the one whose words come nearest the target is taken.
ORDERS = 24


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """``(source, source_size)`` -> the same with ``target``.

    Sources share the whole size by weight. A target stops at
    ``MOST_REPEATS`` times its source's size and what is over goes to the
    others, again by weight, until none is above. That fixed point is one
    level ``target / weight`` for all sources that are not capped, found here
    by going through the sources in the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place + 1).cast("int")).cast("double")
    weighed = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MOST_REPEATS))
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - (F.sum("cap").over(everything) - F.sum("cap").over(rest))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("cap") / F.col("weight"))
    level = F.min_by("level", free).over(everything)
    return levels.select(
        "source", "source_size", F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target")
    )


def _copies(turn: Column) -> Column:
    """Whole numbers crossed by a document's stretch of the running sum.

    Whole copies cross as many for every document, so only the fraction of the
    rate is summed. The documents that share one crossing are of like size;
    their order among themselves is free, and ``turn`` rotates it.
    """
    part, position = F.col("rate") - F.floor("rate"), F.col("position")
    shared = F.floor(position * part)
    first = F.ceil(shared / part)
    length = F.greatest(F.ceil((shared + 1) / part) - first, F.lit(1))
    place = first + F.pmod(position - first + F.pmod(F.xxhash64(shared, turn), F.lit(1 << 31)), length)
    crossed = F.floor((place + 1) * part + F.col("offset")) - F.floor(place * part + F.col("offset"))
    return (F.floor("rate") + F.when(part > 0, F.least(crossed, F.lit(1))).otherwise(F.lit(0))).cast("long")


def mix_plan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: the id, ``source``, ``size`` in words,
    ``source_size``, ``target`` (words wanted of its source) and ``copies``.
    The same rows and seed give the same plan, however they are partitioned.
    Null sources are one source, the last; a null text has size 0. Rows that
    agree in id, source and size count as one document. An empty table gives
    an empty plan.
    """
    sized = (
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
        .distinct()
        .withColumn("tie", F.xxhash64("id", F.lit(seed)))
        .checkpoint()
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))

    order = ["source", "size", "tie", "id"]
    placed = (
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    part = F.shiftright("row", 33).alias("part")
    counts = placed.groupBy("source", part).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    starts = starts.select("of", F.col("part").alias("at"), "first_row", "start", "source_size", "target")
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    ranked = (
        placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("row", 33) == F.col("at")))
        .withColumn("position", F.col("row") - F.col("first_row") + F.col("start"))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
        .withColumn("offset", offset)
    )
    gaps = [F.abs(F.sum(_copies(F.lit(i)) * F.col("size")) - F.first("target")) for i in range(ORDERS)]
    nearest = ranked.groupBy("source").agg(F.array(*gaps).alias("gaps"))
    nearest = nearest.select(F.col("source").alias("its"), (F.array_position("gaps", F.array_min("gaps")) - 1).alias("chosen"))
    chosen = ranked.join(nearest, F.col("source").eqNullSafe(F.col("its")))
    copies = _copies(F.col("chosen").cast("int"))
    return chosen.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words the mix takes of every document, beside its source's target."""
    plan = mix_plan(spark.read.parquet(table_path(tables_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as many times as the plan takes it."""
    plan = mix_plan(docs).where("copies > 0").select(F.col("doc_id").alias("planned"), F.col("source").alias("its"), F.col("size").alias("words"), "copies")
    same = docs["doc_id"].eqNullSafe(plan["planned"]) & docs["source"].eqNullSafe(plan["its"]) & (word_count(docs["text"]) == plan["words"])
    nth = unused_name(docs, "nth")
    return docs.join(plan, same).select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), plan["copies"])).alias(nth)).drop(nth)
