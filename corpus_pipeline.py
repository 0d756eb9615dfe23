"""A corpus pipeline: from raw documents to token ids.

Toxic documents go, one copy of each text stays, one document of each group of
near copies stays, sources are mixed to their target weights, and the mix is
encoded. Each stage's result is written as a table, which the next one reads:
a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import byte_bpe, exact_dedup, mixing, ngram_join, toxicity
from crashlens.sources import table_path, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity scorer, trained on the labels, does not reject."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its token ids and token ends in place of its text."""
    return byte_bpe.encode(docs).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the encoded mix."""
    folder = work_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        written = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
