"""Exact duplicates through an exchange of compressed fingerprints.

Most texts are unique, so the texts themselves should not travel to find that
out. The job has four steps:

1. Every partition hashes its normalised texts and sends the sorted, distinct
   64-bit fingerprints, Golomb-coded, to the owners of the hash ranges.
2. Owners answer each partition with a bitmap of the fingerprints that some
   other partition also holds.
3. Partitions turn the bitmap (and what repeats among their own rows) into a
   list of suspects.
4. Only suspects have their texts shuffled, grouped byte for byte. Spark
   combines equal texts before the shuffle, so a text that fills a third of
   the table still arrives as one row per task.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.arrays import text_bytes
from crashlens.llm.columns import keyed
from crashlens.llm.filters import likely_among, without
from crashlens.sources import table_path

#: Fingerprints that one owner decodes at a time, at most about.
OWNER_FINGERPRINTS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as Golomb-coded gaps.

    The quotients (unary) and the remainders (fixed width) stand in two
    sections, so both can be read back without a loop over values.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(values[-1]) // n, 1).bit_length() - 1
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + n, dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    places = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    head = np.array([n, width, len(unary)], dtype="<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    if not coded:
        return np.zeros(0, np.uint64)
    n, width, length = (int(x) for x in np.frombuffer(coded, "<i8", 3))
    cut = 24 + (length + 7) // 8
    unary = np.unpackbits(np.frombuffer(coded[24:cut], np.uint8), count=length)
    quotients = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    gaps = quotients.astype(np.uint64) << np.uint64(width)
    if width:
        rest = np.unpackbits(np.frombuffer(coded[cut:], np.uint8), count=n * width).reshape(n, width)
        for place in range(width):
            gaps |= rest[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        lowered = _LOWER[data].tobytes()
        hashes = [hashlib.sha256(lowered[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        prints = np.frombuffer(b"".join(hashes), "<i8")[::4]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(prints), pa.array([h.hex() for h in hashes], pa.string())],
            ["id", "fingerprint", "text_sha256"],
        )


def _distinct(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(prints.view(np.uint64), return_inverse=True, return_counts=True)


def _owner_edges(bits: int) -> np.ndarray:
    return np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)


def _send(bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.column("fingerprint").to_numpy(zero_copy_only=False) for b in batches]
        if parts:
            prints, _, _ = _distinct(np.concatenate(parts))
            lists = np.split(prints, np.searchsorted(prints, _owner_edges(bits)))
            rows = [(owner, golomb_encode(own)) for owner, own in enumerate(lists) if len(own)]
            home = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays(
                [pa.array([o for o, _ in rows], pa.int64()), pa.array([home] * len(rows), pa.int64()), pa.array([c for _, c in rows], pa.binary())],
                ["owner", "home", "coded"],
            )

    return send


def _answer(lists: pa.Table) -> pa.Table:
    """One owner's range: which of each partition's fingerprints others hold."""
    own = [golomb_decode(c) for c in lists.column("coded").to_pylist()]
    _, inverse, counts = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum([len(x) for x in own])[:-1])
    bitmaps = pa.array([np.packbits(x).tobytes() for x in shared], pa.binary())
    return pa.table({"owner": lists.column("owner"), "home": lists.column("home"), "n": pa.array([len(x) for x in own], pa.int64()), "bitmap": bitmaps})


def _suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """The rows of one partition whose fingerprint occurs again, there or elsewhere."""
    if not rows.num_rows:
        return rows.select(["id"])
    _, inverse, counts = _distinct(rows.column("fingerprint").combine_chunks().to_numpy(zero_copy_only=False))
    answers = answers.sort_by("owner")
    shared = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n)
        for n, bitmap in zip(answers.column("n").to_pylist(), answers.column("bitmap").to_pylist(), strict=True)
    ]
    again = (np.concatenate(shared) > 0) | (counts > 1)
    return rows.select(["id"]).filter(pa.array(again[inverse]))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of texts that are equal once A-Z are lower-cased.

    Returns one row per input row: the id, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` (whether this row has that id) and
    ``text_sha256`` of the normalised text. Null texts count as empty. Other
    columns play no part. Ids should be unique: rows that repeat the id that
    stays are all marked as kept. A null id stays only in a group without
    other ids. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    prints = texts.mapInArrow(_digests, f"id {id_type}, fingerprint long, text_sha256 string").checkpoint()
    bits = max(prints.count() // OWNER_FINGERPRINTS, 0).bit_length()

    sent = prints.select("fingerprint").mapInArrow(_send(bits), "owner long, home long, coded binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "owner long, home long, n long, bitmap binary")
    at_home = prints.select("id", "fingerprint", F.spark_partition_id().cast("long").alias("home"))
    suspects = (
        at_home.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(lambda a, b: _suspects(a, b), f"id {id_type}")
    )
    suspects = suspects.distinct().checkpoint()

    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    again = suspects.withColumnRenamed("id", "suspect")
    # A digest that may be null would have Spark digest every text to leave nulls out early.
    digest = F.coalesce(F.sha2(F.col("normal").cast("binary"), 256), F.lit(""))
    groups = (
        likely_among(texts, suspects, "id").join(again, F.col("id").eqNullSafe(F.col("suspect")))
        .groupBy(lowered.alias("normal"))
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select(digest.alias("text_sha256"), "keep_id", "group_size")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return prints.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates, letter case aside, among all documents."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns.

    Rows count one by one, so repeated rows and null ids need no care. ``docs``
    should be a table read from files.
    """
    rows, key = keyed(docs)
    copies = exact_duplicates(rows, id_column=key).where("not kept").select(key).checkpoint()
    return without(rows, copies, key).drop(key)
