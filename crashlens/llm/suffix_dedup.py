"""Removing long repeated substrings, byte for byte, keeping the first copy.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
earlier in the corpus, in other words if the longest previous factor at that
start is at least ``LENGTH``. The longest previous factor of a suffix is the
longer of its matches with the nearest suffixes, either way in suffix order,
that start at a smaller position. Suffixes are compared up to ``LENGTH`` bytes
here and equal ones stand in order of position, so the previous smaller
position with such a match is the direct neighbour, and the next smaller one
never matches as far: one look at neighbours settles each suffix.

``repeats`` brings together the suffixes that can match at all, so each task
sorts a bounded piece of the corpus's suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.arrays import byte_values, pieces, text_bytes
from crashlens.llm.repeats import Units, covered, repeated_windows
from crashlens.sources import table_path

LENGTH = 100
GRAM = 24


def _bytes(data: np.ndarray, offsets: np.ndarray):
    at = np.arange(len(data))
    return byte_values(data), offsets, at, at + 1


def _suffix_columns(length: int):
    def columns(data: np.ndarray, values: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """The first ``length`` bytes of suffixes as big-endian numbers of eight bytes."""
        steps = [*range(0, length - 7, 8), length - 8] if length >= 8 else []
        packed = [np.ascontiguousarray(data[at[:, None] + np.arange(s, s + 8)]).view(">u8")[:, 0].astype(np.uint64) for s in steps]
        return packed or [data[at + i] for i in range(length)]

    return columns


def _kept(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                gone = covered(part.column("spans"), offsets, length)
                total = np.append(0, np.cumsum(gone))
                new = gone.copy()
                new[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < offsets[1:]]
                new[inner] = gone[inner]
                spans = np.append(0, np.cumsum(new))
                removed = np.diff(total[offsets])
                cuts = pa.py_buffer((offsets - total[offsets]).astype(np.int32))
                kept = pa.Array.from_buffers(pa.binary(), len(part), [None, cuts, pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(np.diff(spans[offsets])), kept],
                    ["doc", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """Texts without the bytes that repeat ``length`` earlier bytes or more.

    "Earlier" is a smaller id, or the same text further left; matches never
    cross texts, and are judged on the input. Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept`` (binary:
    a cut may fall inside a character). A null text counts as empty. Ids must
    not be null and should be unique: rows that share an id have each other's
    repeats removed. Other columns play no part; an empty table gives an empty
    result. ``length`` is at least ``GRAM``.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    units = Units(length, GRAM, _bytes, _suffix_columns(length), within=True)
    doc = texts.schema["doc"].dataType.simpleString()
    kept = repeated_windows(texts, units).mapInArrow(_kept(length), f"doc {doc}, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("doc", id_column)


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without bytes that occur earlier in strings of 100."""
    kept = remove_repeated_substrings(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
