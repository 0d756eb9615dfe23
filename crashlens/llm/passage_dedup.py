"""Removing passages of words that an earlier document already has.

A window is a fixed number of consecutive words. Windows that share a
minimiser travel together as one packed string, a super-k-mer, to the bucket of
that minimiser, where sorting the windows shows which occur in an earlier
document. ``repeats`` describes the exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.arrays import pieces, text_bytes, word_hashes, words
from crashlens.llm.repeats import Units, covered, repeated_windows
from crashlens.sources import table_path

WORDS = 13
GRAM = 4


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, bounds = words(data, offsets)
    return word_hashes(data, starts, ends), bounds, starts, ends


def _word_columns(length: int):
    def columns(data: np.ndarray, values: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        return [values[at + i] for i in range(length)]

    return columns


def _kept(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                starts, ends, bounds = words(data, offsets)
                gone = covered(part.column("spans"), bounds, length)
                total = np.append(0, np.cumsum(gone))
                # kept words with one space after each but a text's last
                text = np.repeat(np.arange(len(part)), np.diff(bounds))[~gone]
                starts, sizes = starts[~gone], (ends - starts)[~gone]
                last = np.append(text[1:] != text[:-1], True)[: len(text)]
                room = sizes + ~last
                places = np.append(0, np.cumsum(room))
                out = np.full(places[-1], 0x20, dtype=np.uint8)
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                out[np.repeat(places[:-1], sizes) + inside] = data[np.repeat(starts, sizes) + inside]
                cuts = places[np.searchsorted(text, np.arange(len(part) + 1))].astype(np.int32)
                kept = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(cuts), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds])), kept], ["doc", "n_words", "n_removed", "kept"]
                )

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = WORDS) -> DataFrame:
    """Texts without the words that lie in a run of ``length`` words of an earlier document.

    "Earlier" is a smaller id; repeats within one document stay, and windows
    are judged on the input. Returns the id, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space. A null text has no words.
    Ids must not be null and should be unique: rows that share an id do not
    count as earlier than each other. Other columns play no part; an empty
    table gives an empty result. ``length`` is at least ``GRAM``.
    """
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    units = Units(length, GRAM, _words, _word_columns(length), within=False)
    doc = texts.schema["doc"].dataType.simpleString()
    kept = repeated_windows(texts, units).mapInArrow(_kept(length), f"doc {doc}, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("doc", id_column)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of 13 words that an earlier one has."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
