"""Finding windows of a text that also start earlier in the corpus.

A text is a sequence of units (bytes or words), and every run of a fixed number
of units is a window. Sending each window somewhere to be compared would
multiply the corpus, so windows travel in packs:

1. The hash-smallest short gram inside a window, its minimiser, depends on the
   window alone. Neighbouring windows mostly share it; such a pack is one row
   with the minimiser, a hash of the whole pack and its place. Equal windows
   always meet under one minimiser.
2. Packs whose minimiser occurs nowhere else are done. Of equal packs, all but
   the first are repeats throughout, with no need to see their text.
3. What is left are first packs that share a minimiser with different ones, at
   the edges of repeated passages. Only their text travels, to be compared
   window by window.
4. The repeats are gathered by document and met with its text.

A minimiser with very many different packs (a header line that a third of all
documents begin with) is broken up: its windows go out one by one, each under
its own hash, and so spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import SliceHashes, pieces, sliding_min, text_bytes

#: Windows that one pack holds at most; packs are cut there, which changes no result.
#: Hashes of runs of a thousand units and more could agree on regular texts.
PACK_WINDOWS = 800

#: Different packs that may meet under one minimiser.
MINIMISER_PACKS = 20_000

#: Text that is compared at a time.
COMPARED_BYTES = 1 << 19


@dataclass(frozen=True)
class Units:
    """How texts fall into units.

    ``split`` gives a batch of texts' unit values, each text's offsets in
    them, and each unit's first byte and end. ``rows`` gives the columns that
    tell windows starting at some units apart, byte for byte or word for word.
    """

    window: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    columns: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]
    #: Whether a repeat within one document counts.
    within: bool


def packs(values: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Packs of windows that share a minimiser: text, first window, windows, minimiser, hash."""
    hashes = SliceHashes(values)
    grams = hashes.every(units.gram)
    low = sliding_min(grams, units.window - units.gram + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(low)]
    at = np.flatnonzero(np.arange(len(low)) + units.window <= bounds[text + 1])
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    new = np.r_[True, (low[at[1:]] != low[at[:-1]]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])]
    if units.within:
        # one occurrence of the minimiser to a pack, so that no window comes twice in it
        new[1:] |= grams[at[:-1]] == low[at[:-1]]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    if count.max() > PACK_WINDOWS:
        cuts = -(-count // PACK_WINDOWS)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        count = np.minimum(np.repeat(count, cuts) - nth * PACK_WINDOWS, PACK_WINDOWS)
        start = np.repeat(start, cuts) + nth * PACK_WINDOWS
    body = hashes.of(start, start + count - 1 + units.window)
    return text[start], start - bounds[text[start]], count, low[start].view(np.int64), body.view(np.int64)


def _pack_rows(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                values, bounds, _, _ = units.split(*text_bytes(part.column("text")))
                text, start, count, key, body = packs(values, bounds, units)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(text)), pa.array(key), pa.array(body), pa.array(start << 10 | count)], ["doc", "key", "body", "span"]
                )

    return run


def _texts_of_packs(units: Units):
    """Cut the packs still in question out of their texts; join up the settled ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                values, bounds, first, end = units.split(data, offsets)
                found = part.column("found")
                sizes = np.diff(found.offsets.to_numpy())
                flat = found.flatten()
                text = np.repeat(np.arange(len(part)), sizes)
                key, span, kind = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                start, count = span >> 10, span & 1023
                done = np.flatnonzero(kind == 0)
                order = done[np.lexsort((start[done], text[done]))]
                joins = np.r_[False, (text[order[1:]] == text[order[:-1]]) & (start[order[1:]] == (start + count)[order[:-1]])][: len(order)]
                heads = np.flatnonzero(~joins)
                lengths = np.add.reduceat(count[order], heads) if len(heads) else heads
                rows = [(text[order[heads]], start[order[heads]], lengths, text[order[heads]], None)]
                ask = np.flatnonzero(kind == 1)
                rows.append((text[ask], start[ask], count[ask], key[ask], True))
                hot = np.flatnonzero(kind == 2)
                if len(hot):
                    nth = np.arange(count[hot].sum()) - np.repeat(np.cumsum(count[hot]) - count[hot], count[hot])
                    text2, start2 = np.repeat(text[hot], count[hot]), np.repeat(start[hot], count[hot]) + nth
                    at = bounds[text2] + start2
                    own = SliceHashes(values).of(at, at + units.window).view(np.int64)
                    rows.append((text2, start2, np.ones(len(nth), np.int64), own, True))
                raw = data.tobytes()
                for text, start, count, key, asked in rows:
                    if not len(text):
                        continue
                    if asked:
                        at = bounds[text] + start
                        last = end[at + count + units.window - 2]
                        content = pa.array([raw[a:b] for a, b in zip(first[at].tolist(), last.tolist(), strict=True)], pa.binary())
                    else:
                        content = pa.nulls(len(text), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(pa.array(text)), pa.array(key.astype(np.int64)), pa.array(start), pa.array(count), content],
                        ["doc", "key", "start", "count", "content"],
                    )

    return run


def _compare(rows: pa.Table, units: Units) -> np.ndarray:
    """For every window of the packs, whether it also starts earlier; packs in order."""
    data, offsets = text_bytes(rows.column("content"))
    values, bounds, _, _ = units.split(data, offsets)
    count, start = rows.column("count").to_numpy(), rows.column("start").to_numpy()
    pack = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(pack)) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[pack] + nth
    earlier = np.zeros(len(pack), dtype=bool)
    own = SliceHashes(values).of(at, at + units.window)
    order = np.argsort(own)
    same = own[order[1:]] == own[order[:-1]]
    again = order[np.r_[False, same] | np.r_[same, False]] if len(order) > 1 else order[:0]
    if len(again):
        _, doc = np.unique(rows.column("doc").to_numpy(), return_inverse=True)
        place = (start[pack] + nth)[again]
        doc = doc[pack[again]]
        columns = units.columns(data, values, at[again])
        # windows in order of their content, equal ones in order of place
        order = np.lexsort((place, doc, *columns[::-1]))
        equal = np.ones(len(order) - 1, dtype=bool)
        for column in columns:
            equal &= column[order[1:]] == column[order[:-1]]
        group = np.cumsum(np.r_[0, ~equal])
        if units.within:
            repeat = np.r_[False, equal]
        else:
            repeat = doc[order] > doc[order[np.searchsorted(group, group)]]
        earlier[again[order]] = repeat
    return earlier


def _compared(units: Units):
    """Compare packs minimiser by minimiser, in sorted rows of bounded size."""

    def judge(rows: pa.Table, reported: int) -> tuple[pa.RecordBatch, np.ndarray]:
        earlier = _compare(rows, units)
        count = rows.column("count").to_numpy()
        pack = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(pack)) - np.repeat(np.cumsum(count) - count, count)
        hit = np.flatnonzero(earlier & (pack >= reported))
        new = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(pack[hit]) != 0)][: len(hit)])
        heads = hit[new]
        out = pa.RecordBatch.from_arrays(
            [
                rows.column("doc").combine_chunks().take(pa.array(pack[heads])),
                pa.array(rows.column("start").to_numpy()[pack[heads]] + nth[heads]),
                pa.array(np.diff(np.append(new, len(hit)))),
            ],
            ["doc", "start", "count"],
        )
        return out, np.unique(pack[~earlier])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = reported = 0
        for batch in batches:
            settled = batch.filter(batch.column("content").is_null())
            if len(settled):
                yield settled.select(["doc", "start", "count"])
            batch = batch.filter(batch.column("content").is_valid())
            for part in pieces(batch, "content", COMPARED_BYTES):
                held.append(part)
                size += part.nbytes
                if size < COMPARED_BYTES:
                    continue
                rows = pa.Table.from_batches(held).combine_chunks()
                keys = rows.column("key").to_numpy()
                cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
                if cut:
                    yield judge(rows.slice(0, cut), reported)[0]
                    rest, reported = rows.slice(cut), 0
                elif size > 8 * COMPARED_BYTES:
                    # one minimiser fills the buffer: go on with the packs that hold a first window
                    out, firsts = judge(rows, reported)
                    yield out
                    rest = rows.take(pa.array(firsts))
                    reported = rest.num_rows
                else:
                    rest = rows
                held, size = rest.combine_chunks().to_batches(), rest.nbytes
        if held:
            yield judge(pa.Table.from_batches(held).combine_chunks(), reported)[0]

    return run


def repeated_windows(texts: DataFrame, units: Units) -> DataFrame:
    """``texts(doc, text)`` -> ``(doc, text, spans)``: the texts with their repeats.

    ``spans`` lists runs of windows that also start earlier (first window and
    number of windows), in no order; null where there are none.
    """
    doc = texts.schema["doc"].dataType.simpleString()
    found = texts.mapInArrow(_pack_rows(units), f"doc {doc}, key long, body long, span long").repartition("key")
    equal = Window.partitionBy("key", "body").orderBy("doc", "span")
    alike = Window.partitionBy("key")
    repeat = F.row_number().over(equal) > 1 if units.within else F.first("doc").over(equal) < F.col("doc")
    found = (
        found.withColumn("repeat", repeat)
        .withColumn("varied", F.min("body").over(alike) != F.max("body").over(alike))
        .withColumn("firsts", F.sum(F.when(~F.col("repeat"), 1)).over(alike))
        .where("repeat or varied")
    )
    kind = F.when(F.col("repeat"), 0).when(F.col("firsts") <= MINIMISER_PACKS, 1).otherwise(2)
    by_text = found.groupBy("doc").agg(F.collect_list(F.struct("key", "span", kind.alias("kind"))).alias("found"))
    cut = texts.join(by_text, "doc").mapInArrow(_texts_of_packs(units), f"doc {doc}, key long, start long, count long, content binary")
    compared = cut.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(_compared(units), f"doc {doc}, start long, count long")
    spans = compared.groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return texts.join(spans, "doc", "left")


def covered(spans: pa.Array, bounds: np.ndarray, window: int) -> np.ndarray:
    """Which units the windows in ``spans`` cover, over all texts of a batch."""
    sizes = np.diff(spans.offsets.to_numpy())
    sizes[spans.is_null().to_numpy(zero_copy_only=False)] = 0
    flat = spans.flatten()
    start, count = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    at = np.repeat(bounds[:-1], sizes) + start
    edges = np.zeros(bounds[-1] + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + count - 1 + window, -1)
    return np.cumsum(edges)[:-1] > 0
