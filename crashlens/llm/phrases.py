"""Collocations: phrases whose words meet far more often than chance.

A phrase is worth as much as its weakest cut: how often its two parts meet,
against how often each occurs. The parts before the cuts are prefixes, and a
phrase occurs at most as often as what follows a cut. So no phrase can score
higher than the size of its language over the count of its first word, and the
search can go best first: phrases that start with rare words are grown word by
word while they are frequent enough, scored, and ranked. The score at the last
wanted place then says how common a first word can still matter. Those up to
there are expanded next, the others never.

Growing is a scan that counts the phrases whose known part is in a filter of
fixed size. What the filter lets through by mistake is counted in full and
dropped afterwards, so counts are exact whatever its load. Each task combines
equal phrases before they are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import SliceHashes, byte_values, mix, pieces, text_bytes
from crashlens.sources import staged, table_path

#: Bits of a phrase filter, as a power of two, and its probes.
FILTER_BITS, PROBES = 26, 3

#: The first search takes first words up to this many times the least count of a
#: phrase; while a language lacks phrases, the next one goes this much further.
FIRST_REACH, NEXT_REACH = 10, 1000

#: Longer texts are looked at in stretches of about so many bytes.
STRETCH = 1 << 20

COUNTED = "lang string, phrase string, f long"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_PARTS_WORDS = _ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_WORD = re.compile(rb"[^ \t]*[ \t]+")


def _stretches(text: bytes, ahead: int) -> Iterator[tuple[bytes, int]]:
    """A long text in stretches that start at words. Each owns the words that
    start before the given place, and shows at least ``ahead`` more."""
    start = 0
    while start < len(text):
        own = _WORD.match(text, min(start + STRETCH, len(text)))
        own_end = end = own.end() if own else len(text)
        for _ in range(ahead):
            word = _WORD.match(text, end)
            end = word.end() if word else len(text)
        yield text[start:end], own_end - start
        start = own_end


class Words:
    """The words of some texts, joined by single spaces, with hashes of their phrases."""

    def __init__(self, batch: pa.RecordBatch, ahead: int):
        lengths = np.diff(text_bytes(batch.column("text"))[1])
        if len(lengths) == 1 and lengths[0] > 2 * STRETCH:
            cut = list(_stretches(batch.column("text")[0].as_py().encode(), ahead))
            langs = pa.array([batch.column("lang")[0].as_py()] * len(cut), pa.string())
            texts, owned = pa.array([text for text, _ in cut], pa.large_binary()), np.array([own for _, own in cut])
        else:
            texts, langs, owned = batch.column("text"), batch.column("lang"), lengths
        data, offsets = text_bytes(texts)
        inside = ~_PARTS_WORDS[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = offsets[:-1] < offsets[1:]
        first[offsets[:-1][full]] = inside[offsets[:-1][full]]
        last[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        row = np.searchsorted(offsets, starts, side="right") - 1
        self.own = starts - offsets[row] < owned[row]
        # words of one piece have no piece end between them
        breaks = np.zeros(len(data) + 1, np.int64)
        np.cumsum(_ENDS_PIECE[data], out=breaks[1:])
        piece = np.flatnonzero(np.r_[True, (np.diff(breaks[starts]) > 0) | (np.diff(row) > 0)]) if len(starts) else np.zeros(0, np.int64)
        stops = np.r_[piece[1:], len(starts)]
        #: words from each one to the end of its piece
        self.room = np.repeat(stops, np.diff(np.r_[piece, len(starts)])) - np.arange(len(starts)) if len(starts) else np.zeros(0, np.int64)
        sizes = ends - starts
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        kept = inside.copy()
        self.data = np.full(int((sizes + 1).sum()), 32, np.uint8)
        place = np.ones(len(self.data), bool)
        place[self.ends] = False
        self.data[place] = _LOWER[data[kept]]
        self.langs = langs.dictionary_encode()
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)[row]
        names = text_bytes(self.langs.dictionary)
        seeds = SliceHashes(byte_values(names[0])).of(names[1][:-1], names[1][1:])
        self.words = SliceHashes(byte_values(self.data)).of(self.starts, self.ends)
        self.known = {1: mix(self.words ^ seeds[self.lang]) if len(seeds) else np.zeros(0, np.uint64)}

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the phrase of ``length`` words from each word on; past the end
        of its piece it means nothing."""
        if length not in self.known:
            out = self.hashes(length - 1).copy()
            step = length - 1
            out[:-step] = mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + self.words[step:])
            self.known[length] = out
        return self.known[length]

    def counted(self, at: np.ndarray, length: int) -> pa.RecordBatch:
        """How often each phrase of ``length`` words starts at the places ``at``."""
        starts = self.starts[at]
        sizes = self.ends[at + length - 1] - starts
        offsets = np.r_[0, np.cumsum(sizes)]
        data = self.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
        phrases = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        groups = pa.table({"lang": self.lang[at], "phrase": phrases}).group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
        lang = self.langs.dictionary.take(groups.column("lang").combine_chunks())
        return pa.RecordBatch.from_arrays(
            [lang, groups.column("phrase").combine_chunks().cast(pa.large_string()).cast(pa.string()), groups.column("count_all").combine_chunks()],
            ["lang", "phrase", "f"],
        )


class Filter:
    """A Bloom filter of phrases: ``has`` is true for all of them, and for few others."""

    def __init__(self, phrases: DataFrame):
        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch.rename_columns(["lang", "text"]), "text"):
                    words = Words(part, 0)
                    first = np.flatnonzero(np.diff(words.room, prepend=0) >= 0) if len(words.room) else np.zeros(0, np.int64)
                    for length in np.unique(words.room[first]):
                        own = words.hashes(int(length))[first[words.room[first] == length]]
                        places = np.concatenate([_probe(own, probe) for probe in range(PROBES)])
                        bit = np.uint64(1) << (places & np.uint64(63))
                        yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["place", "bits"])

        rows = phrases.select("lang", "phrase").mapInArrow(bits, "place long, bits long")
        found = rows.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
        table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
        self.table = phrases.sparkSession.sparkContext.broadcast(table)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        table = self.table.value.view(np.uint64)
        found = np.zeros(len(hashes), bool)
        left = np.arange(len(hashes))
        for probe in range(PROBES):
            places = _probe(hashes[left], probe)
            left = left[(table[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1]
        found[left] = True
        return found


def _probe(hashes: np.ndarray, nth: int) -> np.ndarray:
    place = hashes + np.uint64(nth) * (mix(hashes) | np.uint64(1)) if nth else hashes
    return place >> np.uint64(64 - FILTER_BITS)


def _counted(texts: DataFrame, lengths: range, wanted: Callable[[Words, int], np.ndarray]) -> DataFrame:
    """Occurrences of all phrases that ``wanted`` marks the starts of; it must
    judge a phrase by its words alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", STRETCH):
                words = Words(part, lengths[-1])
                for length in lengths:
                    at = np.flatnonzero(words.own & (words.room >= length))
                    at = at[wanted(words, length)[at]]
                    if len(at):
                        yield words.counted(at, length)

    return texts.mapInArrow(run, COUNTED).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _after(values: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` places on; false past the end."""
    return np.r_[values[steps:], np.zeros(min(steps, len(values)), values.dtype)]


def _all_words(words: Words, length: int) -> np.ndarray:
    return np.ones(len(words.room), bool)


def _grown(known: Filter, common: Filter) -> Callable[[Words, int], np.ndarray]:
    """Known phrases with one more common word."""
    return lambda words, length: known.has(words.hashes(length - 1)) & _after(common.has(words.hashes(1)), length - 1)


def _around(rests: Filter, found: Filter) -> Callable[[Words, int], np.ndarray]:
    """Phrases that follow a cut, and those found with one more word before them."""
    return lambda words, length: rests.has(words.hashes(length)) | _after(found.has(words.hashes(length - 1)), 1)


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _survivors(texts: DataFrame, words: DataFrame, sizes: DataFrame, found: DataFrame, longest: int) -> DataFrame:
    """Phrases of ``found`` with their weakest cut, without those that only occur
    inside one longer phrase."""
    parts = F.split("phrase", " ")
    cuts = found.select("lang", "phrase", F.col("f").alias("a"), parts.alias("words")).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"), _joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"))
    rests = cuts.where(F.contains("right", F.lit(" "))).select("lang", F.col("right").alias("phrase")).distinct()
    around = staged(_counted(texts, range(2, longest + 1), _around(Filter(rests), Filter(found))), "phrases-around")

    known = words.unionByName(found).unionByName(around).groupBy("lang", "phrase").agg(F.max("f").alias("f"))
    lefts, rights = (known.select("lang", F.col("phrase").alias(side), F.col("f").alias(side[0])) for side in ("left", "right"))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    score = (F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n")).alias("over"), (exact("l") * exact("r")).alias("under")
    scored = (
        cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).join(sizes, "lang")
        .select("*", *score)
        .withColumn("score", F.expr("over div under"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    longer = found.unionByName(around).withColumn("words", parts).where(F.size("words") > 2)
    ends = F.explode(F.array(_joined(F.slice("words", F.lit(2), F.size("words"))), _joined(F.slice("words", F.lit(1), F.size("words") - 1))))
    inside = longer.select("lang", ends.alias("phrase"), F.col("f").alias("a"))
    return scored.join(inside, ["lang", "phrase", "a"], "left_anti")


def mine_phrases(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z), split at punctuation and line ends into pieces,
    and those at spaces and tabs into words. Phrases are 2 to ``longest`` words
    of one piece that occur ``a >= least`` times. A cut parts one into pieces
    that occur ``l`` and ``r`` times; its score is ``floor(1000 * a * n / (l * r))``
    with ``n`` words in the language. The lowest cut counts, the earliest of
    equal ones. A phrase that occurs only inside one longer phrase is left out.
    Ranks go by score, then ``a``, both falling, then phrase in byte order.

    Null languages count as ``und``, null texts as empty. Repeated rows count as
    often as they occur. Other columns play no part. An empty table, or one
    without frequent phrases, gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    every = staged(_counted(texts, range(1, 2), _all_words), "word-counts")
    sizes = staged(every.groupBy("lang").agg(F.sum("f").alias("n"), F.max("f").alias("top")), "language-sizes")
    words = staged(every.where(F.col("f") >= least), "common-words")
    common = Filter(words)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    reach = sizes.select("lang", "n", "top", F.lit(0).cast("long").alias("done"), F.lit(least * FIRST_REACH).cast("long").alias("upto"))
    ranked = None
    while True:
        firsts = words.join(reach, "lang").where("f > done and f <= upto").select("lang", "phrase", "f")
        levels, known = [], firsts
        for length in range(2, longest + 1):
            grown = _counted(texts, range(length, length + 1), _grown(Filter(known), common))
            known = staged(grown.where(F.col("f") >= least), "phrases")
            levels.append(known)
            if known.isEmpty():
                break
        # the filter of first words may have let others through: those have their own turn
        start = firsts.select("lang", F.col("phrase").alias("start"))
        new = reduce(DataFrame.unionByName, levels).withColumn("start", F.substring_index("phrase", " ", 1))
        new = staged(new.join(start, ["lang", "start"], "left_semi").select("lang", "phrase", "f"), "phrases")
        found = _survivors(texts, words, sizes.select("lang", "n"), new, longest)
        if ranked is not None:
            found = found.unionByName(ranked.drop("rank"))
        ranked = staged(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best), "ranked-phrases")

        last = ranked.where(F.col("rank") == best).select("lang", F.col("score").alias("last"))
        further = F.when(F.col("last").isNull(), F.col("upto") * NEXT_REACH).otherwise(F.expr("cast(1000 * cast(n as decimal(18,0)) div last as long)"))
        reach = staged(
            reach.join(last, "lang", "left")
            .select("lang", "n", "top", F.col("upto").alias("done"), further.alias("upto"))
            .where("done < top and upto > done"),
            "frontier",
        )
        if reach.isEmpty():
            return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of all documents."""
    return mine_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
