"""Near copies by an exact Jaccard join of word n-grams.

Two texts are linked when their sets of n-grams are similar enough, and classes
are what links connect. The join finds every link between different sets
without comparing all pairs:

1. Texts with the same set become one. From here on only sets count.
2. Two similar sets must share one of their first few n-grams in any common
   order (the rest of one set is too small to reach the threshold). The order
   puts frequent n-grams last. A set that shares none of its first n-grams is
   done, which is the fate of most.
3. Each of the others is compared with one set, the least holder of most of its
   first n-grams. That joins nearly all of a large class of near copies, at the
   cost of one comparison a set.
4. What is joined by then forms a group; so do sets that were compared with the
   same one in vain. A token-group matrix says which groups hold which first
   n-grams, and so which groups a set has to look at. It never looks at sets that
   it is already joined with.
5. A group's union of n-grams bounds the similarity with all its members at
   once. Only a group that can hold a match is opened and compared exactly.

Groups hold a bounded number of n-grams and read the sets that look at them as a
stream, so no group has to fit into memory. A task reports only links that join
what it had not joined yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.arrays import SliceHashes, pieces, runs, text_bytes, word_hashes, words
from crashlens.llm.columns import keyed
from crashlens.llm.filters import likely_among, without
from crashlens.operators.components import connected_components
from crashlens.sources import table_path

WORDS = 5
PERCENT = 80

#: N-grams in all sets of a group, about; a larger set is a group of its own.
GROUP_NGRAMS = 1 << 18

#: Sets compared with one other in a task's group; more are split over several.
GUESTS = 4096

#: Frequent n-grams put last in the order, at most (eight bytes each, sent to
#: every task). The order decides how much is compared, never what is found.
FREQUENT = 1 << 17
FREQUENT_FROM = 50

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes; A-Z are lower-cased.

    A text with fewer words has one n-gram, all of them; without words, none.
    """
    data = _LOWER[data]
    starts, ends, bounds = words(data, offsets)
    hashes = SliceHashes(word_hashes(data, starts, ends))
    every = hashes.every(n)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sets.append(np.unique(every[a : b - n + 1]) if b - a >= n else hashes.of(np.array([a]), np.array([b]))[: b > a])
    return sets


def first_ngrams(ngrams: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """The n-grams of which any set similar enough shares at least one."""
    size = len(ngrams) - -(-percent * len(ngrams) // 100) + 1
    if not len(ngrams):
        return ngrams
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, ngrams), len(frequent) - 1)
        last = frequent[place] == ngrams
        ngrams = np.concatenate([ngrams[~last], ngrams[last]])
    return ngrams[:size]


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in pieces(batch, "text"):
        yield part, ngram_sets(*text_bytes(part.column("text")), n)


def _frequent(texts: DataFrame, n: int, percent: int) -> np.ndarray:
    """N-grams that stand among the first of many texts, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64)
        firsts = [first_ngrams(s, percent, none) for batch in batches for _, sets in _sets(batch, n) for s in sets]
        if firsts:
            ngrams, counts = np.unique(np.concatenate(firsts), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(ngrams[often].view(np.int64)), pa.array(counts[often])], ["ngram", "n"])

    counts = texts.select("text").mapInArrow(run, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    top = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "ngram").limit(FREQUENT).select("ngram")
    return np.sort(top.toArrow().column("ngram").to_numpy().view(np.uint64))


def _signatures(n: int, percent: int, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, n):
                flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                ends = np.cumsum(sizes)
                whole = SliceHashes(flat).of(ends - sizes, ends).view(np.int64)
                firsts = [first_ngrams(s, percent, shared.value) for s in sets]
                bounds = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*firsts, np.zeros(0, np.uint64)]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes), pa.array(whole), lists], ["doc", "size", "whole", "firsts"])

    return run


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the shuffles ahead: less than half of what their sets take."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        packed = [pa.compress(data[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.diff(offsets)), pa.array(packed, pa.binary())], ["doc", "length", "packed"])


def _unpacked_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple]:
    """Group, part, whether it only looks, document and set of each row."""
    for some in runs(batch, batch.column("length").to_numpy()):
        lengths = some.column("length").to_numpy()
        texts = [pa.decompress(x.as_buffer(), int(size), "zstd", asbytes=True) for x, size in zip(some.column("packed"), lengths, strict=True)]
        sets = ngram_sets(np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum(lengths)], n)
        yield from zip(*(some.column(c).to_pylist() for c in ("lead", "part", "looks", "doc")), sets, strict=True)


class _Group:
    """Sets of a group, by n-gram, and what has been joined so far."""

    def __init__(self):
        self.docs: list = []
        self.sets: list[np.ndarray] = []
        self.ngrams: np.ndarray | None = None
        self.above: dict = {}

    def root(self, doc):
        while (up := self.above.get(doc, doc)) != doc:
            self.above[doc] = self.above.get(up, up)
            doc = up
        return doc

    def matches(self, ngrams: np.ndarray, percent: int) -> np.ndarray:
        """Members similar enough; the union of all n-grams is looked at first."""
        if self.ngrams is None:
            self.sizes = np.array([len(s) for s in self.sets])
            every = np.concatenate(self.sets)
            order = np.argsort(every, kind="stable")
            self.ngrams, self.owners = every[order], np.repeat(np.arange(len(self.sets)), self.sizes)[order]
        low, high = np.searchsorted(self.ngrams, ngrams), np.searchsorted(self.ngrams, ngrams, "right")
        held = np.flatnonzero(high > low)
        if 100 * len(held) < percent * len(ngrams):
            return held[:0]
        counts = (high - low)[held]
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[held], counts)
        common = np.bincount(self.owners[at], minlength=len(self.sets))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(ngrams) - common))


    def join(self, doc, ngrams: np.ndarray, percent: int) -> Iterator[tuple]:
        """Links of a set with members that are not joined with it yet."""
        for i in self.matches(ngrams, percent).tolist():
            a, b = self.root(doc), self.root(self.docs[i])
            if a != b:
                self.above[max(a, b)] = min(a, b)
                yield doc, self.docs[i]

    def join_members(self, percent: int) -> Iterator[tuple]:
        if self.ngrams is None and len(self.sets) > 1:
            for doc, ngrams in zip(self.docs, self.sets, strict=True):
                yield from self.join(doc, ngrams, percent)


def _links(n: int, percent: int):
    """Rows come group by group, each group's members before its guests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, group, kind = None, _Group(), None
        for batch in batches:
            found, kind = [], batch.column("doc").type
            for lead, part, looks, doc, ngrams in _unpacked_sets(batch, n):
                if name != (lead, part):
                    found += group.join_members(percent)
                    name, group = (lead, part), _Group()
                if looks:
                    found += group.join_members(percent)
                    found += group.join(doc, ngrams, percent)
                else:
                    group.docs.append(doc)
                    group.sets.append(ngrams)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x in zip(*found, strict=True)], ["src", "dst"])
        if found := [*group.join_members(percent)]:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x in zip(*found, strict=True)], ["src", "dst"])

    return run


def _compare(texts: DataFrame, sent: DataFrame, n: int, percent: int) -> DataFrame:
    """``sent(lead, part, looks, doc)``, members and guests of groups -> links ``(src, dst)``."""
    doc = texts.schema["doc"].dataType.simpleString()
    packed = likely_among(texts, sent, "doc").mapInArrow(_pack_texts, f"doc {doc}, length long, packed binary")
    met = packed.join(sent, "doc").repartition("lead", "part").sortWithinPartitions("lead", "part", "looks")
    return met.mapInArrow(_links(n, percent), f"src {doc}, dst {doc}")


def _can_match(size: Column, place: Column, its_size: Column, its_place: Column, percent: int) -> Column:
    """Whether two sets may be similar enough if an n-gram with these places in
    their orders is the first they share: what follows it in the shorter rest
    must be enough."""
    return F.least(size - place, its_size - its_place) * (100 + percent) >= (size + its_size) * percent


def _hosts(common: DataFrame, percent: int) -> DataFrame:
    """``(doc, size, host, likely)``: the least holder of most of a set's first
    n-grams, for near copies mostly the same one, and whether any least holder may match."""
    first = F.col("first_holder")
    may = _can_match(F.col("size"), F.col("place"), first["size"], first["place"], percent) & (first["doc"] != F.col("doc"))
    return common.groupBy("doc", "size").agg(F.mode(first["doc"], deterministic=True).alias("host"), F.max(may).alias("likely"))


def _with_hosts(hosts: DataFrame) -> DataFrame:
    """Each set that may match as the guest of its host."""
    guests = hosts.where("likely and host <> doc")
    parts = guests.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / GUESTS).cast("int").alias("parts"))
    lead = F.xxhash64("host").alias("lead")
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int").alias("part")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    return (
        guests.join(parts, "host").select(lead, part, F.lit(1).alias("looks"), "doc")
        .unionByName(parts.select(lead, every_part, F.lit(0).alias("looks"), F.col("host").alias("doc")))
    )


def _with_other_groups(common: DataFrame, hosts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Groups and the sets that must look at them, given the ``classes(doc, class)`` known so far."""
    several = classes.groupBy("class").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("class", F.col("class").alias("joined"))
    up_to = Window.partitionBy("lead").orderBy("size", "doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    groups = (
        hosts.join(classes, "doc")
        .join(several, "class", "left")
        .withColumn("lead", F.xxhash64(F.coalesce("joined", "host")))
        .withColumn("part", F.floor((F.sum("size").over(up_to) - F.col("size")) / GROUP_NGRAMS).cast("int"))
        .select("doc", "class", "joined", "lead", "part")
        .checkpoint()
    )
    held = common.select("doc", "size", "place", "ngram").join(groups, "doc")
    # an n-gram within one class leads to nothing new
    between = held.groupBy("ngram").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    held = held.join(between.select("ngram"), "ngram", "left_semi").checkpoint()
    matrix = held.groupBy(
        "ngram", F.col("lead").alias("its_lead"), F.col("part").alias("its_part"), F.col("joined").alias("its_joined"), F.col("size").alias("its_size")
    ).agg(F.min("place").alias("its_place"), F.min("doc").alias("first_doc"))
    # What two sets have in common starts with this n-gram or an earlier one. Of
    # two linked sets, the one with the larger id looks at the other's group.
    enough = _can_match(F.col("size"), F.col("place"), F.col("its_size"), F.col("its_place"), percent)
    apart = F.coalesce(F.col("joined") != F.col("its_joined"), F.lit(True))
    own = (F.col("lead") == F.col("its_lead")) & (F.col("part") == F.col("its_part"))
    looks = (
        held.join(matrix, "ngram")
        .where(enough & apart & (F.col("first_doc") < F.col("doc")))
        .select(F.col("its_lead").alias("lead"), F.col("its_part").alias("part"), "doc", own.alias("own"))
        .distinct()
        .checkpoint()
    )
    members = groups.join(looks.select("lead", "part").distinct(), ["lead", "part"]).select("lead", "part", F.lit(0).alias("looks"), "doc")
    # members of a group meet there anyway
    return members.unionByName(looks.where("not own").select("lead", "part", F.lit(1).alias("looks"), "doc"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Classes of texts connected by a Jaccard similarity of ``percent`` or more.

    Returns one row per row: the id, ``n_shingles`` (distinct word n-grams) and
    ``component_id`` (least id of the class). A text without words, or null,
    is a class of its own. Ids must not be null and should be unique; rows that
    share an id are read as texts of one document, so their classes join.
    Other columns play no part; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    doc = texts.schema["doc"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(_frequent(texts, n, percent))
    sets = texts.mapInArrow(_signatures(n, percent, shared), f"doc {doc}, size long, whole long, firsts array<long>").checkpoint()

    same = sets.where("size > 0").groupBy("size", "whole").agg(F.min("doc").alias("first_doc"))
    one = sets.join(same.select(F.col("first_doc").alias("doc")), "doc", "left_semi")
    ngrams = one.select("doc", "size", F.posexplode("firsts").alias("place", "ngram"))
    holding = Window.partitionBy("ngram")
    common = (
        ngrams.withColumn("holders", F.count(F.lit(1)).over(holding))
        .withColumn("first_holder", F.min(F.struct("doc", "size", "place")).over(holding))
        .where("holders > 1")
        .drop("holders")
        .checkpoint()
    )

    hosts = _hosts(common, percent).checkpoint()
    joined = connected_components(hosts.select(F.col("doc").alias("node")), _compare(texts, _with_hosts(hosts), n, percent)).checkpoint()
    others = _with_other_groups(common, hosts, joined.select(F.col("node").alias("doc"), F.col("component").alias("class")), percent)
    links = _compare(texts, others, n, percent).unionByName(joined.select(F.col("node").alias("src"), F.col("component").alias("dst")))

    firsts = same.select(F.col("first_doc").alias("node"))
    classes = connected_components(firsts, links)
    classes = same.join(classes, same["first_doc"] == classes["node"]).select("size", "whole", "component")
    return sets.join(classes, ["size", "whole"], "left").select(
        F.col("doc").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share 85% of their runs of four words."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), n=4, percent=85)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies, all columns.

    Rows count one by one, so repeated rows and null ids need no care, and texts
    without words stay. ``docs`` should be a table read from files.
    """
    rows, key = keyed(docs)
    copies = near_duplicates(rows, id_column=key).where(F.col(key) != F.col("component_id")).select(key).checkpoint()
    return without(rows, copies, key).drop(key)
