"""Approximate nearest neighbours by inner product, over a neighbour graph.

The graph is built by NN-descent: a neighbour of a neighbour is likely a
neighbour. Vectors first meet in blocks of rows that random projections put
side by side; then, round by round, each vertex brings its neighbours together
and those that suit each other better than what they have are linked. Rounds
are Spark joins, and end when few links change.

A query starts from the links of its own vertex and walks greedily: the best
vertices found so far hand in their neighbours, which are scored and merged.
Equal vectors are one vertex, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources import table_path

NEIGHBOURS = 20

#: Links a vertex keeps, and as many that lead to it.
LINKS = 32

#: Orders by random projection in which vectors meet at first, and the block size.
ORDERS, BLOCK = 8, 512

#: Blocks that a task goes through, about.
PART_BLOCKS = 16

#: The graph is done when a round changes fewer than this share of links.
SETTLED = 0.01

#: Vertices, the best not looked at before, whose neighbours a query sees in each of its steps.
BEAM = 40

#: Steps that each query takes at least, and the vertices found that it keeps.
LEAST_STEPS, KEPT = 5, 200

#: Of those, the nearest that are scored again in double precision.
ANSWERS = 3 * NEIGHBOURS


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as packed doubles; null, zero and non-finite ones are left out."""
    for batch in batches:
        ids, packed = [], []
        for i, vector in enumerate(batch.column("vector").to_pylist()):
            if vector and None not in vector:
                values = np.array(vector, dtype="<f8")
                if np.isfinite(values).all() and values.any():
                    ids.append(i)
                    packed.append((values + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(ids, pa.int64())), pa.array(packed, pa.binary())], ["id", "vector"])


def _matrix(vectors: list[bytes], kind: str = "<f4") -> np.ndarray:
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1)


def _ordered(dims: int, orders: int):
    """Each vertex once per order: its side of some random planes, then its place along a line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(7).normal(size=(dims, orders, 17)).astype(np.float32)
        for batch in batches:
            if not len(batch):
                continue
            sides = np.einsum("nd,dop->nop", _matrix(batch.column("vector").to_pylist()), planes)
            codes = (sides[:, :, :16] > 0) @ (1 << np.arange(16))
            for order in range(orders):
                place = pa.array(codes[:, order].astype(np.float64) + np.arctan(sides[:, order, 16]) / 4)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), order)), place, *batch.columns], ["way", "place", "node", "vector"])

    return run


def _links_of(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    node, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score.astype(np.float32))], ["node", "other", "score"])


def _met_in_blocks(keep: int):
    """The best links within each block of consecutive rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(max(min(at, len(batch) - BLOCK), 0), BLOCK)
                ids, vectors = block.column("node").to_numpy(), _matrix(block.column("vector").to_pylist())
                scores = vectors @ vectors.T
                scores[ids[:, None] == ids] = -np.inf
                k = min(keep, len(ids))
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                row = np.repeat(np.arange(len(ids)), k)
                good = np.isfinite(scores[row, best.ravel()])
                yield _links_of([(ids[row[good]], ids[best.ravel()[good]], scores[row, best.ravel()][good])])

    return run


def _groups(key: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """Rows sorted by ``key`` as one table for each key; groups are bounded."""
    rest: pa.Table | None = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        keys = rows.column(key).to_numpy()
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        rest = rows.slice(cuts[-1])
        yield [rows.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    if rest is not None:
        yield [rest]


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one vertex's neighbours that are nearer than the farthest link of either."""
    for groups in _groups("node", batches):
        found = []
        for rows in groups:
            ids, low = rows.column("other").to_numpy(), rows.column("low").to_numpy()
            vectors = _matrix(rows.column("vector").to_pylist())
            scores = vectors @ vectors.T
            a, b = np.nonzero((scores > low[:, None]) & (ids[:, None] != ids))
            found.append((ids[a], ids[b], scores[a, b]))
        if found:
            yield _links_of(found)


def _look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One step of each query: its row comes first, then the vertices handed in."""
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.float32()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.bool_()]
    for groups in _groups("node", batches):
        out = []
        for rows in groups:
            vectors = rows.column("vector").to_pylist()
            known, scores, seen = (rows.column(c)[0].values.to_numpy(zero_copy_only=False) for c in ("found", "scores", "seen"))
            handed = rows.column("other").slice(1).to_numpy()
            new = ~np.isin(handed, known)
            if new.any():
                ids = np.concatenate([known, handed[new]])
                scores = np.concatenate([scores, (_matrix(vectors[1:]) @ _matrix(vectors[:1])[0])[new]])
                best = np.lexsort((ids, -scores))[:KEPT]
                ids, scores, seen = ids[best], scores[best], np.concatenate([seen, np.zeros(new.sum(), bool)])[best]
            else:
                ids, seen = known, seen.copy()
            ahead = np.flatnonzero(~seen)[:BEAM]
            seen[ahead] = True
            settled = np.array_equal(ids[:NEIGHBOURS], known[:NEIGHBOURS])
            out.append((rows.column("node")[0].as_py(), vectors[0], ids, scores, seen, ids[ahead], settled))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], STATE_COLUMNS)


def _best(links: DataFrame, keep: int) -> DataFrame:
    """The highest-scoring links of each vertex, each once."""
    once = links.repartition("node").groupBy("node", "other").agg(F.max("score").alias("score"))
    ranked = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    return once.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= keep)


LINK = "node long, other long, score float"

#: A query under way: the best vertices found, nearest first, which of them it
#: has looked at, those it looks at next, and whether its last step changed nothing.
STATE = "node long, vector binary, found array<long>, scores array<float>, seen array<boolean>, beam array<long>, settled boolean"
STATE_COLUMNS = [column.split()[0] for column in STATE.split(", ")]


def neighbour_graph(vertices: DataFrame, dims: int) -> DataFrame:
    """``vertices(node, vector)`` with packed 32-bit floats -> ``(node, other, score, rank)``."""
    ways = vertices.mapInArrow(_ordered(dims, ORDERS), "way long, place double, node long, vector binary")
    # so many rows to a part that even the last block of each is a full one
    parts = max(vertices.count() * ORDERS // (BLOCK * PART_BLOCKS), 1)
    blocks = ways.repartitionByRange(parts, "way", "place").sortWithinPartitions("way", "place")
    graph = _best(blocks.mapInArrow(_met_in_blocks(LINKS), LINK), LINKS).checkpoint()
    total = graph.count()
    while total:
        low = graph.groupBy("node").agg(F.when(F.count("*") >= LINKS, F.min("score")).otherwise(F.lit(float("-inf"))).cast("float").alias("low"))
        known = vertices.join(low, "node").select(F.col("node").alias("other"), "vector", "low")
        met = _both_ways(graph).join(known, "other").repartition("node").sortWithinPartitions("node")
        better = met.select("node", "other", "vector", "low").mapInArrow(_introduce, LINK)
        new = _best(graph.select("node", "other", "score").unionByName(better), LINKS).checkpoint()
        changed = new.join(graph, ["node", "other"], "left_anti").count()
        graph = new
        if changed <= SETTLED * total:
            break
    return graph


def _both_ways(graph: DataFrame) -> DataFrame:
    """Each vertex's links, and the best of those that lead to it."""
    back = graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "score")
    return graph.select("node", "other").unionByName(_best(back, LINKS).select("node", "other")).distinct()


def search(graph: DataFrame, vertices: DataFrame, queries: DataFrame) -> DataFrame:
    """``queries(node)``, vertices of the graph -> ``(node, other, score)``, greedily.

    A query is one row, whatever it has found. From ``LEAST_STEPS`` on, it ends
    with the first step that leaves its ``NEIGHBOURS`` best unchanged; the
    others go on without it.
    """
    paths = _both_ways(graph).select(F.col("node").alias("via"), F.col("other").alias("next")).checkpoint()
    candidates = vertices.select(F.col("node").alias("other"), "vector")
    none = {"found": "array<long>", "scores": "array<float>", "seen": "array<boolean>"}
    state = vertices.join(queries, "node").select("node", "vector", *(F.array().cast(kind).alias(name) for name, kind in none.items()), F.array("node").alias("beam"))
    ended = None
    for step in count():
        handed = state.select("node", F.explode("beam").alias("via")).join(paths, "via").select("node", F.col("next").alias("other"))
        sent = handed.where("node <> other").repartition("other").distinct().join(candidates, "other")
        rows = state.drop("beam", "settled").unionByName(sent, allowMissingColumns=True).repartition("node")
        state = rows.sortWithinPartitions("node", F.col("other").asc_nulls_first()).mapInArrow(_look, STATE).checkpoint()
        if step >= LEAST_STEPS:
            done = state.where("settled")
            ended = done if ended is None else ended.unionByName(done)
            state = state.where("not settled")
            if state.isEmpty():
                break
    pairs = F.explode(F.slice(F.arrays_zip("found", "scores"), 1, ANSWERS))
    return ended.select("node", pairs.alias("pair")).select("node", F.col("pair.found").alias("other"), F.col("pair.scores").alias("score"))


def nearest(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``NEIGHBOURS`` rows with the largest inner product for each query row.

    Queries are the rows for which ``is_query`` holds, candidates all rows but
    the query's own. Returns ``query_id``, ``rank`` (from 1), the candidate's
    id and ``score`` in double precision; equal scores go to the smaller id.
    Vectors that are null, empty, zero, or hold null or non-finite components
    take no part, nor do those of another length than most. Ids are unique
    integers. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null").mapInArrow(_usable, "id long, vector binary").checkpoint()
    sizes = usable.groupBy(F.octet_length("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = sizes["size"] if sizes else 8
    usable = usable.where(F.octet_length("vector") == size)
    exact = usable.groupBy("vector").agg(F.min("id").alias("node")).select("node", "vector").checkpoint()
    wanted = vectors.where(is_query).select(F.col(id_column).cast("long").alias("id")).distinct()

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.frombuffer(v, "<f8").astype("<f4").tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(packed, pa.binary())], ["node", "vector"])

    vertices = exact.mapInArrow(narrow, "node long, vector binary").checkpoint()
    members = usable.join(exact, "vector").select("node", "id").checkpoint()
    asking = members.join(wanted, "id", "left_semi")
    starts = asking.select("node").distinct()
    found = search(neighbour_graph(vertices, size // 8), vertices, starts).select("node", "other")
    found = found.unionByName(starts.select("node", F.col("node").alias("other")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (_matrix(batch.column(c).to_pylist(), "<f8") for c in ("a", "b"))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array((a * b).sum(axis=1))], ["node", "other", "score"])

    ends = found.join(exact.select("node", F.col("vector").alias("a")), "node").join(exact.select(F.col("node").alias("other"), F.col("vector").alias("b")), "other")
    scored = ends.select("node", "other", "a", "b").mapInArrow(score, "node long, other long, score double")
    # of equal vectors, only so many rows can be among the nearest
    few = members.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("nth") <= NEIGHBOURS + 1)
    ranked = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    lists = (
        scored.join(few.select(F.col("node").alias("other"), "id"), "other")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= NEIGHBOURS + 1)
        .select("node", F.col("id").alias("near"), "score")
    )
    own = Window.partitionBy("id").orderBy(F.desc("score"), "near")
    return (
        asking.join(lists, "node")
        .where("id <> near")
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= NEIGHBOURS)
        .select(F.col("id").alias("query_id"), "rank", F.col("near").alias(id_column), "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all."""
    return nearest(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
