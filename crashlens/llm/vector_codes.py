"""Short codes for vectors: each of a few equal parts is named by the nearest
entry of that part's codebook.

Codebooks are fitted to all rows by rounds of exact k-means, in whole numbers.
What a round costs is kept low by metric trees. Each task cuts its vectors into
blocks and builds one tree per block and part with the anchors hierarchy: about
``sqrt(n)`` anchors first share out the points, each new one starting from the
point farthest from its anchor; the anchors are then merged upwards to the root
and split downwards to the leaves, from the middle out. Every ball of the tree
caches the count and the sum of its points.

A round walks the trees with lists of candidate entries. A ball inherits its
parent's list and strikes out the entries that cannot be nearest to any of its
points. Once one is left, the ball belongs to it as a whole and its cached sum
is used; only at leaves that stay contested are points looked at. Trees are
written once to the shared folder, so a lost executor costs a task, and what
the driver sees of a round is one sum per codebook component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources import staged, table_path

#: Whole numbers are this many times the components.
SCALE = 4096

#: Vectors of a block at most, and points of a leaf.
BLOCK, LEAF = 4096, 48


@dataclass
class Balls:
    """A metric tree over ``points``, which lie in the order of its leaves.

    Ball ``i`` holds points ``first[i]`` to ``end[i]``; ``below[i]`` is the first
    of its two children, which are neighbours, or -1 at a leaf.
    """

    points: np.ndarray
    first: np.ndarray
    end: np.ndarray
    below: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """The points shared out among about ``sqrt(n)`` anchors, as lists of places."""
    owner = np.zeros(len(points), np.int64)
    seeds = [0]
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(seeds) < int(np.ceil(np.sqrt(len(points)))) and away.max() > 0:
        seed = int(away.argmax())
        # a point nearer to its anchor than half the way between the anchors stays
        between = np.sqrt(((points[seeds] - points[seed]) ** 2).sum(axis=1))
        open_ = np.flatnonzero(away > between[owner] / 2)
        distance = np.sqrt(((points[open_] - points[seed]) ** 2).sum(axis=1))
        taken = distance < away[open_]
        owner[open_[taken]], away[open_[taken]] = len(seeds), distance[taken]
        seeds.append(seed)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _merged(groups: list[np.ndarray], points: np.ndarray) -> tuple | np.ndarray:
    """Groups joined in pairs, smallest common ball first, until one is left."""
    trees: list = list(groups)
    size = np.array([len(g) for g in groups], np.float64)
    centre = np.array([points[g].mean(axis=0) for g in groups])
    radius = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centre, strict=True)])

    def spans(i: int) -> np.ndarray:
        apart = np.sqrt(((centre - centre[i]) ** 2).sum(axis=1))
        width = np.maximum((apart + radius + radius[i]) / 2, np.maximum(radius, radius[i]))
        width[i] = np.inf
        return np.where(size > 0, width, np.inf)

    width = np.array([spans(i) for i in range(len(groups))])
    for _ in range(len(groups) - 1):
        a, b = np.unravel_index(width.argmin(), width.shape)
        trees[a], radius[a] = (trees[a], trees[b]), width[a, b]
        centre[a] = (centre[a] * size[a] + centre[b] * size[b]) / (size[a] + size[b])
        size[a], size[b] = size[a] + size[b], 0
        width[b, :] = width[:, b] = np.inf
        width[a, :] = width[:, a] = spans(a)
    return trees[int(size.argmax())]


def build(points: np.ndarray) -> tuple[Balls, np.ndarray]:
    """The tree over integer ``points``, and the place each of its points had."""
    near = points.astype(np.float64)
    order: list[np.ndarray] = []
    first, end, below = [0], [0], [-1]
    todo: list[tuple[int, tuple | np.ndarray]] = [(0, np.arange(len(points)))]
    done = 0
    # children are numbered when their parent is opened; leaves come in order
    while todo:
        ball, tree = todo.pop()
        if ball < 0:
            end[~ball] = done
            continue
        first[ball] = done
        if isinstance(tree, np.ndarray) and len(tree) > LEAF:
            groups = _anchors(near[tree])
            if len(groups) > 1:
                tree = _merged([tree[g] for g in groups], near)
        if isinstance(tree, np.ndarray):
            order.append(tree)
            done += len(tree)
            end[ball] = done
            continue
        below[ball] = len(first)
        for values, fresh in ((first, 0), (end, 0), (below, -1)):
            values += [fresh, fresh]
        todo += [(~ball, tree), (below[ball] + 1, tree[1]), (below[ball], tree[0])]
    places = np.concatenate(order)
    points, first, end = points[places], np.array(first), np.array(end)
    sums = np.zeros((len(points) + 1, points.shape[1]), np.int64)
    np.cumsum(points, axis=0, out=sums[1:])
    total = sums[end] - sums[first]
    centre = total / (end - first)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(first, end, centre, strict=True)])
    return Balls(points, first, end, np.array(below), centre, radius, total), places


def assign(balls: Balls, entries: np.ndarray, code: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Count and sum of the points nearest to each entry, ties to the first.

    With ``code``, each point's entry is also written there.
    """
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    # of equal entries the first wins every tie
    listed = np.zeros(len(entries), bool)
    listed[np.unique(entries, axis=0, return_index=True)[1]] = True
    at, lists = np.zeros(1, np.int64), listed[None, :]
    near = entries.astype(np.float64)
    apart = np.sqrt(((near[:, None] - near) ** 2).sum(axis=2))
    contested: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        distance = ((balls.centre[at][:, None] - near) ** 2).sum(axis=2)
        best = np.where(lists, distance, np.inf).argmin(axis=1)
        row = np.arange(len(at))
        lead = distance - distance[row, best][:, None]
        # farther than the best one for every point within the radius; the slack covers rounding
        slack = 1e-9 * (distance + (balls.centre[at] ** 2).sum(axis=1)[:, None] + 1)
        lists = lists & ~(lead > 2 * balls.radius[at][:, None] * apart[best] + slack)
        whole = lists.sum(axis=1) == 1
        np.add.at(counts, best[whole], (balls.end - balls.first)[at[whole]])
        np.add.at(sums, best[whole], balls.total[at[whole]])
        if code is not None:
            for ball, entry in zip(at[whole], best[whole], strict=True):
                code[balls.first[ball] : balls.end[ball]] = entry
        leaf = ~whole & (balls.below[at] < 0)
        if leaf.any():
            contested.append((at[leaf], lists[leaf]))
        open_ = ~whole & ~leaf
        at, lists = np.concatenate([balls.below[at[open_]], balls.below[at[open_]] + 1]), np.concatenate([lists[open_]] * 2)
    if contested:
        at, lists = (np.concatenate(x) for x in zip(*contested, strict=True))
        sizes = (balls.end - balls.first)[at]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        point = np.repeat(balls.first[at], sizes) + within
        distance = squared(balls.points[point], entries)
        nearest = np.where(np.repeat(lists, sizes, axis=0), distance, np.iinfo(np.int64).max).argmin(axis=1)
        counts += np.bincount(nearest, minlength=len(entries))
        np.add.at(sums, nearest, balls.points[point])
        if code is not None:
            code[point] = nearest
    return counts, sums


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to each entry."""
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


_KINDS = {"centre": "<f8", "radius": "<f8", "total": "<i8", "points": "<i4", "places": "<i4", "first": "<i4", "end": "<i4", "below": "<i4"}


def _plant(parts: int, width: int):
    """Blocks of vectors with a tree per part; the other columns travel along."""

    kind = pa.list_(pa.struct([(name, pa.binary()) for name in _KINDS]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.slice(at, BLOCK)
                values = rows.column("values").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), parts, width)
                trees = []
                for part in range(parts):
                    balls, places = build(values[:, part])
                    kept = vars(balls) | {"places": places}
                    trees.append({name: np.ascontiguousarray(kept[name], kind).tobytes() for name, kind in _KINDS.items()})
                carried = pa.StructArray.from_arrays([rows.column(name) for name in rows.schema.names[1:]], fields=list(rows.schema)[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), carried), pa.array([trees], kind)], ["carried", "trees"]
                )

    return run


def _read(tree: dict[str, bytes], width: int) -> tuple[Balls, np.ndarray]:
    fields = {name: np.frombuffer(tree[name], kind) for name, kind in _KINDS.items()}
    wide = {name: fields[name].reshape(-1, width) for name in ("points", "centre", "total")}
    fields |= wide | {name: fields[name].astype(np.int64) for name in ("first", "end", "below")}
    places = fields.pop("places")
    return Balls(**fields | {"points": wide["points"].astype(np.int64)}), places


def _sums(codebooks: np.ndarray):
    """What one task's points add to each entry, component by component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(trees):
                    own = assign(_read(tree.as_py(), width)[0], codebooks[part])
                    counts[part] += own[0]
                    sums[part] += own[1]
        place = np.flatnonzero(np.repeat(counts.ravel() > 0, width))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.repeat(counts.ravel(), width)[place]), pa.array(sums.ravel()[place])], ["place", "n", "total"])

    return run


def _codes(codebooks: np.ndarray):
    """The carried columns of each vector with its code and squared error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = codebooks.shape
        digits = np.array([f"{i:02x}" for i in range(256)])
        for batch in batches:
            for carried, trees in zip(batch.column("carried"), batch.column("trees"), strict=True):
                rows = carried.values
                code, error = np.zeros((len(rows), parts), np.int64), np.zeros(len(rows), np.int64)
                for part, tree in enumerate(trees):
                    balls, places = _read(tree.as_py(), width)
                    found = np.zeros(len(rows), np.int64)
                    assign(balls, codebooks[part], found)
                    code[places, part] = found
                    error[places] += ((balls.points - codebooks[part][found]) ** 2).sum(axis=1)
                text = pa.array(["".join(row) for row in digits[code]], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.flatten(), text, pa.array(error)], [*(f.name for f in rows.type), "code", "error"])

    return run


def vector_codes(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: codes of all usable vectors, and the fitted entries.

    ``codes`` has the id, the columns named in ``keep``, ``code`` (two hex digits
    per part) and ``error`` (squared distance to the coded entries, in whole
    numbers of ``1 / SCALE``). ``codebooks`` is indexed by part, entry and place
    within the part. Each codebook starts from the vectors with the smallest ids
    (equal ids: smaller vectors first), and has fewer entries if there are fewer
    vectors.

    Vectors that are null or hold null or non-finite components are left out, as
    are those whose length is not that of the first usable one. That length must
    be a multiple of ``parts``, and there can be 256 entries at most; otherwise
    ``ValueError`` says so. Components too large for exact errors in 64 bits
    count as the largest that fits (tens of thousands for vectors of 64). Rows
    may repeat, and ids may be null (they count as smallest). Columns that are
    not named in ``keep`` play no part. Without usable vectors, ``codes`` is
    empty and ``codebooks`` has no entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    carried = [F.col(name).alias(f"_{i}") for i, name in enumerate([id_column, *keep])]
    usable = vectors.where(vector.isNotNull() & finite & (F.size(vector) > 0)).select(vector.alias("vector"), *carried)
    starts = usable.orderBy(F.col("_0").asc_nulls_first(), "vector").limit(1).collect()
    length = len(starts[0]["vector"]) if starts else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    largest = int((2**63 // length) ** 0.5 / 2) - 1
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * SCALE), F.lit(largest)), F.lit(-largest)).cast("long"))
    usable = usable.where(F.size("vector") == length).select(whole.alias("values"), *[f"_{i}" for i in range(len(carried))])
    starts = usable.orderBy(F.col("_0").asc_nulls_first(), "values").limit(entries).collect()
    codebooks = np.array([r["values"] for r in starts], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2).copy()

    columns = T.StructType(usable.schema.fields[1:])
    tree = T.StructType([T.StructField(name, T.BinaryType()) for name in _KINDS])
    blocks = T.StructType([T.StructField("carried", T.ArrayType(columns)), T.StructField("trees", T.ArrayType(tree))])
    trees = staged(usable.mapInArrow(_plant(parts, length // parts), blocks), "metric-trees")
    for _ in range(rounds if starts else 0):
        moved = trees.select("trees").mapInArrow(_sums(codebooks), "place long, n long, total long").groupBy("place")
        flat = codebooks.reshape(-1)
        for r in moved.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            flat[r["place"]] = r["total"] // r["n"]
    fields = [*columns.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    codes = trees.mapInArrow(_codes(codebooks), T.StructType(fields))
    return codes.toDF(id_column, *keep, "code", "error"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the error of each label."""
    codes, codebooks = vector_codes(spark.read.parquet(table_path(tables_dir, "embeddings")), keep=["label"])
    codes = staged(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
