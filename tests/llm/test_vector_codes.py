"""Vector codes against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from crashlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(made, parts=8, entries=16, rounds=6):
    """Codes and errors by id, and the codebooks, by comparing all with all."""
    kept = sorted((i, v) for i, v, *_ in made if v is not None and all(x is not None and np.isfinite(x) for x in v))
    values = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books, code, error = [], [], 0
    for part in range(parts):
        points = values[:, part]
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((points[:, None] - book) ** 2).sum(axis=2)
            nearest = distance.argmin(axis=1)
            for e in set(nearest) if turn < rounds else ():
                book[e] = points[nearest == e].sum(axis=0) // (nearest == e).sum()
        books.append(book)
        code.append([f"{e:02x}" for e in nearest])
        error = error + distance.min(axis=1)
    return {(i, "".join(c), int(e)) for (i, _), c, e in zip(kept, zip(*code, strict=True), error, strict=True)}, np.array(books)


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_codes_equal_plain_k_means(spark, spread):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 24))
    vectors = (centres[draw.integers(0, 30, 1500)] + spread * draw.normal(size=(1500, 24))).astype(np.float32)
    vectors[3:9] = vectors[3]
    vectors[100:400] = vectors[100]
    vectors[500:600] = np.round(vectors[500:600])
    made = [(i, v.tolist(), i % 3 or None, "kept") for i, v in enumerate(vectors)]
    made += [(2000, None, 1, ""), (2001, [float("nan")] * 24, 1, ""), (2002, [None] * 24, 1, ""), (2003, [float("inf")] + [0.0] * 23, 1, ""), (2004, [0.0] * 24, 1, "")]
    codes, books = vector_codes.vector_codes(spark.createDataFrame(made, SCHEMA).repartition(3), keep=["label"])
    want, want_books = plain(made)
    assert codes.columns == ["vec_id", "label", "code", "error"]
    assert {(r.vec_id, r.code, r.error) for r in codes.collect()} == want
    assert (books == want_books).all()


def test_small_and_unusable_tables(spark):
    few = [(5, [1.0] * 8, None, ""), (None, [2.0] * 8, 1, ""), (5, [1.0] * 8, None, ""), (7, [1.0] * 9, 1, ""), (8, [3e38] * 8, 1, ""), (9, [], 1, "")]
    codes, books = vector_codes.vector_codes(spark.createDataFrame(few, SCHEMA))
    assert sorted((r.vec_id or 0, r.code) for r in codes.collect()) == [(0, "00" * 8), (5, "01" * 8), (5, "01" * 8), (8, "03" * 8)]
    assert books.shape == (8, 4, 1)
    codes, books = vector_codes.vector_codes(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 9, 1, "")], SCHEMA))


def test_trees_hold_every_point_once():
    draw = np.random.default_rng(1)
    for points in (draw.integers(-9, 9, (3000, 3)), np.zeros((500, 2), np.int64), draw.integers(0, 5, (1, 4))):
        balls, places = vector_codes.build(points)
        assert sorted(places) == list(range(len(points))) and (balls.points == points[places]).all()
        inner = np.flatnonzero(balls.below >= 0)
        assert (balls.total[balls.below[inner]] + balls.total[balls.below[inner] + 1] == balls.total[inner]).all()
        assert (balls.end[balls.below[inner]] == balls.first[balls.below[inner] + 1]).all()


def test_registered_columns(spark, data_root):
    rows = vector_codes.embedding_codes(spark, f"{data_root}/odd").collect()
    made = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    want, books = plain(made)
    label, total = {i: x for i, _, x in made}, {}
    for i, _, error in want:
        total[label[i]] = total.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert {tuple(r) for r in rows} == {(i, c, e, total[label[i]], digest) for i, c, e in want}
