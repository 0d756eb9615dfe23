"""Repeated rows, null ids, clashing names, regular long words and few vectors. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm import exact_dedup, mixing, neighbours, ngram_join, passage_dedup, toxicity, warc


def regular(letters: str) -> str:
    """A word of 2048 letters in which each half mirrors the other with letters swapped."""
    word = letters[0]
    while len(word) < 2048:
        word += word.translate(str.maketrans(letters, letters[::-1]))
    return word


def test_regular_long_words_differ(spark):
    shared = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join([*shared, regular("ab")])), (2, " ".join([*shared, regular("ba")])), (3, regular("ab")), (4, regular("ba"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_removed for r in passage_dedup.remove_repeated_passages(docs).collect()} == {0}
    alone = docs.where("doc_id > 2")
    assert {r.component_id for r in ngram_join.near_duplicates(alone, n=4, percent=85).collect()} == {3, 4}


def test_one_row_of_each_group_stays(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "same"), (1, "same"), (None, "SAME"), (None, "alone"), (2, None), (3, ""), (4, long), (4, long), (5, long + " more"), (None, "a b c")]
    spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, row_key int").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    exact = exact_dedup.without_duplicates(docs)
    assert exact.columns == docs.columns
    assert Counter((r.text or "").lower() for r in exact.collect()) == Counter({(t or "").lower(): 1 for _, t in rows})
    near = Counter(r.text for r in ngram_join.without_near_duplicates(docs).collect())
    assert near["alone"] == near["a b c"] == near[None] == near[""] == 1 and near[long] + near[long + " more"] == 1


def test_names_that_operators_use_are_free(spark):
    names = ["copies", "copy", "nth", "toxicity", "planned", "its", "words"]
    rows = [(i, "some plain words", "s", *range(len(names))) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert sorted(map(tuple, mixing.mixed(docs).collect())) == sorted(rows)
    assert sorted(map(tuple, toxicity.without_toxic(docs, labels).collect())) == sorted(rows)


def test_long_addresses_come_back(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://x/" + "y" * 70_000, "page"), (2, "http://x/", "other")], "page_id long, url string, html string")
    written = warc.write_archives(pages, f"file://{tmp_path}/w")
    assert {(r.record_id, r.payload_bytes) for r in warc.read_archives(written).collect()} == {("1", 4), ("2", 5)}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_few_vectors_find_each_other(spark, adaptive):
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(5)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.vec_id for r in found} == {1, 2, 3, 4}
