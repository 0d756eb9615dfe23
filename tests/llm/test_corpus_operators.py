"""Operators over texts against brute-force versions on small, odd tables.

All texts, insults among them, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crashlens.llm import byte_bpe, exact_dedup, licences, mixing, neighbours, ngram_join, passage_dedup, suffix_dedup, toxicity, warc

SCHEMA = "doc_id long, text string, source string, clash string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(40)]
    texts += [f"{t} {passage} {texts[0]}" for t in texts[:8]] + [t.upper() for t in texts[:5]] + [t + " end" for t in texts[5:12]]
    texts += [None, None, "", " \n", "a" * 700, "ab " * 400, passage, passage]
    return [(i, t, draw.choice(["x", "y", "é", None]), "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.without_duplicates(docs).columns == docs.columns


def test_golomb_round_trip():
    for values in ([], [0], [5, 5, 6], np.random.default_rng(1).integers(0, 2**63, 999)):
        values = np.sort(np.array(values, np.uint64))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values)) == values).all()


def test_near_duplicates(docs, rows, empty):
    for n, percent in ((4, 85), (5, 80)):
        sets = {}
        for i, text, *_ in rows:
            w = words(lower(text))
            sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
        label = {i: i for i in sets}
        for _ in sets:
            for a in sets:
                for b in sets:
                    both = len(sets[a] & sets[b])
                    if both and 100 * both >= percent * len(sets[a] | sets[b]):
                        label[a] = label[b] = min(label[a], label[b])
        found = ngram_join.near_duplicates(docs, n=n, percent=percent).collect()
        assert {tuple(r) for r in found} == {(i, len(sets[i]), label[i]) for i in sets}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_repeated_substrings(docs, rows, empty):
    seen, want = set(), set()
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want.add((i, len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = suffix_dedup.remove_repeated_substrings(docs).collect()
    assert {(*r[:4], bytes(r[4])) for r in found} == want
    assert suffix_dedup.remove_repeated_substrings(empty).count() == 0


def test_repeated_passages(docs, rows, empty):
    first, want = {}, set()
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
        gone = [any(first[tuple(w[k : k + 13])] < i for k in range(max(0, j - 12), min(j, len(w) - 13) + 1)) for j in range(len(w))]
        want.add((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(docs).collect()} == want
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_tokens_equal_the_library_and_decode(spark, docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as f:
        ranks = byte_bpe.read_ranks(f.read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(2)
    signs = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "A", "é", "9", "!", " ", "漢", "😀", "\x1c", "\x85"]
    made = [(i, "".join(draw.choices(signs, k=i % 17)), "x", "c") for i in range(3000)]
    for r in byte_bpe.decode(byte_bpe.encode(docs.unionByName(spark.createDataFrame(made, SCHEMA)))).collect():
        ids = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(empty).count() == 0


def test_mix_meets_targets(spark, empty):
    draw = random.Random(3)
    made = [(i, "w " * draw.randint(0, 50), draw.choice(["a", "a", "a", "b", "c", None]), "c") for i in range(3000)]
    plan = mixing.mix_plan(spark.createDataFrame(made, SCHEMA)).collect()
    assert {(r.doc_id, r["size"]) for r in plan} == {(i, len(words(t))) for i, t, *_ in made}
    taken, target = Counter(), {}
    for r in plan:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(r["size"] for r in plan)) < 1e-3
    assert all(abs(taken[s] - target[s]) <= max(50, 0.01 * target[s]) for s in target)
    assert mixing.mix_plan(empty).count() == 0


def test_toxicity_learns_bent_insults():
    draw = random.Random(1)
    calm = ["".join(draw.choices(["ra", "to", "men", "li", "su", "ver"], k=3)) for _ in range(400)]
    texts, labels = [], []
    for i in range(600):
        text = draw.choices(calm, k=30)
        if i % 4 == 0:
            text[3], text[9] = draw.choices(["blorgface", "snizzwit", "grumpkop"], k=2)
        texts.append(" ".join(text) + ".")
        labels.append(int(i % 4 == 0))
    scorer = toxicity.train(texts[:400], np.array(labels[:400]))
    from crashlens.llm.arrays import text_bytes
    import pyarrow as pa

    score = lambda x: scorer.scores(*text_bytes(pa.array(x, pa.string())))
    assert ((score(texts[400:]) >= 0.5) == np.array(labels[400:])).mean() > 0.97
    plain, bent, none = score([f"{calm[0]} snizzwit blorgface", f"{calm[0]} s.n.i.z.z.w.i.t blorgxface", None])
    assert plain > 0.5 and bent > 10 * none and none < 0.5


def test_archives_survive_damage():
    records = [warc.record_bytes(i, f"http://x/{i}", "2020-01-01T00:00:00Z", os.urandom(300 * i)) for i in range(9)]
    for pack in (warc.gzip_member, bytes):
        parts = [pack(r) for r in records]
        whole = bytearray(b"".join(parts))
        whole[len(b"".join(parts[:4])) + len(parts[4]) // 2] ^= 0xFF
        found = list(warc.salvage(io.BytesIO(whole + b"rest")))
        assert sum(f[1] for f in found) == len(whole) + 4
        assert sum(f[4] is None for f in found) == 8 and sum(f[4] is not None for f in found) == 2


def test_archives_round_trip(spark, docs, rows, tmp_path, empty):
    written = warc.write_archives(docs, f"file://{tmp_path}/w", "doc_id", "source", "text")
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    want = {(str(i), str(max(g)) if i != max(g) else None, len(t.encode())) for t, g in groups.items() for i in g}
    assert {(r.record_id, r.refers_to, r.payload_bytes) for r in warc.read_archives(written).collect()} == want
    assert warc.write_archives(empty, f"file://{tmp_path}/e", "doc_id", "source", "text").count() == 0


def test_neighbours_recall(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 16))
    vectors[5:40] = vectors[5]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (920, [])]
    found = defaultdict(set)
    for r in neighbours.nearest(spark.createDataFrame(made, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        order = [i for i in np.lexsort((np.arange(900), -(vectors @ vectors[q]).round(9))) if i != q][:20]
        hits += len(found[q] & set(order))
    assert set(found) == set(range(0, 900, 20)) and hits / (45 * 20) >= 0.9


def test_search_goes_on_while_it_finds_nearer_ones(spark):
    # each vertex leads only to the next ten, and the farthest ones suit the query best
    size = 90
    vertices = spark.createDataFrame([(i, bytearray(np.array([i + 1, 0], "<f4").tobytes())) for i in range(size)], "node long, vector binary")
    links = [(i, j, float((i + 1) * (j + 1))) for i in range(size) for j in range(i + 1, min(i + 11, size))]
    found = neighbours.search(spark.createDataFrame(links, neighbours.LINK), vertices, spark.createDataFrame([(0,)], "node long"))
    best = found.orderBy(F.desc("score")).limit(neighbours.NEIGHBOURS).collect()
    assert [r.other for r in best] == list(range(size - 1, size - 1 - neighbours.NEIGHBOURS, -1))


def test_licences_are_inherited(spark):
    made = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("a/b/c/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("d/z", None), (None, "text"), ("a/q", ""),
    ]
    found = {r.path: (r.licence, r.declared_in) for r in licences.scan_licences(spark.createDataFrame(made, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("GPL-3.0", "a/b/c"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "a/b/c/COPYING.txt": ("GPL-3.0", "a/b/c/COPYING.txt"), "d/z": (None, None), None: (None, None), "a/q": ("MIT", "a"),
    }


def test_standard_licence_texts_and_headers(spark):
    # Owners and programs are made up for the test.
    full = {p.stem: p.read_text() for p in licences.TEXTS.glob("*.txt")}
    header = """# Copyright (C) 2020 Ann Example
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.

import os
"""
    by = full["CC-BY-SA-4.0"].replace("Attribution-ShareAlike", "Attribution")
    made = {f"{name}/LICENSE": (text.replace("<copyright holders>", "Ann Example"), name) for name, text in full.items()} | {
        "gpl/x.py": (header, "GPL-3.0"), "by/LICENSE": (by, "CC-BY-4.0"), "spdx/x.c": ("// SPDX-License-Identifier: MPL-2.0\nint x;", "MPL-2.0"),
        "LICENSE": ("Copyright 2020 Example Ltd. All rights reserved.", "proprietary"), "own/LICENSE": ("You may look at this, but only on Sundays.", None),
        "own/deep/x.py": ("code", None), "other/x.py": ("code", "proprietary"), "other/NOTICE": ("Thanks to all.", "proprietary"),
    }
    files = spark.createDataFrame([(path, text) for path, (text, _) in made.items()], "path string, text string")
    found = {r.path: (r.licence, r.declared_in) for r in licences.scan_licences(files).collect()}
    assert {path: licence for path, (licence, _) in found.items()} == {path: licence for path, (_, licence) in made.items()}
    assert found["own/deep/x.py"] == (None, None) and found["other/x.py"] == ("proprietary", "")
