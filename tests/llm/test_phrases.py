"""Phrases against a plain count of everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from crashlens.llm import phrases


def plain(rows, least, longest, best):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(x for p, x in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        found = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:best])]
    return out


def made_rows():
    draw = random.Random(8)
    common = ["".join(draw.choices("abcé", k=draw.randint(1, 3))) for _ in range(40)]
    fixed = [" ".join(draw.choices(common + ["Zebra", "ÉCU", "x1"], k=draw.randint(2, 8))) for _ in range(40)]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "; "]
    rows = [(draw.choice(["en", "en", "en", "de", None]), "".join(draw.choice(common + fixed) + draw.choice(gaps) for _ in range(draw.randint(0, 80)))) for _ in range(500)]
    return rows + [("en", None), ("xx", ""), ("xx", "a b a b a b a b a b a b a b"), ("en", "same words here " * 50)] * 2


@pytest.mark.parametrize(("least", "longest", "best"), [(10, 5, 15), (4, 3, 2000), (30, 5, 60)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, longest, best):
    monkeypatch.setattr(phrases, "FIRST_REACH", 3)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(3)
    found = phrases.mine_phrases(docs, least=least, longest=longest, best=best)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, least, longest, best))


def test_long_texts_and_empty_tables(spark):
    draw = random.Random(2)
    long = " ".join(draw.choices(["alpha", "beta", "gamma ray", "delta", "x" * 5000], weights=[9, 9, 9, 9, 1], k=40_000))
    rows = [("en", long), ("en", "short one")]
    found = phrases.mine_phrases(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 100, 5, 2000))
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_registered_columns(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "text").collect()]
    found = phrases.document_phrases(spark, f"{data_root}/odd")
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 100, 5, 2000))
