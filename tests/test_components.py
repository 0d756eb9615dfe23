from __future__ import annotations

import random

from crashlens.operators.components import connected_components


def brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(300))
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(100, 160)]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r.node: r.component for r in got.collect()} == brute(nodes, edges)


def test_string_nodes(spark):
    nodes = ["A ST", "B AVE", "C RD", "D PL", "E WAY"]
    edges = [("B AVE", "C RD"), ("C RD", "A ST"), ("E WAY", "E WAY")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == {
        "A ST": "A ST",
        "B AVE": "A ST",
        "C RD": "A ST",
        "D PL": "D PL",
        "E WAY": "E WAY",
    }
