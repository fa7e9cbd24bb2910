"""Connected components against a union-find over the same edges."""

import random

from shoplens.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in list(parent)}


def components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(frame).collect()}


def test_long_chains(spark):
    ids = list(range(500))
    random.Random(4).shuffle(ids)
    shuffled = list(zip(ids, ids[1:]))
    assert components(spark, shuffled) == union_find(shuffled)
    order = [1, *range(75, 1, -1)]
    falling = list(zip(order, order[1:]))
    assert components(spark, falling) == union_find(falling)


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(8)
    edges = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(90)]
    edges += edges[:10] + [(900, 900)]
    assert components(spark, edges) == union_find(edges)


def test_nothing_to_link(spark):
    assert components(spark, []) == {}
    assert components(spark, [(None, 3)]) == {}
