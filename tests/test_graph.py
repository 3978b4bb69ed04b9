"""Connected components against a union-find over small graphs, and a chain far longer than the rounds."""

import random

from tickframe.operators.graph import connected_components


def _components(spark, ids, edges):
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    links = spark.createDataFrame(edges, "src bigint, dst bigint")
    return {r.id: r.component for r in connected_components(vertices, links).collect()}


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(3)
    ids = list(range(120))
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(5, 5), (7, 9), (9, 7), (None, 3)]
    assert _components(spark, ids, edges) == _union_find(ids, edges)


def test_long_shuffled_chain(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    assert set(_components(spark, order, list(zip(order, order[1:]))).values()) == {0}


def test_no_edges(spark):
    assert _components(spark, [4, 2], []) == {4: 4, 2: 2}
