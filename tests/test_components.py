"""Connected components against a union-find in plain Python."""

import random

import pytest

from martlet.operators.components import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def long_path():
    """A path of 600 nodes whose smallest ids lie at its two ends."""
    order = [1, *range(1000, 1598), 2]
    return order, list(zip(order, order[1:]))


def random_graph():
    rng = random.Random(5)
    nodes = list(range(300))
    return nodes, [(rng.choice(nodes), rng.choice(nodes)) for _ in range(260)]


@pytest.mark.parametrize("graph", [long_path, random_graph])
def test_components_equal_union_find(spark, graph):
    nodes, edges = graph()
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    assert dict(map(tuple, got.collect())) == union_find(nodes, edges)


def test_no_edges_and_null_ids(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    edges = spark.createDataFrame([(1, None), (2, 2)], "src long, dst long")
    assert sorted(map(tuple, connected_components(nodes, edges).collect())) == [(1, 1), (2, 2)]
