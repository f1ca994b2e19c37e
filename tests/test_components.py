"""Connected components against a plain union-find over small graphs."""

from __future__ import annotations

import random

import pytest

from ledgerloom.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            ra, rb = root(a), root(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


GRAPHS = {
    "random": [(random.Random(i).randrange(150), random.Random(i + 1000).randrange(150)) for i in range(110)],
    "chain": [(i, i + 1) for i in range(300)],
    "star": [(7, i) for i in range(200)],
    "odd rows": [(1, 1), (1, 2), (2, 1), (1, 2), (None, 3), (4, None), (5, 5)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_union_find(spark, name):
    edges = GRAPHS[name]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == union_find(edges)
