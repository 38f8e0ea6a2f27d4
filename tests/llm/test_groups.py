"""Connected components and joins to hot groups against plain Python."""

from __future__ import annotations

import random

from motorlake.llm.groups import attach, components


def test_components_match_a_plain_search(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1040)] + [(2000, 2000 + i) for i in range(1, 200)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {x: root(x) for a, b in edges if a != b for x in (a, b)}


def test_no_edges_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_attach_finds_hot_and_other_groups(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    groups = rows.groupBy("key").count().filter("key % 2 <> 0").selectExpr("key", "count as n", "key * 2 as twice")
    got = {r.id: r.twice for r in attach(rows, groups, "key", "n", 6000, "id").collect()}
    assert got == {i: -2 if i % 3 == 0 else 2 * i if i % 2 else None for i in range(6000)}
