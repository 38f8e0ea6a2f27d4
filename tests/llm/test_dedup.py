"""Exact and near copies, near vectors and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from motorlake.llm import exact_dedup, lattice, near_dedup, repeats
from motorlake.llm.similarity import link_items
from motorlake.llm.words import shingles

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefghijk", k=DRAW.randint(2, 7))) for _ in range(4000)]


def _text(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with other spacing, near copies, a shared passage, and odd rows."""
    base = [_text(DRAW.randint(60, 200)) for _ in range(40)]
    near = [re.sub(r"\w+", "changed", t, count=k) for k, t in enumerate(base[:15])]
    passage = _text(70)
    shared = [f"{_text(30)} {passage} {_text(40)}" for _ in range(6)]
    rows = [*base, *near, *(t.replace(" ", "\n ") for t in base[:8]), *shared, None, "", " \n", "two words", "two words", base[3] * 40]
    return list(enumerate(rows))


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_exact_copies(spark, texts):
    rows = spark.createDataFrame([(i, t, True) for i, t in texts], "doc_id long, text string, kept boolean")
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(rows).collect()} == want
    assert exact_dedup.drop_copies(rows).count() == len(groups)
    assert exact_dedup.find_copies(rows.limit(0)).isEmpty()


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "one two three four five six")] * 3 + [(2, "onetwo three four five six"), (3, "other words"), (3, "more words"), (4, None), (4, None)],
                                 "doc_id long, text string")
    want = [(1, "one two three four five six"), (3, "more words"), (3, "other words"), (4, None)]
    assert sorted(map(tuple, exact_dedup.drop_copies(rows).collect()), key=str) == want
    assert exact_dedup.find_copies(rows).filter("kept").count() == 4
    assert near_dedup.drop_near_copies(rows.filter("doc_id = 1")).count() == 1


def test_near_copies(spark, texts):
    sets = {i: set(shingles(t or "", 5).tolist()) for i, t in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want, found = _components(sets, linked), near_dedup.find_near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (want[i], sum(i in p for p in linked)) for i in sets}


def test_blocks_of_a_large_group_give_the_same_links(spark, texts, monkeypatch):
    rows = spark.createDataFrame([(i, f"{_text(2)} {texts[0][1]} {texts[1][1]}") for i in range(40)], "doc_id long, text string")
    whole = sorted(near_dedup.find_near_copies(rows).collect())
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 9)
    assert sorted(near_dedup.find_near_copies(rows).collect()) == whole and all(r.n_links == 39 for r in whole)


def test_pairs_are_compared_once_where_they_first_meet(spark):
    """Items in a chain of buckets: only neighbours meet, twice each, and nothing else is compared."""
    buckets = {k: [k, k + 1, 1000 + k, 1001 + k] for k in range(40)} | {k: [500] for k in range(100, 130)}
    classes = spark.createDataFrame([(k, 0, 1, 1, b) for k, b in buckets.items()], "key long, check long, copies long, size int, buckets array<long>")
    values = classes.selectExpr("key", "check", "key as value")
    compared = spark.sparkContext.accumulator(0)

    def compare(left, right):
        compared.add(len(left) * len(right))
        return np.abs(np.subtract.outer(np.array(left), np.array(right))) <= 1

    found = {r.key: (r.links, r["class"]) for r in link_items(classes, values, 70, compare, 8, 100).collect()}
    assert found == {k: (2 - (k in (0, 39, 100, 129)), k // 100 * 100) for k in buckets}
    # Both orders of a pair within a block count, and so does an item with itself.
    assert compared.value <= 39 * 4 + 30 * 30


def test_rows_that_share_a_key(spark, texts):
    a, b = texts[0][1], texts[1][1]
    rows = spark.createDataFrame([(1, a), (1, b), (2, a + " end"), (3, b + " end"), (3, b + " end"), (4, texts[2][1])], "doc_id long, text string")
    found = sorted(map(tuple, near_dedup.find_near_copies(rows).collect()))
    assert found == [(1, 1, 1, True), (1, 1, 2, True), (2, 1, 1, False), (3, 1, 2, False), (3, 1, 2, False), (4, 4, 0, True)]
    vectors = spark.createDataFrame([(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (6, [0.01, 1.0], 1), (6, [0.01, 1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, lattice.find_near_vectors(vectors).collect())) == [(5, 0, 5, True), (5, 2, 5, True), (6, 2, 5, False), (6, 2, 5, False)]


def test_empty_tables(spark):
    assert near_dedup.find_near_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    assert lattice.find_near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).isEmpty()


def test_banding_reaches_its_recall():
    bands, rows = near_dedup.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= near_dedup.MAX_HASHES


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 32))
    vectors = [(centres[i % 30] + draw.standard_normal(32) * 0.1 * (i % 3)).tolist() for i in range(240)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], vectors[0], vectors[0]]
    rows = [(i, v, i % 2) for i, v in enumerate([*vectors, *odd])] + [(900, vectors[0], None)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a in usable for b in usable if a < b and rows[a][2] == rows[b][2] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    want = _components([r[0] for r in rows], linked)
    found = lattice.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in found} == {i: (want[i], sum(i in p for p in linked)) for i in want}


def test_nearest_lattice_point_beats_its_neighbours():
    x = np.random.default_rng(1).standard_normal((500, 8)) * 3
    point = lattice.nearest_point(x)
    around = ((x[:, None] - point[:, None] - lattice.shortest_vectors()) ** 2).sum(axis=2).min(axis=1)
    assert len(lattice.shortest_vectors()) == 240 and (((x - point) ** 2).sum(axis=1) <= around + 1e-9).all()


def test_repeated_passages(spark, texts):
    words = {i: [(m.start(), m.end(), m[0]) for m in re.finditer(r"[^\x20\x09-\x0D]+", t or "")] for i, t in texts}
    holders = defaultdict(set)
    for i, w in words.items():
        for k in range(len(w) - 49):
            holders[tuple(x[2] for x in w[k:k + 50])].add(i)
    want = set()
    for i, w in words.items():
        at = [k for k in range(len(w) - 49) if len(holders[tuple(x[2] for x in w[k:k + 50])]) > 1]
        starts = [k for n, k in enumerate(at) if not n or k - at[n - 1] > 50]
        ends = [k for n, k in enumerate(at) if n == len(at) - 1 or at[n + 1] - k > 50]
        want |= {(i, w[a][0], w[b + 49][1], b - a + 50) for a, b in zip(starts, ends)}
    found = repeats.find_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.end, r.n_words) for r in found} == want and want


def test_neighbours_across_ranges(spark):
    """A hash that fills several sorted ranges, documents that repeat their own hashes, and single rows."""
    hashes = [(7, d, a) for d in range(400) for a in range(3)] + [(k, k % 5, a) for k in range(20, 300) for a in range(2)] + [(k, 99, 0) for k in range(20, 300, 3)]
    docs = defaultdict(set)
    for k, d, _ in hashes:
        docs[k].add(d)
    want = sorted((k, d, a, min(docs[k])) for k, d, a in hashes if len(docs[k]) > 1)
    rows = spark.createDataFrame(hashes, "words long, doc long, at int")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for partitions, size in ((1, 7), (13, 5), (60, 10_000)):
            for key, value in zip(before, (partitions, "false", size)):
                spark.conf.set(key, value)
            assert sorted(map(tuple, repeats.in_other_documents(rows).collect())) == want
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_repeats_in_an_empty_table_or_beside_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 5, "x"), (2, "", 6, None)], "doc_id long, text string, at int, first string")
    assert repeats.find_repeats(docs).isEmpty() and repeats.find_repeats(docs.limit(0)).isEmpty()
