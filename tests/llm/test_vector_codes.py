"""Vector codes against plain integer clustering."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from motorlake.llm import vector_codes

COLUMNS = "vec_id long, embedding array<double>, label int, code string, carry int"


def _expected(vectors, parts=8, entries=16, rounds=6):
    whole = {i: np.array([math.floor(4096 * x) for x in v]).reshape(parts, -1).tolist() for i, v in vectors.items()}
    books = [[whole[i][p] for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in whole.values():
                members[nearest(v[p], book)[1]].append(v[p])
            for j, own in members.items():
                book[j] = [sum(c) // len(own) for c in zip(*own)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in whole.items()}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.mark.parametrize("width", [24, 64])
def test_codes_match_plain_clustering(spark, width):
    draw = np.random.default_rng(width)
    vectors = {i: v for i, v in enumerate(np.round(draw.standard_normal((150, width)), 1).tolist())}  # coarse values make ties
    vectors |= {200 + i: vectors[i] for i in range(20)} | {300: [0.0] * width}
    bad = {400: None, 401: [float("nan")] * width, 402: [None] + [1.0] * (width - 1), 403: [float("-inf")] * width, 404: []}
    labels = {i: None if i % 3 == 0 else i % 4 for i in (*vectors, *bad)}
    table = spark.createDataFrame([(i, v, labels[i], "x", 0) for i, v in (vectors | bad).items()], COLUMNS)
    coded, books = vector_codes.compress(table)
    want, want_books = _expected(vectors)
    rows = vector_codes.with_group_error(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and books.tolist() == want_books
    sums = Counter()
    for i, (_, error) in want.items():
        sums[labels[i]] += error
    assert all(r.label_error == sums[r.label] for r in rows)


def test_transform_keeps_distances():
    x, y = np.random.default_rng(1).integers(-5000, 5000, (2, 50, 6))
    assert (((vector_codes.transform(x) - vector_codes.transform(y)) ** 2).sum(axis=1) == 8 * ((x - y) ** 2).sum(axis=1)).all()


def test_few_rows_no_rows_and_unusable_rows(spark):
    one = spark.createDataFrame([(1, [1.0] * 8, 1, "", 0)] * 2, COLUMNS)
    assert [tuple(r) for r in vector_codes.compress(one)[0].collect()] == [(1, 1, "00" * 8, 0)] * 2
    assert vector_codes.with_group_error(vector_codes.compress(one.limit(0))[0]).isEmpty()
    ragged = one.union(spark.createDataFrame([(2, [1.0] * 7, 1, "", 0)], COLUMNS))
    with pytest.raises(ValueError, match="between 7 and 8"):
        vector_codes.compress(ragged)
