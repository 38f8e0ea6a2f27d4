"""User-defined tables built by a callback per batch, against the same rows built in Python."""

from __future__ import annotations

import numpy as np
import pandas as pd

from motorlake.operators.custom import custom_rows, custom_table


def _batch(size, offset):
    ids = np.arange(offset + 1, offset + size + 1, dtype="int64")
    rng = np.random.default_rng(offset)
    return pd.DataFrame({"id": ids, "twice": ids * 2, "r": rng.integers(0, 1000, size)})


def _expected(total, batch):
    frames = [_batch(min(batch, total - o), o) for o in range(0, total, batch)]
    return sorted(tuple(int(v) for v in row) for row in pd.concat(frames).itertuples(index=False))


def test_custom_table_matches_python_and_ignores_task_layout(spark):
    schema = "id bigint, twice bigint, r bigint"
    a = custom_rows(spark, 1003, schema, _batch, 100)
    b = custom_rows(spark, 1003, schema, _batch, 100, slices_per_task=4)
    got = sorted(tuple(r) for r in a.collect())
    assert got == _expected(1003, 100)
    assert got == sorted(tuple(r) for r in b.collect())


def test_custom_table_with_zero_rows(spark):
    assert custom_rows(spark, 0, "id bigint, twice bigint, r bigint", _batch).count() == 0


def test_a_stored_table_replaces_the_one_before(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS own_tables")
    schema = "id bigint, twice bigint, r bigint, last bigint"

    def make(rows, offset):
        return _batch(rows, offset).assign(last=lambda t: t["id"] % 3)

    for total, partition_by in ((50, ["last"]), (70, ["last"]), (70, [])):
        stored = custom_table(spark, "own_tables.numbers", total, schema, make, 20, partition_by)
        assert sorted(r.id for r in stored.collect()) == list(range(1, total + 1))
