"""Relational operators against brute-force versions on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.keys import fk_correlated, fk_subset, group_list
from motorlake.operators.numbering import dense_rank_index, exclusive_prefix, fan_out


def test_exclusive_prefix_matches_python_across_buckets(spark):
    rows = [(k, v) for k, v in [(1, 5), (2, 3), (3, None), (7, 9), (8, 1), (20, 4), (21, 2), (35, 7)]]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got_sum = dict(exclusive_prefix(df, "k", "v", "sum", "p", bucket_size=4).select("k", "p").collect())
    got_max = dict(exclusive_prefix(df, "k", "v", "max", "p", bucket_size=4).select("k", "p").collect())
    run_sum, run_max = 0, None
    for k, v in rows:
        assert got_sum[k] == run_sum
        assert got_max[k] == run_max
        run_sum += v or 0
        run_max = v if run_max is None else (run_max if v is None else max(run_max, v))


def test_fan_out_is_gap_free_and_skips_empty_parents(spark):
    parents = spark.createDataFrame([(1, 2), (2, 0), (3, None), (4, 3), (9, -1), (10, 1)], "p bigint, n bigint")
    got = sorted((r.child_id, r.p, r.nr) for r in fan_out(parents, "p", "n", bucket_size=2).collect())
    want, next_id = [], 1
    for p, n in [(1, 2), (2, 0), (3, None), (4, 3), (9, -1), (10, 1)]:
        for i in range(1, (n or 0) + 1 if (n or 0) > 0 else 1):
            want.append((next_id, p, i))
            next_id += 1
    assert got == want


def test_dense_rank_index(spark):
    df = spark.createDataFrame([(k,) for k in (50, 3, 1000, 7)], "k bigint")
    got = dict(dense_rank_index(df, "k", "i", bucket_size=8).collect())
    assert got == {3: 0, 7: 1, 50: 2, 1000: 3}


def test_fk_subset_picks_only_pool_members(spark):
    pool = spark.createDataFrame([(2,), (5,), (11,)], "site bigint")
    rows = fk_subset(spark.range(1, 3001), "id", pool, "site", "picked", "t").collect()
    counts = {}
    for r in rows:
        counts[r.picked] = counts.get(r.picked, 0) + 1
    assert set(counts) == {2, 5, 11} and min(counts.values()) > 850


def test_fk_correlated_stays_in_group_and_falls_back(spark):
    pool = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, 21), (2, 22)], "site bigint, emp bigint")
    fallback = spark.createDataFrame([(10,), (11,)], "emp bigint")
    orders = spark.createDataFrame([(i, [1, 2, 3, None][i % 4]) for i in range(400)], "id bigint, site bigint")
    out = fk_correlated(orders, "id", "site", pool, "emp", "m", fallback, "t").collect()
    members = {1: {10, 11}, 2: {20, 21, 22}}
    for r in out:
        assert r.m in members.get(r.site, {10, 11})
    assert {r.m for r in out if r.site == 2} == {20, 21, 22}


def test_distinct_by_key_clustered_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([(1, 7, "a"), (1, 7, "a"), (2, 7, "b"), (3, 8, "c")], "k bigint, g bigint, v string")
    assert sorted(distinct_by_key(df, "k", cluster_by="g").collect()) == sorted(set(df.collect()))


def test_group_list_sorted(spark):
    df = spark.createDataFrame([(1, 3), (1, 1), (2, 5)], "g bigint, v bigint")
    assert dict((r.g, r.vs) for r in group_list(df, "g", "v", "vs").collect()) == {1: [1, 3], 2: [5]}
