"""Approximate and sampled queries against exact answers computed by DuckDB on the same files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from motorlake.plans import analytics, jobs
from motorlake.sources.readers import TableSet
from tests.helpers import duckdb_views


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_customers_within_two_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r.rok, r.miesiac): r.klienci for r in jobs.distinct_customers_per_month(spark, root).collect()}
    exact = duckdb_views(root).execute(
        "SELECT rok, miesiac, COUNT(DISTINCT CASE WHEN customer_id <> 0 THEN customer_id END) "
        "FROM fact_sales_transactions GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.02 * n, (y, m, got[(y, m)], n)


def test_quantiles_lie_within_the_rank_tolerance(spark, sf001):
    got = {r.rok: r for r in jobs.invoice_amount_quantiles(spark, sf001).collect()}
    con = duckdb_views(sf001)
    for rok, row in got.items():
        vals = sorted(v for (v,) in con.execute(
            "SELECT wartosc_netto FROM (SELECT DISTINCT * FROM fact_invoices) "
            "WHERE rok = ? AND wartosc_netto IS NOT NULL", [rok]).fetchall())
        n = len(vals)
        for q, name in zip((0.01, 0.25, 0.5, 0.75, 0.99), ("p01", "p25", "p50", "p75", "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.001 * n), (rok, name)
        assert row.p01 <= row.p25 <= row.p50 <= row.p75 <= row.p99


def test_sample_is_repeatable_and_subset_closed(spark, sf001):
    lines = TableSet(spark, sf001)["fact_sales_items"]
    full = analytics.sample_sale_lines(lines)
    n = lines.select("sales_item_id").distinct().count()
    k = full.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    full_rows = set(full.collect())
    subset = lines.where(F.col("product_id") % 3 == 0)
    sub_rows = set(analytics.sample_sale_lines(subset.repartition(5)).collect())
    assert sub_rows == {r for r in full_rows if r.product_id % 3 == 0}
    assert set(analytics.sample_sale_lines(lines, seed=7).collect()) != full_rows


def test_heavy_hitters_thresholds(spark, odd_dir):
    got = {r.product_id: r.udzial for r in jobs.heavy_hitter_products(spark, odd_dir).collect()}
    rows = duckdb_views(odd_dir).execute(
        "WITH i AS (SELECT DISTINCT sales_item_id, product_id FROM fact_sales_items) "
        "SELECT product_id, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM i) FROM i GROUP BY product_id").fetchall()
    for pid, share in rows:
        if share >= 0.01:
            assert abs(got[pid] - share) <= 0.001
        if share < 0.009:
            assert pid not in got
