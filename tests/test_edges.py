"""Edge cases: empty pools, wide ids, bad weights and settings, zero rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from motorlake.config import GenConfig
from motorlake.functions.rules import format_code, pesel_valid, ratio_half_up
from motorlake.functions.sampling import integer_weights, seasonal_date, uniform_choice, weighted_choice
from motorlake.operators.keys import fk_correlated, fk_dense, fk_subset
from motorlake.plans import generate as g
from motorlake.plans.analytics import customers_by_town
from motorlake.sources.readers import TableSet, if_stored


def test_empty_pool_gives_null_keys(spark):
    pool = spark.createDataFrame([], "site bigint")
    rows = fk_subset(spark.range(1, 11), "id", pool, "site", "picked", "t").collect()
    assert len(rows) == 10 and all(r.picked is None for r in rows)


def test_group_without_members_and_empty_fallback(spark):
    pool = spark.createDataFrame([(1, 10)], "site bigint, emp bigint")
    fallback = spark.createDataFrame([], "emp bigint")
    orders = spark.createDataFrame([(1, 1), (2, 5)], "id bigint, site bigint")
    got = {r.id: r.m for r in fk_correlated(orders, "id", "site", pool, "emp", "m", fallback, "t").collect()}
    assert got == {1: 10, 2: None}


def test_wider_id_is_not_cut(spark):
    row = spark.range(1).select(format_code("WO-", F.lit(123456789012), 8).alias("c")).first()
    assert row.c == "WO-123456789012"


def test_bad_weights_and_settings_are_rejected():
    with pytest.raises(ValueError):
        integer_weights([1, -1])
    with pytest.raises(ValueError):
        integer_weights([0, 0])
    with pytest.raises(ValueError):
        weighted_choice("id", ["a"], [1, 2], "t")
    with pytest.raises(ValueError):
        uniform_choice("id", [], "t")
    with pytest.raises(ValueError):
        GenConfig(scale=0)
    with pytest.raises(ValueError):
        fk_dense("id", 0, "t")


def test_zero_rows_and_empty_parent(spark, sf0001):
    t = TableSet(spark, sf0001)
    tiny = GenConfig(scale=0.000001)
    assert tiny.rows("fact_work_orders") == 5 and tiny.rows("dim_customers") == 0
    with pytest.raises(ValueError):
        g.generate_work_orders(spark, t["dim_locations"], t["dim_employees"], tiny)
    assert g.generate_customers(spark, t["dim_locations"], tiny).count() == 0


def test_ratio_half_up_rounds_ties_up_and_handles_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 2), (1, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2)).collect()]
    assert got == [0.13, 2.5, None]


def test_ids_with_a_line_break_are_invalid(spark):
    df = spark.createDataFrame([("44051401359",), ("44051401359\n",)], "id string")  # made up, with a right check digit
    assert [r[0] for r in df.select(pesel_valid("id")).collect()] == [True, False]


def test_fine_weights_keep_their_shares(spark):
    weights = [0.701, 1.0, 1.399, 1.4, 1.001, 0.9, 0.8, 0.803, 1.0, 1.4, 1.3, 0.6]
    days = spark.range(200_000).select(F.month(seasonal_date("id", dt.date(2020, 1, 1), dt.date(2025, 1, 1), weights, "t")).alias("m"))
    got = {r.m: r["count"] / 200_000 for r in days.groupBy("m").count().collect()}
    length = [sum(1 for d in range(1827) if (dt.date(2020, 1, 1) + dt.timedelta(d)).month == m) for m in range(1, 13)]
    total = sum(w * n for w, n in zip(weights, length))
    for m in range(12):
        share = weights[m] * length[m] / total
        assert abs(got[m + 1] - share) < 5 * (share / 200_000) ** 0.5


def test_towns_match_by_case_folding_and_unicode_spaces(spark):
    sites = spark.createDataFrame([(1, "Straße")], "location_id long, miasto string")
    people = spark.createDataFrame([(1, "STRASSE", "firma"), (2, "\u00a0straße ", "firma")], "customer_id long, miasto string, typ_klienta string")
    assert [tuple(r) for r in customers_by_town(people, sites).collect()] == [("Straße", 2, 2)]


def test_only_a_missing_path_counts_as_not_stored(spark):
    assert if_stored(lambda: spark.read.schema("a int").parquet("/no/such/folder")) is None
    with pytest.raises(AnalysisException):
        if_stored(lambda: spark.range(1).select("missing"))
