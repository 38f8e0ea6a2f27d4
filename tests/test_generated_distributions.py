"""Generated columns follow their intended weights: every audit share within 5 standard errors."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from motorlake.config import GenConfig
from motorlake.plans import audits
from motorlake.plans import generate as g
from motorlake.sources.readers import TableSet

CFG = GenConfig(scale=0.004)


def _assert_close(audit_df):
    rows = audit_df.collect()
    n = sum(r.wiersze for r in rows)
    assert n > 1000
    for r in rows:
        p = r.oczekiwany
        assert abs(r.udzial - p) <= 5 * math.sqrt(max(p * (1 - p), 1e-12) / n) + 1e-9, r


@pytest.fixture(scope="module")
def dims(spark, sf001):
    t = TableSet(spark, sf001)
    return t["dim_locations"], t["dim_employees"]


def test_vehicle_makes_and_fuels(spark):
    veh = g.generate_vehicles(spark, CFG)
    _assert_close(audits.make_share_audit(veh))
    _assert_close(audits.fuel_share_audit(veh))


def test_sales_methods_and_hours(spark, dims):
    tx = g.generate_sales_transactions(spark, dims[0], dims[1], CFG)
    _assert_close(audits.payment_method_audit(tx))
    _assert_close(audits.sales_hour_audit(tx))


def test_feedback_ratings_and_work_order_months(spark, dims):
    _assert_close(audits.rating_share_audit(g.generate_customer_feedback(spark, dims[0], GenConfig(scale=0.02))))
    _assert_close(audits.seasonality_audit(g.generate_work_orders(spark, dims[0], dims[1], CFG)))


def test_each_make_has_models_of_its_own(spark):
    lists = g.generate_vehicles(spark, CFG).groupBy("marka").agg(F.collect_set("model").alias("m")).collect()
    assert len(lists) == 20 and all(6 <= len(r.m) <= 8 for r in lists)
    assert len({m for r in lists for m in r.m}) == sum(len(r.m) for r in lists)


def test_product_makers_are_drawn_evenly(spark, sf001):
    base, makers = g.product_catalogue(TableSet(spark, sf001)["dim_products"])
    found = Counter()
    for seed in range(8):
        found.update(r.producent for r in g.generate_products(base, makers, GenConfig(seed=seed)).select("producent").collect())
    n, listed = found.total(), Counter(r.producent for r in makers.collect())
    for maker, times in listed.items():
        p = times / listed.total()
        assert abs(found[maker] / n - p) <= 5 * math.sqrt(p * (1 - p) / n), maker
