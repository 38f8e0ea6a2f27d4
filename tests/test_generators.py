"""Generated tables: declared schemas, dense keys, key integrity, amount formulas and determinism."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from motorlake.config import GenConfig
from motorlake.plans import checks
from motorlake.plans import generate as g
from motorlake.sources.readers import TableSet
from motorlake.sources.schemas import SCHEMAS, SHOP_ROLES, WORKSHOP_ROLES

CFG = GenConfig(scale=0.0004)


@pytest.fixture(scope="module")
def given(spark, sf001):
    return TableSet(spark, sf001)


@pytest.fixture(scope="module")
def built(spark, given):
    loc = g.generate_locations(given["dim_locations"], CFG).cache()
    emp = g.generate_employees(loc, CFG).cache()
    base, makers = g.product_catalogue(given["dim_products"])
    prd = g.generate_products(base, makers, CFG).cache()
    srv = g.generate_services(given["dim_services"])
    return {
        "dim_locations": loc, "dim_employees": emp, "dim_products": prd, "dim_services": srv,
        "dim_customers": g.generate_customers(spark, loc, CFG), "dim_vehicles": g.generate_vehicles(spark, CFG),
        "dim_suppliers": g.generate_suppliers(spark, loc, CFG),
        "fact_work_orders": g.generate_work_orders(spark, loc, emp, CFG).cache(),
        "fact_work_order_items": g.generate_work_order_items(spark, srv, prd, CFG),
        "fact_sales_transactions": g.generate_sales_transactions(spark, loc, emp, CFG).cache(),
        "fact_sales_items": g.generate_sales_items(spark, prd, CFG),
        "fact_invoices": g.generate_invoices(spark, loc, CFG),
        "fact_payments": g.generate_payments(spark, CFG),
        "fact_inventory_movements": g.generate_inventory_movements(spark, prd, loc, CFG),
        "fact_appointments": g.generate_appointments(spark, loc, srv, CFG),
        "fact_purchase_orders": g.generate_purchase_orders(spark, loc, CFG),
        "fact_purchase_order_items": g.generate_purchase_order_items(spark, prd, CFG),
        "fact_customer_feedback": g.generate_customer_feedback(spark, loc, CFG),
        "fact_loyalty_program": g.generate_loyalty_program(spark, CFG),
        "fact_employee_schedules": g.generate_employee_schedules(spark, emp, CFG),
    }


def test_schemas_and_dense_keys(built):
    for name, df in built.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]], name
        key = df.columns[0]
        r = df.agg(F.count(F.lit(1)), F.count_distinct(key), F.min(key), F.max(key)).first()
        assert r[0] == r[1] == r[3] and r[2] == 1, (name, tuple(r))


def test_row_counts_follow_scale(built):
    for name in ("dim_customers", "fact_work_orders", "fact_sales_items", "fact_invoices"):
        assert built[name].count() == CFG.rows(name)
    assert built["dim_suppliers"].count() == 300 and built["dim_locations"].count() == 99


def test_staff_groups_per_site(built):
    emp = built["dim_employees"].join(built["dim_locations"].select("location_id", "typ"), "location_id")
    per = emp.groupBy("location_id", "typ").agg(
        F.count_if(F.col("stanowisko").isin(*WORKSHOP_ROLES)).alias("w"),
        F.count_if(F.col("stanowisko").isin(*SHOP_ROLES)).alias("s"),
        F.count_if(~F.col("stanowisko").isin(*WORKSHOP_ROLES, *SHOP_ROLES)).alias("m"),
    ).collect()
    for r in per:
        assert r.m == 3
        assert (5 <= r.w <= 9) if r.typ in ("warsztat", "warsztat_i_sklep") else r.w == 0
        assert (3 <= r.s <= 6) if r.typ in ("sklep", "warsztat_i_sklep") else r.s == 0


def test_checks_find_no_errors_in_generated_tables(built):
    b = built
    frames = [
        checks.line_amount_check(b["fact_work_order_items"], b["fact_sales_items"]),
        checks.identity_number_check(b["dim_employees"], b["dim_customers"]),
        checks.product_price_rules_check(b["dim_products"]),
        checks.code_format_check(b["dim_locations"], b["dim_employees"], b["dim_customers"], b["fact_work_orders"],
                                 b["fact_sales_transactions"], b["fact_invoices"]),
        checks.partition_column_check(b["fact_work_orders"], b["fact_sales_transactions"], b["fact_invoices"]),
        checks.staff_site_consistency(b["fact_work_orders"], b["fact_sales_transactions"], b["dim_employees"]),
    ]
    for f in frames:
        for r in f.collect():
            assert r.sprawdzone > 0 and r.bledne == 0, r


def test_foreign_keys_have_no_orphans(built):
    from motorlake.sources.schemas import FOREIGN_KEYS

    audit = checks.fk_audit(built, FOREIGN_KEYS).collect()
    assert audit
    for r in audit:
        assert r.sieroty == 0, r


def test_same_rows_for_any_partitioning(spark, given):
    loc = given["dim_locations"]
    emp = given["dim_employees"]
    a = g.generate_work_orders(spark, loc, emp, CFG)
    b = g.generate_work_orders(spark, loc, emp, CFG.with_(rows_per_partition=97))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = g.generate_work_orders(spark, loc, emp, CFG.with_(seed=7))
    assert a.exceptAll(c).count() > 0


def test_weighted_shares_of_generated_sales(spark, given):
    cfg = GenConfig(scale=0.004)
    tx = g.generate_sales_transactions(spark, given["dim_locations"], given["dim_employees"], cfg)
    n = tx.count()
    walk_in = tx.where(F.col("customer_id") == 0).count()
    assert abs(walk_in - 0.3 * n) < 5 * (n * 0.21) ** 0.5
    hours = {r[0] for r in tx.select(F.hour("data_transakcji")).distinct().collect()}
    assert hours <= set(range(7, 20))
