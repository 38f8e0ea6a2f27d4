"""Physical plans: no Python evaluation, broadcast pools in generators, pushed-down filters."""

from __future__ import annotations

import pytest

from motorlake.plans import jobs

JOBS = [
    "monthly_revenue_by_location", "top_products_by_revenue", "invoice_source_revenue", "top_customers_by_activity",
    "mechanic_workload", "service_mix_by_make", "customers_by_town", "invoice_amount_quantiles",
    "distinct_customers_per_month", "heavy_hitter_products", "sample_sale_lines", "line_amount_check",
    "staff_site_consistency", "late_entry_report", "fk_audit", "seeded_uniform", "seasonal_date_sampler",
    "sample_distinct_values", "assign_site_staff", "synthetic_identity_columns", "generate_work_orders",
    "generate_sales_transactions", "generate_sales_items", "generate_invoices", "generate_employees",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_generators_broadcast_their_pools(spark, sf0001):
    for name in ("generate_work_orders", "generate_sales_transactions", "generate_sales_items"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.popular_services(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "typ_pozycji" in line][0]
    assert "PushedFilters: [IsNotNull(typ_pozycji), EqualTo(typ_pozycji,usluga)" in scan
    assert "ReadSchema: struct<wo_item_id:bigint,typ_pozycji:string,service_id:bigint>" in scan
