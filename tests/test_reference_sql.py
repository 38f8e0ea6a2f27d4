"""Each query with a reference SQL text returns the same rows as DuckDB on the same files."""

from __future__ import annotations

import pytest

from motorlake.plans import accounts, analytics, audits, baskets, checks, jobs, mart, operations, storage_jobs
from tests.helpers import assert_same_rows, duckdb_views

PAIRS = {
    "monthly_revenue_by_location": (jobs.monthly_revenue_by_location, analytics.MONTHLY_REVENUE_BY_LOCATION_SQL),
    "top_products_by_revenue": (jobs.top_products_by_revenue, analytics.TOP_PRODUCTS_BY_REVENUE_SQL),
    "basket_size_distribution": (jobs.basket_size_distribution, analytics.BASKET_SIZE_DISTRIBUTION_SQL),
    "revenue_by_payment_method": (jobs.revenue_by_payment_method, analytics.REVENUE_BY_PAYMENT_METHOD_SQL),
    "invoice_source_revenue": (jobs.invoice_source_revenue, analytics.INVOICE_SOURCE_REVENUE_SQL),
    "top_customers_by_activity": (jobs.top_customers_by_activity, analytics.TOP_CUSTOMERS_BY_ACTIVITY_SQL),
    "mechanic_workload": (jobs.mechanic_workload, analytics.MECHANIC_WORKLOAD_SQL),
    "service_mix_by_make": (jobs.service_mix_by_make, analytics.SERVICE_MIX_BY_MAKE_SQL),
    "feedback_by_category_channel": (jobs.feedback_by_category_channel, analytics.FEEDBACK_BY_CATEGORY_CHANNEL_SQL),
    "customers_by_town": (jobs.customers_by_town, analytics.CUSTOMERS_BY_TOWN_SQL),
    "vehicles_per_customer": (jobs.vehicles_per_customer, analytics.VEHICLES_PER_CUSTOMER_SQL),
    "heavy_hitter_products": (jobs.heavy_hitter_products, analytics.HEAVY_HITTER_PRODUCTS_SQL),
    "top_locations_by_revenue": (jobs.top_locations_by_revenue, analytics.TOP_LOCATIONS_BY_REVENUE_SQL),
    "monthly_order_counts": (jobs.monthly_order_counts, analytics.MONTHLY_ORDER_COUNTS_SQL),
    "popular_services": (jobs.popular_services, analytics.POPULAR_SERVICES_SQL),
    "rating_by_location": (jobs.rating_by_location, analytics.RATING_BY_LOCATION_SQL),
    "identity_number_check": (jobs.identity_number_check, checks.IDENTITY_NUMBER_CHECK_SQL),
    "code_format_check": (jobs.code_format_check, checks.CODE_FORMAT_CHECK_SQL),
    "partition_column_check": (jobs.partition_column_check, checks.PARTITION_COLUMN_CHECK_SQL),
    "staff_site_consistency": (jobs.staff_site_consistency, checks.STAFF_SITE_CONSISTENCY_SQL),
    "orders_without_lines": (jobs.orders_without_lines, checks.ORDERS_WITHOUT_LINES_SQL),
    "late_entry_report": (jobs.late_entry_report, checks.LATE_ENTRY_REPORT_SQL),
    "date_bounds_check": (jobs.date_bounds_check, checks.DATE_BOUNDS_CHECK_SQL),
    "dimension_summary": (jobs.dimension_summary, checks.DIMENSION_SUMMARY_SQL),
    "make_share_audit": (jobs.make_share_audit, audits.MAKE_SHARE_AUDIT_SQL),
    "fuel_share_audit": (jobs.fuel_share_audit, audits.FUEL_SHARE_AUDIT_SQL),
    "payment_method_audit": (jobs.payment_method_audit, audits.PAYMENT_METHOD_AUDIT_SQL),
    "rating_share_audit": (jobs.rating_share_audit, audits.RATING_SHARE_AUDIT_SQL),
    "sales_hour_audit": (jobs.sales_hour_audit, audits.SALES_HOUR_AUDIT_SQL),
    "seasonality_audit": (jobs.seasonality_audit, audits.SEASONALITY_AUDIT_SQL),
    "line_amount_check": (jobs.line_amount_check, checks.LINE_AMOUNT_CHECK_SQL),
    "product_price_rules_check": (jobs.product_price_rules_check, checks.PRODUCT_PRICE_RULES_CHECK_SQL),
    "row_counts": (jobs.row_counts, checks.ROW_COUNTS_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, checks.DUPLICATE_ROWS_REPORT_SQL),
    "fk_audit": (jobs.fk_audit, checks.FK_AUDIT_SQL),
    "inventory_balance_by_site": (jobs.inventory_balance_by_site, operations.INVENTORY_BALANCE_BY_SITE_SQL),
    "purchase_delivery_delays": (jobs.purchase_delivery_delays, operations.PURCHASE_DELIVERY_DELAYS_SQL),
    "vehicle_service_history": (jobs.vehicle_service_history, operations.VEHICLE_SERVICE_HISTORY_SQL),
    "match_appointments_to_orders": (jobs.match_appointments_to_orders, operations.MATCH_APPOINTMENTS_TO_ORDERS_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "invoice_settlement": (storage_jobs.invoice_settlement, accounts.INVOICE_SETTLEMENT_SQL),
    "product_profitability": (jobs.product_profitability, accounts.PRODUCT_PROFITABILITY_SQL),
    "customer_profile": (jobs.customer_profile, accounts.CUSTOMER_PROFILE_SQL),
    "reconcile_billing": (storage_jobs.reconcile_billing, accounts.RECONCILE_BILLING_SQL),
    "build_revenue_mart": (storage_jobs.build_revenue_mart, mart.REVENUE_LINES_SQL),
    "retention_cohorts": (jobs.retention_cohorts, accounts.RETENTION_COHORTS_SQL),
    "workshop_occupancy": (jobs.workshop_occupancy, operations.WORKSHOP_OCCUPANCY_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, root), duckdb_views(root), sql)
