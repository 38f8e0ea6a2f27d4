"""Runnable jobs: each reads the warehouse tables under ``root`` and returns the query result.

``root`` holds one Parquet file per table (``<root>/<table>.parquet``).  Every job has the
signature ``job(spark, root) -> DataFrame`` and is lazy until the caller acts on it.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from motorlake.config import BASE_ROWS, GenConfig
from motorlake.plans import accounts, analytics, audits, baskets, checks, forecast, generate, operations, profile, samplers, transfers
from motorlake.sources.readers import TableSet
from motorlake.sources.schemas import CORE_FACTS, CORE_TABLES, FOREIGN_KEYS


def _t(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


# ---- analytics ------------------------------------------------------------------------------

def monthly_revenue_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.monthly_revenue_by_location(t["fact_sales_items"], t["fact_sales_transactions"])


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.top_products_by_revenue(t["fact_sales_items"], t["dim_products"])


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.basket_size_distribution(t["fact_sales_transactions"], t["fact_sales_items"])


def revenue_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.revenue_by_payment_method(t["fact_sales_transactions"], t["fact_sales_items"])


def invoice_source_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.invoice_source_revenue(t["fact_invoices"], t["fact_work_orders"], t["fact_sales_transactions"])


def top_customers_by_activity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.top_customers_by_activity(t["fact_work_orders"], t["fact_sales_transactions"], t["fact_invoices"])


def mechanic_workload(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.mechanic_workload(t["fact_work_orders"], t["fact_work_order_items"], t["dim_employees"])


def service_mix_by_make(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.service_mix_by_make(
        t["fact_work_order_items"], t["fact_work_orders"], t["dim_vehicles"], t["dim_services"]
    )


def feedback_by_category_channel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.feedback_by_category_channel(_t(spark, root)["fact_customer_feedback"])


def customers_by_town(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.customers_by_town(t["dim_customers"], t["dim_locations"])


def vehicles_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.vehicles_per_customer(t["dim_customers"], t["dim_vehicles"])


def invoice_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.invoice_amount_quantiles(_t(spark, root)["fact_invoices"])


def distinct_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_customers_per_month(_t(spark, root)["fact_sales_transactions"])


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heavy_hitter_products(_t(spark, root)["fact_sales_items"])


def sample_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sample_sale_lines(_t(spark, root)["fact_sales_items"])


def top_locations_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.top_locations_by_revenue(t["fact_work_orders"], t["fact_work_order_items"], t["dim_locations"])


def monthly_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_order_counts(_t(spark, root)["fact_work_orders"])


def popular_services(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.popular_services(t["fact_work_order_items"], t["dim_services"])


def rating_by_location(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.rating_by_location(t["fact_customer_feedback"], t["dim_locations"])


# ---- checks ---------------------------------------------------------------------------------

def identity_number_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.identity_number_check(t["dim_employees"], t["dim_customers"])


def line_amount_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.line_amount_check(t["fact_work_order_items"], t["fact_sales_items"])


def product_price_rules_check(spark: SparkSession, root: str) -> DataFrame:
    return checks.product_price_rules_check(_t(spark, root)["dim_products"])


def code_format_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.code_format_check(
        t["dim_locations"], t["dim_employees"], t["dim_customers"],
        t["fact_work_orders"], t["fact_sales_transactions"], t["fact_invoices"],
    )


def partition_column_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.partition_column_check(t["fact_work_orders"], t["fact_sales_transactions"], t["fact_invoices"])


def staff_site_consistency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.staff_site_consistency(t["fact_work_orders"], t["fact_sales_transactions"], t["dim_employees"])


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.duplicate_rows_report({name: t[name] for name in CORE_FACTS})


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.orders_without_lines(t["fact_work_orders"], t["fact_work_order_items"])


def late_entry_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_entry_report(_t(spark, root)["fact_work_orders"])


def date_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.date_bounds_check({name: t[name] for name, _ in checks.DATE_COLUMNS})


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.row_counts({name: t[name] for name in CORE_TABLES})


def dimension_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.dimension_summary(t["dim_employees"], t["dim_customers"], t["dim_vehicles"], t["dim_products"])


def fk_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.fk_audit({name: t[name] for name in CORE_TABLES}, FOREIGN_KEYS)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the stored tables, one read per table."""
    t = _t(spark, root)
    tables = (*CORE_TABLES, "fact_payments", "fact_inventory_movements", "fact_appointments", "fact_purchase_orders")
    return reduce(DataFrame.union, (profile.profile_columns(t[table], table) for table in tables))


# ---- audits ---------------------------------------------------------------------------------

def make_share_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.make_share_audit(_t(spark, root)["dim_vehicles"])


def fuel_share_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.fuel_share_audit(_t(spark, root)["dim_vehicles"])


def payment_method_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.payment_method_audit(_t(spark, root)["fact_sales_transactions"])


def rating_share_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.rating_share_audit(_t(spark, root)["fact_customer_feedback"])


def sales_hour_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.sales_hour_audit(_t(spark, root)["fact_sales_transactions"])


def seasonality_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.seasonality_audit(_t(spark, root)["fact_work_orders"])


# ---- samplers and key operators -------------------------------------------------------------

def seeded_uniform(spark: SparkSession, root: str) -> DataFrame:
    return samplers.uniform_pair(_t(spark, root)["fact_sales_items"], "sales_item_id")


def seasonal_date_sampler(spark: SparkSession, root: str) -> DataFrame:
    return samplers.seasonal_days(_t(spark, root)["fact_work_orders"], "work_order_id")


def weighted_choice_sampler(spark: SparkSession, root: str) -> DataFrame:
    return samplers.weighted_values(_t(spark, root)["fact_invoices"], "invoice_id")


def clipped_lognormal_sampler(spark: SparkSession, root: str) -> DataFrame:
    return samplers.lognormal_amounts(_t(spark, root)["fact_invoices"], "invoice_id")


def sample_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return samplers.sample_products_per_site(t["dim_locations"], t["dim_products"])


def fan_out_children(spark: SparkSession, root: str) -> DataFrame:
    return samplers.service_bays(_t(spark, root)["dim_locations"])


def staff_pools_by_location(spark: SparkSession, root: str) -> DataFrame:
    return samplers.staff_pools(_t(spark, root)["dim_employees"])


def assign_site_staff(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return samplers.assign_mechanics(t["fact_work_orders"], t["dim_employees"])


def synthetic_identity_columns(spark: SparkSession, root: str) -> DataFrame:
    return samplers.identity_columns(_t(spark, root)["dim_customers"])


# ---- generators -----------------------------------------------------------------------------

def scale_of(tables: TableSet) -> GenConfig:
    """The generator scale of a stored warehouse: its distinct customers over the 500,000 per unit."""
    n = tables["dim_customers"].select("customer_id").distinct().count()
    return GenConfig(scale=float(Fraction(n, BASE_ROWS["dim_customers"])))


def generate_locations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_locations(t["dim_locations"], GenConfig())


def generate_employees(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_employees(_t(spark, root)["dim_locations"], GenConfig())


def generate_customers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_customers(spark, t["dim_locations"], scale_of(t))


def generate_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_suppliers(spark, _t(spark, root)["dim_locations"], GenConfig())


def generate_work_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_work_orders(spark, t["dim_locations"], t["dim_employees"], scale_of(t))


def generate_work_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_work_order_items(spark, t["dim_services"], t["dim_products"], scale_of(t))


def generate_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_sales_transactions(spark, t["dim_locations"], t["dim_employees"], scale_of(t))


def generate_sales_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_sales_items(spark, t["dim_products"], scale_of(t))


def generate_invoices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_invoices(spark, t["dim_locations"], scale_of(t))


def generate_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_inventory_movements(spark, t["dim_products"], t["dim_locations"], scale_of(t))


def generate_appointments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_appointments(spark, t["dim_locations"], t["dim_services"], scale_of(t))


def generate_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_purchase_orders(spark, t["dim_locations"], scale_of(t))


def generate_purchase_order_items(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_purchase_order_items(spark, t["dim_products"], scale_of(t))


def generate_customer_feedback(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_customer_feedback(spark, t["dim_locations"], scale_of(t))


def generate_employee_schedules(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_employee_schedules(spark, t["dim_employees"], scale_of(t))


def generate_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_vehicles(spark, scale_of(_t(spark, root)))


def generate_products(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_products(*generate.product_catalogue(_t(spark, root)["dim_products"]), GenConfig())


def generate_services(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_services(_t(spark, root)["dim_services"])


def generate_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return generate.generate_payments(spark, GenConfig(), t["fact_invoices"].select("invoice_id").distinct().count())


def generate_loyalty_program(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_loyalty_program(spark, scale_of(_t(spark, root)))


# ---- stock, purchasing and service history ----------------------------------------------------

def inventory_balance_by_site(spark: SparkSession, root: str) -> DataFrame:
    return operations.inventory_balance_by_site(_t(spark, root)["fact_inventory_movements"])


def purchase_delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    return operations.purchase_delivery_delays(_t(spark, root)["fact_purchase_orders"])


def vehicle_service_history(spark: SparkSession, root: str) -> DataFrame:
    return operations.vehicle_service_history(_t(spark, root)["fact_work_orders"])


def match_appointments_to_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return operations.match_appointments_to_orders(t["fact_appointments"], t["fact_work_orders"])


def workshop_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return operations.workshop_occupancy(t["fact_work_orders"], t["dim_locations"])


def plan_stock_transfers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return transfers.plan_stock_transfers(t["fact_inventory_movements"], t["dim_products"], t["dim_locations"])


# ---- demand -----------------------------------------------------------------------------------

def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, root)["fact_sales_items"])


def forecast_category_demand(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return forecast.forecast_category_demand(t["fact_sales_items"], t["fact_sales_transactions"], t["dim_products"])


# ---- accounts ---------------------------------------------------------------------------------

def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.product_profitability(t["dim_products"], t["fact_sales_items"], t["fact_work_order_items"])


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.customer_profile(t["dim_customers"], t["dim_vehicles"], t["fact_work_orders"], t["fact_work_order_items"],
                                     t["fact_sales_transactions"], t["fact_sales_items"], t["fact_customer_feedback"])


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.retention_cohorts(t["fact_work_orders"], t["fact_sales_transactions"])
