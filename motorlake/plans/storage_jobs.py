"""Runnable storage jobs over a folder of raw table files (``<root>/<table>.parquet``).

Jobs that write put their output in a fresh folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.custom import custom_table
from motorlake.operators.numbering import dense_rank_index
from motorlake.plans import accounts, loads, mart, warehouse
from motorlake.plans.jobs import scale_of
from motorlake.session import new_run_dir, shared_dir
from motorlake.sources import catalog, layout, readers
from motorlake.sources.readers import TableSet, read_partition
from motorlake.sources.schemas import CORE_TABLES, DIMENSIONS, PARTITION_COLS, PARTITIONED, SCHEMAS
from motorlake.sources.writers import read_csv, write_csv, write_parquet, write_partitioned, write_table

DATABASE = "warehouse"


def _raw(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _database(spark: SparkSession) -> str:
    """The catalog schema of these jobs, created with its folder below the shared folder."""
    catalog.ensure_schema(spark, DATABASE, f"{shared_dir(spark)}/motorlake/catalog/{DATABASE}.db")
    return DATABASE


PARALLEL_TABLES = 4


def _each_table(fn, tables) -> None:
    """Run ``fn(table)`` for independent tables as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        for fut in [pool.submit(fn, t) for t in tables]:
            fut.result()


def stage_tables(spark: SparkSession, root: str, out: str, tables=CORE_TABLES) -> None:
    """Copy raw tables, rows as stored, into one folder per table (dated facts partitioned)."""
    raw = _raw(spark, root)
    _each_table(lambda table: write_table(raw[table], f"{out}/{table}", table), tables)


def load_all(spark: SparkSession, root: str, out: str) -> None:
    """Load the twelve raw tables into ``out``: facts validated and de-duplicated, dimensions likewise."""
    raw = _raw(spark, root)
    _each_table(lambda table: loads.load_table(spark, raw.path(table), table, out), CORE_TABLES)


# ---- build ----------------------------------------------------------------------------------

def catalogues(spark: SparkSession, root: str) -> warehouse.Catalogues:
    raw = _raw(spark, root)
    return warehouse.Catalogues(towns=raw["dim_locations"], services=raw["dim_services"], products=raw["dim_products"])


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Generate all twenty tables at the scale of the stored customers and write them to a new folder."""
    raw = _raw(spark, root)
    return warehouse.build_warehouse(spark, new_run_dir(spark, "warehouse"), scale_of(raw), catalogues(spark, root))


# ---- loads ----------------------------------------------------------------------------------

def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return loads.load_dimensions(spark, {t: raw.path(t) for t in DIMENSIONS}, new_run_dir(spark, "dimensions"),
                                 _database(spark))


def _load(spark: SparkSession, root: str, table: str) -> DataFrame:
    raw = _raw(spark, root)
    return loads.load_table(spark, raw.path(table), table, new_run_dir(spark, "load")).loaded


def load_work_orders(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_work_orders")


def load_work_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_work_order_items")


def load_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_sales_transactions")


def load_sales_items(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_sales_items")


def load_invoices(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_invoices")


def load_customer_feedback(spark: SparkSession, root: str) -> DataFrame:
    return _load(spark, root, "fact_customer_feedback")


def load_supporting_tables(spark: SparkSession, root: str) -> DataFrame:
    """Payments, stock movements, appointments and purchase orders as catalog tables; written, repeated and rejected rows."""
    raw = _raw(spark, root)
    tables = ("fact_payments", "fact_inventory_movements", "fact_appointments", "fact_purchase_orders")
    return loads.load_facts(spark, {t: raw.path(t) for t in tables}, new_run_dir(spark, "supporting"), _database(spark))


def invoice_settlement(spark: SparkSession, root: str) -> DataFrame:
    """Settlement of every invoice; payments without an invoice go to a table of their own in the catalog."""
    raw = _raw(spark, root)
    strays = accounts.payments_without_invoice(raw["fact_payments"], raw["fact_invoices"])
    catalog.create_table_as(spark, strays, f"{_database(spark)}.payments_without_invoice")
    return accounts.invoice_settlement(raw["fact_invoices"], raw["fact_payments"])


def reconcile_billing(spark: SparkSession, root: str) -> DataFrame:
    """Value and invoices of every order and sale; invoices without either go to a table of their own in the catalog."""
    raw = _raw(spark, root)
    orders, sales, invoices = raw["fact_work_orders"], raw["fact_sales_transactions"], raw["fact_invoices"]
    catalog.create_table_as(spark, accounts.invoices_without_source(invoices, orders, sales), f"{_database(spark)}.invoices_without_source")
    return accounts.reconcile_billing(orders, raw["fact_work_order_items"], sales, raw["fact_sales_items"], invoices)


def build_revenue_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store all revenue lines by rok, miesiac; lines without a sale or order go to a table of their own in the catalog."""
    raw = _raw(spark, root)
    sources = [raw[t] for t in ("fact_sales_transactions", "fact_sales_items", "fact_work_orders", "fact_work_order_items")]
    lines = mart.revenue_lines(*sources, *(raw[t] for t in ("dim_locations", "dim_customers", "dim_products", "dim_services")))
    missing = f"{new_run_dir(spark, 'revenue')}/missing_sources"
    write_parquet(mart.missing_sources(*sources), missing)
    strays = mart.lines_without_source(sources[1], sources[3], spark.read.parquet(missing))
    catalog.create_table_as(spark, strays, f"{_database(spark)}.revenue_lines_without_source")
    stored = catalog.create_table_as(spark, lines, f"{_database(spark)}.revenue_lines", PARTITION_COLS)
    return stored.select(*lines.columns)


# ---- catalog and layouts --------------------------------------------------------------------

def create_partitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy the stored work orders into the catalog table ``warehouse.fact_work_orders`` by rok, miesiac."""
    table = "fact_work_orders"
    df = _raw(spark, root)[table]
    out = catalog.create_table_as(spark, df, f"{_database(spark)}.{table}", partition_by=PARTITION_COLS)
    return out.select(*SCHEMAS[table].fieldNames())


def register_external_tables(spark: SparkSession, root: str) -> DataFrame:
    """Declare catalog tables over the twelve table folders; rows visible and partitions per table."""
    out = new_run_dir(spark, "external")
    stage_tables(spark, root, out)
    _database(spark)
    rows = []
    for table in CORE_TABLES:
        parts = PARTITION_COLS if table in PARTITIONED else ()
        t = catalog.register_external(spark, f"{DATABASE}.{table}", f"{out}/{table}", SCHEMAS[table], parts)
        rows.append((table, t.count(), catalog.partition_count(spark, f"{DATABASE}.{table}")))
    return spark.createDataFrame(rows, "tabela string, wiersze bigint, partycje bigint")


def read_month_partition(spark: SparkSession, root: str, year: int = 2023, month: int = 11) -> DataFrame:
    """Shop sales of one year-month, read from the partitioned layout (only that folder is listed)."""
    table = "fact_sales_transactions"
    out = f"{new_run_dir(spark, 'partitioned')}/{table}"
    write_table(_raw(spark, root)[table], out, table)
    return read_partition(spark, out, table, year, month)


def zorder_work_orders(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the work-order table clustered on (location_id, customer_id) and swap the catalog to it."""
    table = "fact_work_orders"
    base = new_run_dir(spark, "zorder")
    name = f"{_database(spark)}.{table}"
    current = catalog.create_table_as(spark, _raw(spark, root)[table], name, PARTITION_COLS, f"{base}/{table}")
    layout.zorder_rewrite(current, f"{base}/{table}__zorder")
    swapped = catalog.swap_location(spark, name, f"{base}/{table}__zorder", SCHEMAS[table], PARTITION_COLS)
    return swapped.select(*SCHEMAS[table].fieldNames())


def sql_on_files(spark: SparkSession, root: str, query: str = "SELECT * FROM {table}", table: str = "dim_locations") -> DataFrame:
    """Run SQL straight on a stored table's files; ``{table}`` in the query stands for their path."""
    return readers.sql_on_files(spark, f"{root}/{table}.parquet", query)


def inspections(spark: SparkSession, root: str, slice_rows: int = 200_000) -> DataFrame:
    """A table of yearly inspections, one per stored vehicle, made slice by slice by a callback and stored by month."""
    vehicles = dense_rank_index(_raw(spark, root)["dim_vehicles"].select("vehicle_id").distinct(), "vehicle_id", "position")
    total = vehicles.count()

    def make(rows: int, offset: int) -> pd.DataFrame:
        number = np.arange(offset + 1, offset + rows + 1)
        day = pd.Timestamp("2024-01-01") + pd.to_timedelta(number % 366, unit="D")
        return pd.DataFrame({"inspection_id": number, "inspection_code": [f"INS-{i:08d}" for i in number], "data_przegladu": day.date,
                             "rok": day.year.astype("int32"), "miesiac": day.month.astype("int32")})

    columns = ["inspection_id", "vehicle_id", "inspection_code", "data_przegladu", "rok", "miesiac"]
    schema = "inspection_id long, inspection_code string, data_przegladu date, rok int, miesiac int"
    stored = custom_table(spark, f"{_database(spark)}.fact_inspections", total, schema, make, slice_rows, PARTITION_COLS,
                          finish=lambda rows: rows.join(vehicles, F.col("inspection_id") == F.col("position") + 1).select(*columns))
    return stored.select(*columns)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Feedback exported as headed CSV and read back with the same options and declared schema."""
    table = "fact_customer_feedback"
    out = f"{new_run_dir(spark, 'csv')}/{table}"
    write_csv(_raw(spark, root)[table], out)
    return read_csv(spark, out, table)


def storage_report(spark: SparkSession, root: str) -> DataFrame:
    """Files and MiB per table folder of a fresh load of the twelve tables."""
    out = new_run_dir(spark, "storage")
    load_all(spark, root, out)
    return layout.storage_report(spark, out)


def size_projection(spark: SparkSession, root: str) -> DataFrame:
    """Total GiB of a fresh load of the twelve tables and its projection to scale 1."""
    out = new_run_dir(spark, "storage")
    load_all(spark, root, out)
    return layout.size_projection(spark, out, scale_of(_raw(spark, root)).scale)
