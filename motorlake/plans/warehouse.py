"""Building the whole twenty-table warehouse, and resuming an interrupted build.

Every generated table is a pure function of the config, so an interrupted build can be
completed by comparing what is stored with what the generator would produce: per table (or
per year-month partition) the row count and a key checksum.  Only tables or partitions whose
figures differ are rewritten; a manifest row per finished table records its row count.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.config import GenConfig
from motorlake.plans import generate as g
from motorlake.sources.readers import if_stored, read_table
from motorlake.sources.schemas import ALL_TABLES, PARTITION_COLS, PARTITIONED, SCHEMAS
from motorlake.sources.writers import SUPPORTED_FORMATS, read_csv, write_csv, write_parquet, write_partitioned

MANIFEST = "_manifest"

# Build order: each wave reads only tables of earlier waves.
BUILD_WAVES = (
    ("dim_locations", "dim_services", "dim_products", "dim_vehicles"),
    ("dim_employees", "dim_customers", "dim_suppliers"),
    tuple(t for t in ALL_TABLES if t.startswith("fact_")),
)


@dataclass(frozen=True)
class Catalogues:
    """Fixed inputs of a build: the town list, the service catalogue and a product table to take base products from."""

    towns: DataFrame
    services: DataFrame
    products: DataFrame


def table_builders(spark: SparkSession, cfg: GenConfig, cat: Catalogues, root: str, fmt: str = "parquet"):
    """``{table: () -> DataFrame}`` in build order.

    Facts read their parent dimensions back from ``root`` (already written earlier in the
    order), which cuts the lineage and keeps every fact plan to a range scan plus broadcasts.
    """
    def stored(name):
        path = f"{root}/{name}"
        return read_csv(spark, path, name) if fmt == "csv" else read_table(spark, path, name)

    base, makers = g.product_catalogue(cat.products)
    return {
        "dim_locations": lambda: g.generate_locations(cat.towns, cfg),
        "dim_employees": lambda: g.generate_employees(stored("dim_locations"), cfg),
        "dim_services": lambda: g.generate_services(cat.services),
        "dim_products": lambda: g.generate_products(base, makers, cfg),
        "dim_customers": lambda: g.generate_customers(spark, stored("dim_locations"), cfg),
        "dim_vehicles": lambda: g.generate_vehicles(spark, cfg),
        "dim_suppliers": lambda: g.generate_suppliers(spark, stored("dim_locations"), cfg),
        "fact_work_orders": lambda: g.generate_work_orders(spark, stored("dim_locations"), stored("dim_employees"), cfg),
        "fact_work_order_items": lambda: g.generate_work_order_items(
            spark, stored("dim_services"), stored("dim_products"), cfg),
        "fact_sales_transactions": lambda: g.generate_sales_transactions(
            spark, stored("dim_locations"), stored("dim_employees"), cfg),
        "fact_sales_items": lambda: g.generate_sales_items(spark, stored("dim_products"), cfg),
        "fact_invoices": lambda: g.generate_invoices(spark, stored("dim_locations"), cfg),
        "fact_payments": lambda: g.generate_payments(spark, cfg),
        "fact_inventory_movements": lambda: g.generate_inventory_movements(
            spark, stored("dim_products"), stored("dim_locations"), cfg),
        "fact_appointments": lambda: g.generate_appointments(spark, stored("dim_locations"), stored("dim_services"), cfg),
        "fact_purchase_orders": lambda: g.generate_purchase_orders(spark, stored("dim_locations"), cfg),
        "fact_purchase_order_items": lambda: g.generate_purchase_order_items(spark, stored("dim_products"), cfg),
        "fact_customer_feedback": lambda: g.generate_customer_feedback(spark, stored("dim_locations"), cfg),
        "fact_loyalty_program": lambda: g.generate_loyalty_program(spark, cfg),
        "fact_employee_schedules": lambda: g.generate_employee_schedules(spark, stored("dim_employees"), cfg),
    }


def _fingerprint(df: DataFrame, table: str, by=()) -> DataFrame:
    """Row count and a sum of row hashes, per ``by`` group (one row when ``by`` is empty)."""
    row = F.xxhash64(*(F.col(c) for c in SCHEMAS[table].fieldNames()))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.sum(row.cast("decimal(38,0)")).alias("__sum"))


def _manifest_entries(spark: SparkSession, root: str, config: str) -> dict[str, int]:
    """Finished tables recorded for this configuration (a missing manifest means none)."""
    stored = if_stored(lambda: spark.read.schema("tabela string, wiersze bigint, config string")
                       .option("recursiveFileLookup", "true").json(f"{root}/{MANIFEST}"))
    return {} if stored is None else {r["tabela"]: r["wiersze"] for r in stored.where(F.col("config") == config).collect()}


def _config_id(cfg: GenConfig, cat: Catalogues, fmt: str) -> str:
    """Every setting of a build and a checksum of each catalogue it draws from."""
    sources = {name: str(df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]) for name, df in vars(cat).items()}
    return json.dumps({"settings": asdict(cfg), "catalogues": sources, "format": fmt}, sort_keys=True, default=str)


def _record(spark: SparkSession, root: str, table: str, rows: int, config: str) -> None:
    """Write one manifest entry as its own small file (a table's entry is replaced on rewrite)."""
    spark.createDataFrame([(table, rows, config)], "tabela string, wiersze bigint, config string") \
        .coalesce(1).write.mode("overwrite").json(f"{root}/{MANIFEST}/{table}")


def _stored_or_none(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame | None:
    return if_stored(lambda: read_csv(spark, path, table) if fmt == "csv" else read_table(spark, path, table))


def complete_table(spark: SparkSession, root: str, table: str, expected: DataFrame,
                   fmt: str = "parquet") -> tuple[int, bool]:
    """Make ``root/table`` equal to ``expected``; returns (stored rows, whether anything was written).

    Partitioned Parquet tables compare per-partition fingerprints and rewrite only differing
    partitions (dynamic partition overwrite); other tables, and every CSV table (one folder of
    part files with ``rok``/``miesiac`` as ordinary columns), are rewritten whole on mismatch.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    path = f"{root}/{table}"
    stored = _stored_or_none(spark, path, table, fmt)
    if fmt == "csv":
        if stored is not None:
            same = _fingerprint(expected, table).join(_fingerprint(stored, table), ["__n", "__sum"], "left_semi").count()
            if same == 1:
                return stored.count(), False
        write_csv(expected, path)
        return read_csv(spark, path, table).count(), True
    if table in PARTITIONED:
        cols = list(PARTITION_COLS)
        want = _fingerprint(expected, table, cols)
        if stored is None:
            write_partitioned(expected, path)
        else:
            have = _fingerprint(stored, table, cols)
            diff = want.join(have, cols, "full_outer").where(
                ~(want["__n"].eqNullSafe(have["__n"]) & want["__sum"].eqNullSafe(have["__sum"]))
            ).select(*cols)
            bad = diff.collect()  # at most one row per year-month
            if not bad:
                return stored.count(), False
            stale_only = {(r[0], r[1]) for r in bad}
            # filter by the collected list, so the write does not read the folder it replaces; one number per
            # month keeps the expression of the date from being repeated for every month
            month = F.coalesce(F.col(cols[0]) * 12 + F.col(cols[1]), F.lit(-1))
            picked = month.isin([-1 if None in part else part[0] * 12 + part[1] for part in stale_only])
            redo = expected.where(picked)
            write_partitioned(redo, path, only_partitions_present=True)
            wanted_parts = {(r[0], r[1]) for r in want.select(*cols).collect()}
            if stale_only - wanted_parts:
                # partitions that should not exist at all: rewrite the table whole
                write_partitioned(expected, path)
        return read_table(spark, path, table).count(), True
    if stored is not None:
        same = _fingerprint(expected, table).join(_fingerprint(stored, table), ["__n", "__sum"], "left_semi").count()
        if same == 1:
            return stored.count(), False
    write_parquet(expected, path, rebalance=False)  # generators split their rows by ``cfg.rows_per_partition``
    return read_table(spark, path, table).count(), True


def resume_build(spark: SparkSession, root: str, cfg: GenConfig, cat: Catalogues, tables=ALL_TABLES,
                 parallel_tables: int = 4, fmt: str = "parquet") -> DataFrame:
    """Complete (or start) a build under ``root``: ``(tabela, wiersze, stan)`` per table.

    A table recorded in the manifest for these settings and catalogues is 'kept' if its files still hold
    the recorded number of rows; any other table is checked against the generator and completed ('rebuilt' when something was
    written, 'kept' when the stored files already matched).  Rerunning reports every table
    'kept' with the same row counts.

    Tables are completed in dependency waves (``BUILD_WAVES``: tables of a wave read only
    tables of earlier waves back from ``root``); within a wave up to ``parallel_tables``
    tables are completed as concurrent Spark jobs, which keeps executors busy between small
    jobs.
    """
    config = _config_id(cfg, cat, fmt)
    done = _manifest_entries(spark, root, config)
    builders = table_builders(spark, cfg, cat, root, fmt)
    status: dict[str, tuple[int, str]] = {}

    def finish(table: str) -> None:
        if table in done:
            stored = _stored_or_none(spark, f"{root}/{table}", table, fmt)
            if stored is not None and stored.count() == done[table]:
                status[table] = (done[table], "kept")
                return
        rows, wrote = complete_table(spark, root, table, builders[table](), fmt)
        _record(spark, root, table, rows, config)
        status[table] = (rows, "rebuilt" if wrote else "kept")

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        for wave in BUILD_WAVES:
            for fut in [pool.submit(finish, t) for t in wave if t in tables]:
                fut.result()
    report = [(t, status[t][0], status[t][1]) for t in tables]
    return spark.createDataFrame(report, "tabela string, wiersze bigint, stan string")


def build_warehouse(spark: SparkSession, root: str, cfg: GenConfig, cat: Catalogues, fmt: str = "parquet") -> DataFrame:
    """Generate and write all twenty tables under ``root`` as Parquet (dated facts by
    ``rok``/``miesiac``) or CSV.

    Returns ``(tabela, wiersze, sciezka)``: rows stored per table and its folder.
    """
    status = resume_build(spark, root, cfg, cat, fmt=fmt)
    return status.select("tabela", "wiersze", F.concat(F.lit(root + "/"), F.col("tabela")).alias("sciezka"))
