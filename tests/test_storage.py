"""Storage: CSV round trips, partition pruning, Z-order file ranges, file reports, loads, merge, resume."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from motorlake.config import GenConfig
from motorlake.plans import storage_jobs, warehouse
from motorlake.sources import catalog
from motorlake.sources.readers import TableSet, read_partition, read_table
from motorlake.sources.schemas import SCHEMAS
from motorlake.sources.writers import read_csv, write_csv, write_partitioned, write_table


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(df.collect(), key=repr)


def test_csv_round_trip_keeps_nulls_empties_and_text(spark, odd_dir):
    src = TableSet(spark, odd_dir)["fact_customer_feedback"]
    # made-up comments for the test: quotes, commas, line breaks, emoji, spaces and a long text
    extra = spark.createDataFrame(
        [(10**9 + i, 1, 1, 1, None, 5, txt, "cena", "email") for i, txt in enumerate(
            ['', None, 'a, "b"\nc', '  spaced  ', 'zażółć 🚗', 'x' * 5000, '\\N literal', '\\N', '\\', '\\\\N'])],
        SCHEMAS["fact_customer_feedback"])
    df = src.unionByName(extra)
    out = os.path.join(_tmp(), "fb")
    write_csv(df, out)
    back = read_csv(spark, out, "fact_customer_feedback")
    assert _rows(back) == _rows(df)
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().startswith("feedback_id,")


def test_partitioned_layout_prunes_to_one_month(spark, sf001):
    table = "fact_sales_transactions"
    out = os.path.join(_tmp(), table)
    src = TableSet(spark, sf001)[table]
    write_table(src, out, table)
    part = read_partition(spark, out, table, 2023, 11)
    plan = part._jdf.queryExecution().executedPlan().toString()
    pruning = plan[plan.index("PartitionFilters"):].split("]", 1)[0]
    assert "(rok#" in pruning and "= 2023)" in pruning and "= 11)" in pruning
    assert _rows(part) == _rows(src.where((F.col("rok") == 2023) & (F.col("miesiac") == 11)))


def test_zorder_lets_each_key_skip_half_of_the_files(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    src = TableSet(spark, root)["fact_work_orders"]
    assert _rows(storage_jobs.zorder_work_orders(spark, root)) == _rows(src)
    rows = spark.table("warehouse.fact_work_orders").select("rok", "miesiac", "location_id", "customer_id", F.input_file_name().alias("file"))
    for key in ("location_id", "customer_id"):
        files = rows.groupBy("rok", "miesiac", "file").agg(F.min(key).alias("lo"), F.max(key).alias("hi")).toPandas()
        for _, month in files.groupby(["rok", "miesiac"]):
            met = max(((month.lo <= v) & (v <= month.hi)).sum() for v in {*month.lo, *month.hi})
            assert len(month) >= 8 and met <= len(month) / 2, (key, met, len(month))


def test_copied_catalog_table_is_managed(spark, sf0001):
    storage_jobs.create_partitioned_table(spark, sf0001)
    facts = {r[0]: r[1] for r in spark.sql("DESCRIBE EXTENDED warehouse.fact_work_orders").collect()}
    assert facts["Type"] == "MANAGED"


def test_build_replaces_rows_of_other_settings_and_lost_files(spark, sf0001):
    t, root, tables = TableSet(spark, sf0001), os.path.join(_tmp(), "build"), ("dim_customers", "dim_locations", "fact_payments")
    cat = warehouse.Catalogues(t["dim_locations"], t["dim_services"], t["dim_products"])
    first, second = GenConfig(scale=0.0002), GenConfig(scale=0.0002, seed=7)
    warehouse.resume_build(spark, root, first, cat, tables)
    again = {r.tabela: r.stan for r in warehouse.resume_build(spark, root, second, cat, tables).collect()}
    assert again["dim_customers"] == again["fact_payments"] == "rebuilt"
    want = _rows(warehouse.table_builders(spark, second, cat, root)["fact_payments"]())
    assert _rows(read_table(spark, f"{root}/fact_payments", "fact_payments")) == want
    shutil.rmtree(os.path.join(root, "fact_payments", "rok=2022"))
    last = {r.tabela: r.stan for r in warehouse.resume_build(spark, root, second, cat, tables).collect()}
    assert last == {"dim_customers": "kept", "dim_locations": "kept", "fact_payments": "rebuilt"}
    assert _rows(read_table(spark, f"{root}/fact_payments", "fact_payments")) == want


def test_register_external_table_sees_all_partitions(spark, sf0001):
    root = _tmp()
    name = "fact_work_orders"
    src = TableSet(spark, sf0001)[name]
    write_table(src, os.path.join(root, name), name)
    t = catalog.register_external(spark, "test_ext.wo", os.path.join(root, name), SCHEMAS[name], ("rok", "miesiac"))
    assert t.count() == src.count()
    assert catalog.partition_count(spark, "test_ext.wo") == src.select("rok", "miesiac").distinct().count()


def test_resume_completes_an_interrupted_build(spark, sf001):
    t = TableSet(spark, sf001)
    cat = warehouse.Catalogues(t["dim_locations"], t["dim_services"], t["dim_products"])
    cfg = GenConfig(scale=0.0002)
    tables = ("dim_locations", "dim_employees", "dim_services", "dim_products", "fact_work_orders", "fact_payments")
    full = _tmp()
    warehouse.resume_build(spark, full, cfg, cat, tables).collect()
    part = _tmp()
    warehouse.resume_build(spark, part, cfg, cat, tables[:4]).collect()
    builders = warehouse.table_builders(spark, cfg, cat, part)
    write_partitioned(builders["fact_work_orders"]().where(F.col("rok") <= 2021), f"{part}/fact_work_orders")
    write_partitioned(builders["fact_payments"]().where(F.col("rok") == 2020), f"{part}/fact_payments")
    status = {r.tabela: (r.wiersze, r.stan) for r in warehouse.resume_build(spark, part, cfg, cat, tables).collect()}
    assert status["dim_locations"][1] == "kept" and status["fact_work_orders"][1] == "rebuilt"
    for name in ("fact_work_orders", "fact_payments"):
        assert _rows(read_table(spark, f"{part}/{name}", name)) == _rows(read_table(spark, f"{full}/{name}", name))
    rerun = warehouse.resume_build(spark, part, cfg, cat, tables).collect()
    assert all(r.stan == "kept" for r in rerun)
    assert {r.tabela: r.wiersze for r in rerun} == {k: v[0] for k, v in status.items()}


def test_generated_rows_are_stored_as_they_are_split(spark, sf0001):
    t, root, cfg = TableSet(spark, sf0001), _tmp(), GenConfig(scale=0.01, rows_per_partition=1000)
    cat = warehouse.Catalogues(t["dim_locations"], t["dim_services"], t["dim_products"])
    warehouse.resume_build(spark, root, cfg, cat, ("fact_loyalty_program",))
    files = spark.read.parquet(f"{root}/fact_loyalty_program").groupBy(F.input_file_name()).agg(F.min("loyalty_id"), F.count("*"))
    assert sorted(r[1:] for r in files.collect()) == [(first, 1000) for first in range(1, 5000, 1000)]


def test_csv_build_round_trips_and_rejects_unknown_formats(spark, sf0001):
    t = TableSet(spark, sf0001)
    cat = warehouse.Catalogues(t["dim_locations"], t["dim_services"], t["dim_products"])
    cfg = GenConfig(scale=0.0001)
    tables = ("dim_locations", "dim_services", "dim_products", "dim_employees", "fact_work_orders")
    root = _tmp()
    first = {r.tabela: r.wiersze for r in warehouse.resume_build(spark, root, cfg, cat, tables, fmt="csv").collect()}
    assert first["fact_work_orders"] == cfg.rows("fact_work_orders")
    back = read_csv(spark, f"{root}/fact_work_orders", "fact_work_orders")
    expected = warehouse.table_builders(spark, cfg, cat, root, "csv")["fact_work_orders"]()
    assert _rows(back) == _rows(expected)
    with pytest.raises(ValueError):
        warehouse.complete_table(spark, root, "dim_services", t["dim_services"], fmt="orc")


def test_sql_on_files_reads_a_parquet_path(spark, sf0001):
    from motorlake.sources.readers import sql_on_files

    path = os.path.join(sf0001, "fact_work_orders.parquet")
    got = sql_on_files(spark, path, "SELECT COUNT(*) AS n, COUNT(DISTINCT work_order_id) AS k FROM {table}").first()
    src = TableSet(spark, sf0001)["fact_work_orders"]
    assert (got.n, got.k) == (src.count(), src.select("work_order_id").distinct().count())
