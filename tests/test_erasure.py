"""Erasing customers from stored tables; all names and remarks are made up for the test."""

from __future__ import annotations

import pathlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from motorlake.plans.erasure import PERSONAL, erase_customers
from motorlake.plans.storage_jobs import stage_tables
from motorlake.session import shared_dir
from motorlake.sources.readers import TableSet


def _files(root):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*.parquet")}


def test_erased_data_is_in_no_file_and_all_else_stays(spark, odd_dir, tmp_path):
    raw, out = TableSet(spark, odd_dir), str(tmp_path)
    stage_tables(spark, odd_dir, out, tuple(PERSONAL))
    asked = raw["dim_customers"].filter("customer_id % 10 = 0").select("customer_id")
    ids = {r.customer_id for r in asked.collect()}
    first = {r.tabela: tuple(r)[1:] for r in erase_customers(spark, out, asked).collect()}
    for table, columns in PERSONAL.items():
        before = raw[table]
        expected = before.withColumns({c: F.when(~F.coalesce(F.col("customer_id").isin(ids), F.lit(False)), F.col(c)) for c in columns})
        stored = TableSet(spark, out, "")[table]
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
        rows, erased, empty = first[table]
        assert rows == before.count() and 0 < erased <= empty and erased == before.filter(F.col("customer_id").isin(ids)).count()
    for path in [*_files(out), *_files(f"{shared_dir(spark)}/motorlake")]:
        if path.parts[-2].startswith("erasure-"):
            assert pq.read_metadata(path).num_rows == 0
    files = _files(out)
    again = {r.tabela: tuple(r)[1:] for r in erase_customers(spark, out, asked).collect()}
    assert again == first and _files(out) == files


def test_only_months_of_the_customer_are_written_anew(spark, odd_dir, tmp_path):
    stage_tables(spark, odd_dir, str(tmp_path), tuple(PERSONAL))
    orders = TableSet(spark, str(tmp_path), "")["fact_work_orders"].filter("uwagi_klienta is not null")
    customer = orders.groupBy("customer_id").count().orderBy("count", "customer_id").first().customer_id
    months = {f"miesiac={r.miesiac}" + str(r.rok) for r in orders.filter(F.col("customer_id") == customer).collect()}
    before = _files(tmp_path / "fact_work_orders")
    erase_customers(spark, str(tmp_path), spark.createDataFrame([(customer,), (customer,), (None,)], "customer_id long"))
    gone = before.keys() - _files(tmp_path / "fact_work_orders").keys()
    assert {p.parts[-2] + p.parts[-3].removeprefix("rok=") for p in gone} == months
