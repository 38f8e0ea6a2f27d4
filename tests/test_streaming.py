"""Streaming ingestion and running counts over files that arrive in waves (files built here)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from motorlake.sources.readers import TableSet, read_table
from motorlake.streaming import sales


def _waves(spark, root, inbox):
    rows = TableSet(spark, root)["fact_sales_transactions"]
    mid = rows.select(F.max("transaction_id")).first()[0] // 2
    return [rows.where(F.col("transaction_id") <= mid), rows.where(F.col("transaction_id") > mid)], rows


def test_ingest_each_sale_once_across_restarts(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, table, ckpt = f"{base}/inbox", f"{base}/t", f"{base}/ck"
    waves, rows = _waves(spark, odd_dir, inbox)
    for w in waves:
        w.repartition(3).write.mode("append").parquet(inbox)
        sales.start_ingest(spark, inbox, table, ckpt, max_files_per_trigger=2).awaitTermination()
    sales.start_ingest(spark, inbox, table, ckpt).awaitTermination()
    got = read_table(spark, table, "fact_sales_transactions")
    want = rows.dropDuplicates(["transaction_id"])
    assert got.count() == want.count() == got.select("transaction_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_running_counts_equal_batch_counts(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, counts, ckpt = f"{base}/inbox", f"{base}/c", f"{base}/ck"
    waves, rows = _waves(spark, odd_dir, inbox)
    for w in waves:
        w.repartition(3).write.mode("append").parquet(inbox)
        sales.start_monthly_counts(spark, inbox, counts, ckpt, max_files_per_trigger=2).awaitTermination()
    sales.start_monthly_counts(spark, inbox, counts, ckpt).awaitTermination()  # a restart without new files
    got = sorted(sales.read_counts(spark, counts).collect())
    want = sorted(sales.monthly_counts(rows.dropDuplicates(["transaction_id"]))
                  .select("rok", "miesiac", "location_id", "transakcje", "klienci").collect())
    assert got == want
