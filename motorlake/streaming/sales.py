"""Incremental ingestion of shop sales from appended files, and running monthly counts.

Both jobs are Structured Streaming queries over a folder of Parquet files read with the
declared schema.  Each micro-batch is applied with ``foreachBatch`` in an idempotent way:

* new sales are de-duplicated within the batch and anti-joined against the stored rows of
  the year-month partitions the batch touches (partition pruning keeps that read small), so
  a replayed batch after a restart appends nothing twice and late rows land in their own
  month however late they are;
* monthly counts are kept by the stream itself: its state holds the sales and customers seen
  per month and site and the totals so far, so no batch reads earlier sales again.  Only the
  totals that a batch changed are put into the counts table.

Progress is kept in the checkpoint folder, so a stopped query restarts where it left off.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motorlake.sources.readers import if_stored, read_table
from motorlake.sources.schemas import PARTITION_COLS, SCHEMAS, key_of
from motorlake.sources.writers import write_partitioned

TABLE = "fact_sales_transactions"


def sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales files appearing in ``source_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[TABLE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _months_filter(months) -> "F.Column":
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col(PARTITION_COLS[0]) == F.lit(y)) & (F.col(PARTITION_COLS[1]) == F.lit(m)))
    return cond


def append_new_sales(batch: DataFrame, table_path: str) -> list[tuple[int, int]]:
    """Append the batch's sales that are not stored yet; returns the year-months the batch touches."""
    spark = batch.sparkSession
    key = key_of(TABLE)
    rows = batch.dropDuplicates([key]).persist(StorageLevel.MEMORY_AND_DISK)
    months = [(r[0], r[1]) for r in rows.select(*PARTITION_COLS).distinct().collect()]  # at most one per month
    if months:
        stored = if_stored(lambda: read_table(spark, table_path, TABLE))
        if stored is not None:
            seen = stored.where(_months_filter(months)).select(key)
            rows_new = rows.join(seen, key, "left_anti")
        else:
            rows_new = rows
        (rows_new.hint("rebalance", *PARTITION_COLS).write.mode("append")
         .partitionBy(*PARTITION_COLS).parquet(table_path))
    rows.unpersist()
    return months


def monthly_counts(sales: DataFrame) -> DataFrame:
    """Distinct sales and distinct known customers (walk-ins excluded) per year, month and site."""
    known = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    return sales.groupBy("rok", "miesiac", "location_id").agg(
        F.count_distinct("transaction_id").alias("transakcje"),
        F.count_distinct(known).alias("klienci"),
    )


def start_ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream sales files into the partitioned table ``table_path``, each sale once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_new_sales(batch, table_path)

    w = sales_stream(spark, source_dir, max_files_per_trigger).writeStream.foreachBatch(apply)
    w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def running_counts(sales: DataFrame) -> DataFrame:
    """``monthly_counts`` over a stream: every sale and every known customer of a month and site counts when first seen.

    Repeated sales change nothing, and late ones count for their own month however late they are, since the state
    is never dropped.  It grows by one key per sale, so a long-running stream should use the RocksDB state store.
    """
    seen = F.array(F.struct(F.lit("sale").alias("kind"), F.col("transaction_id").alias("id")), F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")))
    first = (sales.select("rok", "miesiac", "location_id", F.explode(seen).alias("seen")).select("rok", "miesiac", "location_id", "seen.*")
             .filter("kind = 'sale' or id <> 0").dropDuplicates(["rok", "miesiac", "location_id", "kind", "id"]))
    return first.groupBy("rok", "miesiac", "location_id").agg(F.count_if(F.col("kind") == "sale").alias("transakcje"), F.count_if(F.col("kind") == "customer").alias("klienci"))


def put_counts(changed: DataFrame, counts_path: str) -> None:
    """Replace the counts of the (month, site) groups in ``changed``; doing it again changes nothing."""
    spark = changed.sparkSession
    changed = changed.checkpoint()  # the groups of one batch: at most one row per month and site
    months = [(r[0], r[1]) for r in changed.select(*PARTITION_COLS).distinct().collect()]
    if not months:
        return
    stored = if_stored(lambda: read_counts(spark, counts_path))
    if stored is not None:
        others = stored.where(_months_filter(months)).join(changed, [*PARTITION_COLS, "location_id"], "left_anti")
        changed = changed.unionByName(others).checkpoint()  # the write must not read the files that it replaces
    write_partitioned(changed, counts_path, only_partitions_present=True)


def start_monthly_counts(spark: SparkSession, source_dir: str, counts_path: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream sales files and keep the counts table ``counts_path`` (by rok, miesiac) up to date per batch."""
    counts = running_counts(sales_stream(spark, source_dir, max_files_per_trigger))
    w = counts.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: put_counts(batch, counts_path))
    w = w.option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema(
        "location_id bigint, transakcje bigint, klienci bigint, rok int, miesiac int"
    ).parquet(counts_path).select("rok", "miesiac", "location_id", "transakcje", "klienci")
