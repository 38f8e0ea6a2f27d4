"""Erasing the personal data of customers from stored tables, while the business figures stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.joins import maybe_broadcast
from motorlake.session import new_run_dir
from motorlake.sources.readers import read_table
from motorlake.sources.schemas import PARTITION_COLS, PARTITIONED
from motorlake.sources.writers import write_parquet, write_partitioned

# Columns that hold personal data or free text of a customer.
PERSONAL = {
    "dim_customers": ("imie", "nazwisko", "nazwa_firmy", "nip", "email", "telefon", "kod_pocztowy"),
    "dim_vehicles": ("vin", "nr_rejestracyjny"),
    "fact_work_orders": ("uwagi_klienta",),
    "fact_appointments": ("uwagi",),
    "fact_customer_feedback": ("komentarz",),
}


def _marked(table: DataFrame, customers: DataFrame) -> DataFrame:
    """The table's rows with ``_asked``: whether their customer is one of ``customers``."""
    asked = customers.select("customer_id").distinct().withColumn("_asked", F.lit(True))
    return table.join(maybe_broadcast(asked), "customer_id", "left").withColumn("_asked", F.coalesce("_asked", F.lit(False)))


def erase_from_table(spark: SparkSession, path: str, table: str, customers: DataFrame) -> None:
    """Set the personal columns of these customers' rows to NULL in the files at ``path``.

    Of a partitioned table only the months that still hold such data are written anew, each replaced when its new
    files are complete.  Other tables are first written whole beside the old files, and that copy is emptied afterwards:
    if the run ends in between, running it again needs the copy put back.  Without anything to erase nothing is written.
    """
    columns = PERSONAL[table]
    stored = read_table(spark, path, table)
    to_erase = _marked(stored, customers).filter(F.col("_asked") & F.coalesce(*columns, F.lit(None)).isNotNull())

    def erased(rows: DataFrame) -> DataFrame:
        return _marked(rows, customers).withColumns({c: F.when(~F.col("_asked"), F.col(c)) for c in columns}).select(*stored.columns)

    if table in PARTITIONED:
        months = to_erase.select(*PARTITION_COLS).distinct().collect()  # one row per calendar month at most
        if months:
            touched = reduce(lambda a, b: a | b, (F.col("rok").eqNullSafe(m.rok) & F.col("miesiac").eqNullSafe(m.miesiac) for m in months))
            write_partitioned(erased(stored.filter(touched)), path, only_partitions_present=True)
    elif not to_erase.isEmpty():
        copy = new_run_dir(spark, "erasure")
        write_parquet(erased(stored), copy)
        write_parquet(read_table(spark, copy, table), path)
        write_parquet(stored.sparkSession.createDataFrame([], stored.schema), copy)


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Erase these customers from the table folders below ``root``; rows, rows of theirs and rows without such data per table.

    ``customers`` has a column ``customer_id`` and must not read the tables under ``root``, whose files are replaced.
    """
    reports = []
    for table, columns in PERSONAL.items():
        erase_from_table(spark, f"{root}/{table}", table, customers)
        reports.append(_marked(read_table(spark, f"{root}/{table}", table), customers).agg(
            F.lit(table).alias("tabela"), F.count("*").alias("wiersze"), F.count_if("_asked").alias("usuniete"),
            F.count_if(F.coalesce(*columns, F.lit(None)).isNull()).alias("bez_danych")))
    return reduce(DataFrame.union, reports)
