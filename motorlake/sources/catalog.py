"""Catalog tables: managed copies, external tables over existing folders, partition recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorlake.sources.schemas import PARTITION_COLS


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_schema(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog schema if missing, optionally with its folder on shared storage."""
    where = "" if location is None else " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{where}")


def create_table_as(spark: SparkSession, df: DataFrame, name: str, partition_by=(), path: str | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Copy ``df`` into a catalog table (replacing any earlier one), optionally partitioned.

    With ``path`` the table's files live there (shared storage); otherwise in the warehouse.
    Returns the table read back through the catalog.
    """
    if "." in name:
        ensure_schema(spark, name.split(".")[0])
    w = df.write.mode("overwrite").format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return spark.table(name)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external(spark: SparkSession, name: str, path: str, schema: StructType, partition_by=()) -> DataFrame:
    """Declare a table over existing Parquet files without copying them; recover partitions.

    Returns the table read through the catalog.
    """
    if "." in name:
        ensure_schema(spark, name.split(".")[0])
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_q(name)} ({_ddl(schema)}) USING parquet{part} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def partition_count(spark: SparkSession, name: str) -> int:
    """Number of registered partitions (0 for an unpartitioned table)."""
    cols = [c for c in spark.catalog.listColumns(name) if c.isPartition]
    if not cols:
        return 0
    return spark.sql(f"SHOW PARTITIONS {_q(name)}").count()


def swap_location(spark: SparkSession, name: str, path: str, schema: StructType, partition_by=PARTITION_COLS) -> DataFrame:
    """Point a catalog table at another folder.

    Partition entries carry their own locations, so the table is re-declared over the new
    folder and its partitions recovered; the old files are left as they are.
    """
    return register_external(spark, name, path, schema, partition_by)


def read_through_catalog(spark: SparkSession, name: str, columns) -> DataFrame:
    return spark.table(name).select(*[F.col(f"`{c}`") for c in columns])
