"""Writing tables: plain Parquet, Parquet partitioned by year and month, and CSV.

Every write replaces earlier output at the path (a rerun adds no rows).  Partitioned writes
first rebalance rows on the partition columns, so each task writes few month folders instead
of every task writing a small file into every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.sources.schemas import PARTITION_COLS, SCHEMAS

CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SUPPORTED_FORMATS = ("parquet", "csv")


def write_parquet(df: DataFrame, path: str, max_records_per_file: int | None = None, rebalance: bool = True) -> None:
    """Unpartitioned Parquet, replacing the folder; adaptive execution sizes the output files.

    Without ``rebalance`` rows are not shuffled: every task writes its own, which suits rows that come evenly split.
    """
    w = (df.hint("rebalance") if rebalance else df).write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def write_partitioned(df: DataFrame, path: str, cols=PARTITION_COLS, max_records_per_file: int | None = None,
                      only_partitions_present: bool = False) -> None:
    """Parquet under ``rok=Y/miesiac=M`` folders.

    By default the whole folder is replaced; with ``only_partitions_present`` only the
    partitions that occur in ``df`` are replaced and all others are left untouched.
    """
    w = (
        df.hint("rebalance", *cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_partitions_present else "static")
        .partitionBy(*cols)
    )
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def _texts(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "string"]


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV part files in which NULL, '' and every text survive.

    NULL is written as ``\\N`` and '' as ``""``; a text that starts with a backslash gets a second one, so no
    text looks like NULL.
    """
    marked = {c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df)}
    df.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the table's declared schema."""
    df = spark.read.schema(SCHEMAS[table]).options(**CSV_OPTIONS).csv(path)
    return df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in _texts(df)})


def write_table(df: DataFrame, path: str, table: str, fmt: str = "parquet", partitioned: bool | None = None) -> None:
    """Write a warehouse table in its layout; unknown formats are rejected."""
    from motorlake.sources.schemas import PARTITIONED

    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    if fmt == "csv":
        write_csv(df, path)
        return
    if partitioned if partitioned is not None else table in PARTITIONED:
        write_partitioned(df, path)
    else:
        write_parquet(df, path)
