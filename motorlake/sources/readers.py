"""Reading warehouse tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.sources.schemas import PARTITION_COLS, SCHEMAS


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table (a Parquet file or a folder, partitioned or not) with its declared schema.

    Declaring the schema keeps types stable (an all-NULL column stays ``bigint``) and skips
    schema inference; columns come back in declared order with ``rok``/``miesiac``
    recovered from folder names where the layout is partitioned.
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f"`{c}`") for c in schema.fieldNames()])


def if_stored(read) -> DataFrame | None:
    """The table that ``read()`` gives, or None if its path does not exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class TableSet:
    """A folder of warehouse tables.

    ``suffix`` is ``".parquet"`` for one file per table and ``""`` for one folder per table.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), table)

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)


def read_partition(spark: SparkSession, path: str, table: str, year: int, month: int) -> DataFrame:
    """Rows of one ``rok``/``miesiac`` partition; the filter on partition columns prunes folders."""
    df = read_table(spark, path, table)
    return df.where((F.col(PARTITION_COLS[0]) == year) & (F.col(PARTITION_COLS[1]) == month))


def sql_on_files(spark: SparkSession, path: str, query: str = "SELECT * FROM {table}") -> DataFrame:
    """Run SQL straight on a Parquet path, which ``{table}`` stands for; nothing is declared or copied."""
    escaped = path.replace("`", "``")
    return spark.sql(query.replace("{table}", f"parquet.`{escaped}`"))
