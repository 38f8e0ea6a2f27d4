"""User-defined tables: a callback makes each fixed-size slice of a new table on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motorlake.sources.catalog import create_table_as

SLICE_ROWS = 200_000


def custom_rows(spark: SparkSession, total_rows: int, schema: StructType | str, make_rows: Callable[[int, int], pd.DataFrame],
                slice_rows: int = SLICE_ROWS, slices_per_task: int = 1) -> DataFrame:
    """``total_rows`` rows made by ``make_rows(rows, offset)``, which returns rows ``offset + 1 .. offset + rows``.

    Every slice is asked for once, the last one being shorter if need be, whatever task it runs in.  The callback runs
    on executors, and again if one is lost, so it should return the same rows for the same slice.
    """
    if total_rows < 0 or slice_rows < 1:
        raise ValueError("total_rows must be >= 0 and slice_rows >= 1")
    slices = -(-total_rows // slice_rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for offset in (frame["id"] * slice_rows).tolist():
                yield make_rows(min(slice_rows, total_rows - offset), offset)

    return spark.range(0, slices, 1, max(1, -(-slices // max(1, slices_per_task)))).mapInPandas(run, schema)


def custom_table(spark: SparkSession, table: str, total_rows: int, schema: StructType | str, make_rows: Callable[[int, int], pd.DataFrame],
                 slice_rows: int = SLICE_ROWS, partition_by: Sequence[str] = (), finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Store ``custom_rows`` as the catalog table ``table``, replacing an earlier one of that name, and read it back.

    ``finish`` may add what a callback cannot know, such as keys of another table, before the rows are written.
    """
    return create_table_as(spark, finish(custom_rows(spark, total_rows, schema, make_rows, slice_rows)), table, partition_by=partition_by)
