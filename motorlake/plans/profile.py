"""A profile of every column of the warehouse: missing values, different values and range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

# Sketches with 2^14 registers miss the number of different values by 0.8 % on average.
SKETCH_BITS = 14
# Tasks hand their sketches to this many others first, so that no single task merges those of all.
GROUPS = 64


def _range_of(column: Column, kind: DataType) -> Column | None:
    """The values whose smallest and largest are reported, or None for a type without a range."""
    if isinstance(kind, NumericType):
        number = column.cast("double")
        return F.when(~F.isnan(number), number)
    return column.cast("date") if isinstance(kind, (DateType, TimestampType, TimestampNTZType)) else None


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs, empty texts, different values and the range of numbers or days.

    The table is read once for all its columns.  Different values are counted by sketches of their hashes, so
    that every type, '' included, counts alike; numbers from a few thousand on are estimates.
    """
    first, merged, rows = [F.count("*").alias("n")], [F.coalesce(F.sum("n"), F.lit(0)).alias("n")], []
    for at, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        values = _range_of(column, field.dataType)
        text = isinstance(field.dataType, StringType)
        first += [F.count(column).alias(f"filled{at}"), F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS).alias(f"sketch{at}")]
        merged += [F.coalesce(F.sum(f"filled{at}"), F.lit(0)).alias(f"filled{at}"), F.hll_union_agg(f"sketch{at}").alias(f"sketch{at}")]
        if text:
            first.append(F.count_if(column == "").alias(f"empty{at}"))
            merged.append(F.coalesce(F.sum(f"empty{at}"), F.lit(0)).alias(f"empty{at}"))
        if values is not None:
            first += [F.min(values).alias(f"least{at}"), F.max(values).alias(f"most{at}")]
            merged += [F.min(f"least{at}").alias(f"least{at}"), F.max(f"most{at}").alias(f"most{at}")]
        number, day = (values is not None and isinstance(field.dataType, NumericType)), (values is not None and not isinstance(field.dataType, NumericType))
        least, most = F.col(f"least{at}"), F.col(f"most{at}")
        rows.append(F.struct(
            F.lit(field.name).alias("kolumna"), F.col("n").alias("wiersze"), (F.col("n") - F.col(f"filled{at}")).alias("brak"),
            (F.col(f"empty{at}") if text else F.lit(0)).cast("bigint").alias("puste"), F.coalesce(F.hll_sketch_estimate(f"sketch{at}"), F.lit(0)).alias("rozne"),
            (least if number else F.lit(None)).cast("double").alias("min_liczba"), (most if number else F.lit(None)).cast("double").alias("max_liczba"),
            (least if day else F.lit(None)).cast("date").alias("min_data"), (most if day else F.lit(None)).cast("date").alias("max_data")))
    sketches = df.withColumn("_group", F.spark_partition_id() % GROUPS).groupBy("_group").agg(*first)
    return sketches.agg(*merged).select(F.explode(F.array(*rows)).alias("row")).select(F.lit(table).alias("tabela"), "row.*")
