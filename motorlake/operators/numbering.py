"""Running totals and gap-free numbering without a single-partition window.

A window ordered over a whole table runs in one task.  These operators split the order key
into fixed-size buckets instead: a window per bucket (bounded by ``bucket_size`` rows when
the order key is unique) plus a running total over the per-bucket summaries (one row per
bucket, so ``bucket_size`` times smaller than the input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.rules import idiv
from motorlake.operators.joins import maybe_broadcast

DEFAULT_BUCKET = 1 << 20


def exclusive_prefix(df: DataFrame, order_col: str, value_col: str, how: str, out: str,
                     bucket_size: int = DEFAULT_BUCKET, small: bool | None = None) -> DataFrame:
    """Add ``out``: the sum or max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer key.  Rows before the first one get NULL for max
    and 0 for sum.  ``small=True`` states that ``df`` is known to be small (its per-bucket
    summary is then broadcast without a size check).
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    b = "__bucket"
    d = df.withColumn(b, idiv(F.col(order_col), F.lit(bucket_size)))
    per_bucket = d.groupBy(b).agg(agg(value_col).alias("__bv"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(b, agg("__bv").over(before).alias("__carry"))
    inner_w = Window.partitionBy(b).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__inner", agg(value_col).over(inner_w)).join(maybe_broadcast(carry, small), b)
    if how == "sum":
        val = F.coalesce(F.col("__inner"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    else:
        val = F.greatest(F.col("__inner"), F.col("__carry"))
    return d.withColumn(out, val).drop(b, "__inner", "__carry")


def fan_out(parents: DataFrame, parent_key: str, count_col: str, child_key: str = "child_id",
            position: str = "nr", bucket_size: int = DEFAULT_BUCKET, small: bool | None = None) -> DataFrame:
    """One row per child: ``count_col`` children per parent (none for 0, NULL or negative).

    Children are numbered ``1..n`` within the parent (``position``) and gap-free across all
    parents in (parent key, position) order (``child_key``).
    """
    n = F.when(F.col(count_col) > 0, F.col(count_col)).otherwise(F.lit(0)).cast("long")
    p = parents.select(F.col(parent_key), n.alias("__n"))
    p = exclusive_prefix(p, parent_key, "__n", "sum", "__offset", bucket_size, small)
    seq = F.when(F.col("__n") > 0, F.sequence(F.lit(1), F.col("__n").cast("int")))
    return p.select(
        parent_key, "__offset", F.explode(seq).alias(position)
    ).select(
        (F.col("__offset") + F.col(position)).cast("long").alias(child_key),
        parent_key,
        F.col(position).cast("int").alias(position),
    )


def dense_rank_index(df: DataFrame, key: str, out: str = "idx", bucket_size: int = DEFAULT_BUCKET,
                     small: bool | None = None) -> DataFrame:
    """Index rows ``0..n-1`` in ascending order of a unique integer key (gap-free)."""
    one = df.withColumn("__one", F.lit(1))
    return exclusive_prefix(one, key, "__one", "sum", out, bucket_size, small).drop("__one")
