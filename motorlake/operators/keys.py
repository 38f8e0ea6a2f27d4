"""Foreign-key assignment: drawing parent keys for generated rows.

Parents are never collected to the driver.  A pool of eligible parents is indexed
``0..n-1`` and each child picks ``hash mod n``, then finds its parent with an equi-join on
the index -- a broadcast join when the pool is small (size checked), a shuffle join
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.sampling import uniform_index, uniform_int
from motorlake.operators.joins import maybe_broadcast
from motorlake.operators.numbering import dense_rank_index


def fk_dense(key, parent_rows: int, tag: str, seed: int = 42) -> Column:
    """Uniform parent id in ``1..parent_rows`` for parents with dense keys; needs no join."""
    if parent_rows < 1:
        raise ValueError(f"parent table is empty ({tag})")
    return uniform_int(key, 1, parent_rows, tag, seed)


def fk_subset(df: DataFrame, key: str, pool: DataFrame, pool_key: str, out: str, tag: str,
              seed: int = 42, small: bool | None = None) -> DataFrame:
    """Add ``out``: a uniform id from ``pool`` (a filtered parent table, e.g. workshop sites only).

    ``small=True`` states that the pool is known to be small (it is broadcast unchecked);
    ``None`` checks its size.
    """
    indexed = dense_rank_index(pool.select(pool_key).distinct(), pool_key, "__pidx", small=small)
    n = pool.select(pool_key).distinct().select(F.count(F.lit(1))).scalar()
    picked = df.withColumn("__pidx", uniform_index(key, n, tag, seed))
    lookup = maybe_broadcast(indexed.select("__pidx", F.col(pool_key).alias(out)), small)
    return picked.join(lookup, "__pidx", "left").drop("__pidx")


def index_within_group(pool: DataFrame, group: str, member: str, idx: str = "__gidx") -> DataFrame:
    """Number each group's members ``0..n-1`` in ascending member order."""
    w = Window.partitionBy(group).orderBy(member)
    return pool.select(group, member).distinct().withColumn(idx, F.row_number().over(w) - 1)


def fk_correlated(df: DataFrame, key: str, group: str, pool: DataFrame, member: str, out: str,
                  fallback: DataFrame, tag: str, seed: int = 42, small: bool | None = None) -> DataFrame:
    """Add ``out``: a uniform member of the row's own group (e.g. an employee of the row's site).

    ``pool`` has columns ``(group, member)``.  Rows whose group has no member (including
    groups that do not exist) draw uniformly from ``fallback`` (one column, ``member``).
    ``small=True`` states that the pool is known to be small.
    """
    indexed = index_within_group(pool, group, member)
    sizes = indexed.groupBy(group).agg(F.count(F.lit(1)).alias("__gn"))
    fb = dense_rank_index(fallback.select(member).distinct(), member, "__fidx", small=small)
    fb_n = fallback.select(member).distinct().select(F.count(F.lit(1))).scalar()

    d = df.join(maybe_broadcast(sizes, small), group, "left")
    d = d.withColumn("__gidx", uniform_index(key, F.col("__gn"), tag, seed))
    d = d.withColumn("__fidx", uniform_index(key, fb_n, tag + "#fallback", seed))
    d = d.join(maybe_broadcast(indexed.withColumnRenamed(member, "__own"), small), [group, "__gidx"], "left")
    d = d.join(maybe_broadcast(fb.withColumnRenamed(member, "__fb"), small), "__fidx", "left")
    return d.withColumn(out, F.coalesce(F.col("__own"), F.col("__fb"))).drop(
        "__gn", "__gidx", "__fidx", "__own", "__fb"
    )


def fk_polymorphic(kind: Column, targets: dict, absent=None) -> Column:
    """One key column whose parent table depends on a type column: ``{kind_value: id_expr}``."""
    expr = None
    for value, id_expr in targets.items():
        cond = kind == F.lit(value)
        expr = F.when(cond, id_expr) if expr is None else expr.when(cond, id_expr)
    return expr.otherwise(F.lit(absent)) if absent is not None else expr


def group_list(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Ascending list of ``col`` per ``by`` group (for small, bounded groups such as a site's staff)."""
    return df.groupBy(by).agg(F.sort_array(F.collect_list(col)).alias(out))
