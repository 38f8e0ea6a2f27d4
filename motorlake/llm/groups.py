"""Helpers for grouped work on corpora: intermediate tables, hot groups and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.session import new_run_dir

# A group is hot when it holds more than one row in so many; there can be no more hot groups than this.
HOT_SHARE = 1000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    Later steps then start from files that outlive every executor, so the shuffle files behind them are
    removed as soon as the table is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, unique: str) -> DataFrame:
    """Left join of ``rows`` to ``groups`` on ``key`` that no hot group can hold up.

    ``groups`` has one row per key, ``size`` counts its rows, and ``total`` all rows.  Groups above one in
    ``HOT_SHARE`` rows are at most that many, so they are broadcast; their rows then pass through the
    shuffled join for the other groups under salts of their own, made from the ``unique`` column.
    """
    values = [c for c in groups.columns if c != key]
    hot = groups.filter(F.col(size) * HOT_SHARE > total).select(key, F.struct(*values).alias("_hot"))
    # The salt of the other groups is 0, written so that the optimiser does not drop it from the join key.
    cold = groups.filter(F.col(size) * HOT_SHARE <= total).select(key, (F.col(size) * 0).cast("long").alias("_salt"), F.struct(*values).alias("_cold"))
    salt = F.when(F.col("_hot").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(unique))
    joined = rows.join(F.broadcast(hot), key, "left").withColumn("_salt", salt).join(cold, [key, "_salt"], "left")
    return joined.select(*rows.columns, *(F.coalesce(F.col(f"_hot.{c}"), F.col(f"_cold.{c}")).alias(c) for c in values))


def without_repeats(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows of ``docs``, those that agree in key and text reduced to one of them."""
    value = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    if docs.select(F.col(key).alias("key"), value.alias("value")).groupBy("key", "value").count().filter("count > 1").isEmpty():
        return docs
    return docs.withColumn("_value", value).dropDuplicates([key, "_value"]).select(*docs.columns)


def _are_stars(links: DataFrame) -> bool:
    """Whether every node on the left has one link, and that to a node which has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter("out + into > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected ``edges`` (a, b): every node with the smallest node of its component.

    Alternates two steps until all components are stars: each node links its larger neighbours to the least of
    its neighbourhood, then its smaller ones.  The number of rounds grows with the logarithm of the longest path,
    edges never multiply, and minima are formed before the shuffle, so a node with very many edges is harmless.
    """
    links = store(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("to"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("to"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).filter("a <> b")
        links = store(smaller.union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
