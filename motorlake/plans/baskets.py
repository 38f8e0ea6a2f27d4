"""Market-basket analysis of shop sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.joins import maybe_broadcast

# Products of one basket that are paired within one group; larger baskets are cut into blocks.
BLOCK = 64


def products_in_baskets(sales_items: DataFrame) -> DataFrame:
    """(transaction_id, product_id): every product of every sale once, whatever its lines and quantities."""
    return sales_items.select("transaction_id", "product_id").distinct()


def count_pairs(items: DataFrame, basket: str, item: str, block: int = BLOCK) -> DataFrame:
    """(a, b, n): how many baskets hold both items, ``a < b``, for all pairs that share one.

    ``items`` has distinct rows.  Items of a large basket are dealt to blocks, and every two blocks form a group of
    their own, so that no task holds all pairs of such a basket.  Pairs are counted before they are shuffled.
    """
    blocks = (items.groupBy(basket).count().filter(F.col("count") > block)
              .select(basket, F.ceil(F.col("count") / block).cast("int").alias("_blocks")))
    dealt = (items.join(blocks, basket, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
             .withColumn("_own", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(basket, F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), F.struct(F.col(item).alias("item"), F.col("_own").alias("own")).alias("_item")))
    groups = dealt.repartition(basket, "_i", "_j").groupBy(basket, "_i", "_j").agg(F.sort_array(F.collect_list("_item")).alias("_items"))
    first = groups.select("_i", "_j", "_items", F.posexplode("_items").alias("_at", "_a"))
    later = F.expr("slice(_items, _at + 2, size(_items))")
    pairs = first.select("_i", "_j", "_a", F.explode(later).alias("_b")).filter("_i = _j or _a.own <> _b.own")
    return pairs.groupBy(F.col("_a.item").alias("a"), F.col("_b.item").alias("b")).agg(F.count("*").alias("n"))


def products_bought_together(sales_items: DataFrame) -> DataFrame:
    """Pairs of products in the same sale: how often, and how much more often than chance (lift).

    A lift of 1 is chance: both products in a basket as often as their own shares of all baskets imply.
    """
    items = products_in_baskets(sales_items)
    holding = items.groupBy("product_id").agg(F.count("*").alias("n"))
    baskets = sales_items.select(F.count_distinct("transaction_id").alias("baskets"))
    pairs = count_pairs(items, "transaction_id", "product_id")
    both = (pairs.join(maybe_broadcast(holding.select(F.col("product_id").alias("a"), F.col("n").alias("n_a"))), "a")
            .join(maybe_broadcast(holding.select(F.col("product_id").alias("b"), F.col("n").alias("n_b"))), "b"))
    lift = F.col("n").cast("double") * baskets.scalar() / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select(F.col("a").alias("produkt_a"), F.col("b").alias("produkt_b"), F.col("n").alias("razem"), lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH i AS (SELECT DISTINCT transaction_id, product_id FROM fact_sales_items),
     h AS (SELECT product_id, COUNT(*) AS n FROM i GROUP BY ALL),
     p AS (SELECT a.product_id AS produkt_a, b.product_id AS produkt_b, COUNT(*) AS razem
           FROM i a JOIN i b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT produkt_a, produkt_b, razem::BIGINT AS razem,
       razem::DOUBLE * (SELECT COUNT(DISTINCT transaction_id) FROM i) / (x.n::DOUBLE * y.n) AS lift
FROM p JOIN h x ON x.product_id = produkt_a JOIN h y ON y.product_id = produkt_b
"""
