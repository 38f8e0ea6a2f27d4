"""Joining similar items: from buckets of a locality-sensitive hash to verified links and their classes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import attach, components, store

# Which of the items on the left are similar to which of the items on the right.
Compare = Callable[[Sequence, Sequence], np.ndarray]
_CELLS = 1 << 22


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every set on the left with every set on the right."""
    columns, where = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    shared = np.bincount(where, minlength=len(columns))[where] > 1
    owner, where = owner[shared], np.unique(where[shared], return_inverse=True)[1]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    common = np.zeros((len(left), len(right)), np.float32)
    n = int(where[-1]) + 1 if len(where) else 0
    width = max(1, min(n, _CELLS // (len(left) + len(right))))
    for low in range(0, n, width):
        a, b = np.searchsorted(where, [low, low + width])
        cells = np.zeros((len(left) + len(right), width), np.float32)
        cells[owner[a:b], where[a:b] - low] = 1
        common += cells[:len(left)] @ cells[len(left):].T
    return common


def link_blocks(group: pd.DataFrame, compare: Compare) -> pd.DataFrame:
    """Compare two blocks of a bucket, or one with itself, except for pairs that share one of their ``earlier`` buckets.

    Returns per item the number of rows that it is linked to, copies included, and the least key that it
    reaches by the links of these blocks.
    """
    i, j = int(group["i"].iloc[0]), int(group["j"].iloc[0])
    group = group.drop_duplicates(["key", "check"]).sort_values("key")
    keys, copies, block, value, earlier = (group[c].to_numpy() for c in ("key", "copies", "block", "value", "earlier"))
    left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
    linked = np.zeros((len(left), len(right)), bool)
    if len(left) and len(right):
        open_ = overlaps(earlier[left], earlier[right]) == 0
        if i == j:
            np.fill_diagonal(open_, False)
        rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if len(rows):
            linked[np.ix_(rows, columns)] = compare(value[left[rows]], value[right[columns]]) & open_[np.ix_(rows, columns)]
    links, least = np.zeros(len(keys), np.int64), np.arange(len(keys))
    links[left] += linked @ copies[right]
    if i != j:
        links[right] += copies[left] @ linked
    before = None
    while before is None or (before != least).any():
        before = least.copy()
        least[left] = np.minimum(least[left], np.where(linked, least[right], len(keys)).min(axis=1, initial=len(keys)))
        least[right] = np.minimum(least[right], np.where(linked, least[left][:, None], len(keys)).min(axis=0, initial=len(keys)))
        least = least[least]
    out = pd.DataFrame({"key": keys, "check": group["check"].to_numpy(), "links": links, "to": keys[least]})
    return out[(out["links"] > 0) | (out["to"] != out["key"])]


def link_items(classes: DataFrame, values: DataFrame, total: int, compare: Compare, block_items: int, block_size: int) -> DataFrame:
    """Links between the ``classes`` of equal items that share a bucket: (key, check, links, class).

    ``classes`` holds ``key`` and ``check`` of one item, ``copies``, ``size`` and ``buckets`` (an array); ``values`` holds
    the ``value`` of each ``key`` and ``check``, and ``total`` is the number of all rows.  Every pair is compared once, in
    the first bucket that it shares, so work grows with the pairs that meet and not with whatever hangs together
    through others.  Buckets of the same items count as one.  A large bucket is cut into blocks of about ``block_items``
    items and ``block_size`` in sum, and every two blocks are compared in a task of their own.  Only classes with links
    are returned.
    """
    dealt = classes.select("key", "check", "copies", "size", F.explode("buckets").alias("bucket"))
    held = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min("key").alias("hub"), F.bit_xor(F.xxhash64("key", "check")).alias("members"))
    blocks = F.ceil(F.greatest(F.col("n") / block_items, F.col("size") / block_size)).cast("int")
    buckets = held.filter("n > 1").groupBy("n", "size", "hub", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n", blocks.alias("blocks"))
    met = attach(dealt.select("key", "check", "copies", "bucket"), store(buckets, "buckets"), "bucket", "n", total, "key").filter("n is not null")
    members = store(met.groupBy("key", "check").agg(F.first("copies").alias("copies"), F.collect_list(F.struct("bucket", "blocks")).alias("met")), "members")

    # Sorted joins at every size: members grow with the data, and so would a broadcast that Spark plans for few of them.
    tasks = (values.join(members.hint("merge"), ["key", "check"]).select("*", F.explode("met").alias("at"))
             .withColumn("earlier", F.transform(F.filter("met", lambda m: m["bucket"] < F.col("at.bucket")), lambda m: m["bucket"]))
             .withColumn("block", F.pmod(F.xxhash64("key", "check"), F.col("at.blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
             .select("key", "check", "copies", "value", "earlier", "block", F.col("at.bucket").alias("bucket"),
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    compared = store(tasks.groupBy("bucket", "i", "j").applyInPandas(lambda group: link_blocks(group, compare), "key long, check long, links long, to long"), "compared")
    found = components(compared.select(F.col("key").alias("a"), F.col("to").alias("b"))).withColumnRenamed("node", "key")
    links = compared.groupBy("key", "check").agg(F.sum("links").alias("links"))
    return links.join(found, "key", "left").select("key", "check", "links", F.coalesce("component", "key").alias("class"))


def classes_of_rows(rows: DataFrame, classes: DataFrame, links: DataFrame, total: int) -> DataFrame:
    """Carry the links of classes over to all rows: (key, class, n_links).

    ``rows`` holds ``key`` and the ``digest`` of its class.  A row without copies and links is its own class.
    """
    known = (classes.select("digest", "key", "check", "copies").join(links, ["key", "check"], "left").filter("copies > 1 or links > 0")
             .select("digest", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("class", "key").alias("class")))
    joined = attach(rows.select("key", "digest"), store(known, "linked"), "digest", "copies", total, "key")
    return joined.select("key", F.coalesce("class", "key").alias("class"), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
