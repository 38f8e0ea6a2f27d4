"""Exact de-duplication: a tree merge of sorted digest runs.

Every input partition is a run of text digests.  In each round, runs whose numbers agree after a
division merge into one; Spark exchanges them, merges them by digest, and keeps of equal texts the
best row and the number of copies.  A text that fills a third of the corpus is thus at most one row
per run from the first round on, and the merged run stays spread over the cluster by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import attach, store, without_repeats

RUNS = 512
FAN_IN = 8
WHITE_SPACE = "[\\x20\\x09-\\x0D]"


def without_white_space(text: Column) -> Column:
    """The text as it is compared: without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digests(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: its number, SHA-256 of the compared text, a check made independently of it, and hash and length of the original."""
    compared = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                           F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("original"), F.length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_chars"),
                           without_white_space(F.col(text)).alias("compared"))
    return compared.select("key", "row", "original", "n_chars", F.unhex(F.sha2("compared", 256)).alias("digest"), F.xxhash64("compared").alias("check"))


def merge_runs(rows: DataFrame) -> DataFrame:
    """One row per distinct text: its ``digest``, the ``keep`` row and the number of ``copies``.

    Texts count as equal only if both the digest and its check agree.  Of equal texts the longest
    original stays, then the smallest key, then the first row.
    """
    runs = rows.select("digest", "check", F.struct((-F.col("n_chars")).alias("order"), "key", "row").alias("best"),
                       F.lit(1).cast("long").alias("copies"), (F.spark_partition_id() % RUNS).alias("run"))
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (runs.groupBy("digest", "check", F.floor(F.col("run") / FAN_IN).cast("int").alias("run"))
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.select("digest", F.col("best.key").alias("keep"), F.col("best.row").alias("keep_row"), "copies")


def _judged(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The digests of all rows with ``keep``, ``copies`` and whether the row itself is ``kept``."""
    rows = store(digests(docs, key, text), "digests")
    groups = store(merge_runs(rows).filter("copies > 1"), "copies")
    found = attach(rows, groups, "digest", "copies", rows.count(), "row")
    return found.withColumn("kept", F.coalesce("keep_row", "row") == F.col("row"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree without ASCII white space; NULL, empty and blank texts are equal
    to each other.  One row of every group is ``kept``, also if rows are repeated with their key.  Only ``key`` and ``text`` are read, and an empty table gives an empty result.
    """
    return _judged(docs, key, text).select(F.col("key").alias(key), F.coalesce("keep", "key").alias("keep_id"),
                                           F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
                                           "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the copies of a text that stays, in all their columns."""
    copies = _judged(docs, key, text).filter("copies > 1").groupBy("key", "original").agg(F.max("kept").alias("kept"))
    gone = copies.filter("not kept").select(F.col("key").alias("_key"), F.col("original").alias("_original"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.coalesce(F.col(text), F.lit(""))) == F.col("_original"))
    return without_repeats(docs.join(gone, same, "left_anti"), key, text)
