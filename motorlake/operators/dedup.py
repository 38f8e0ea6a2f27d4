"""Removing chunk repeats: rows written twice by a rerun are exact copies sharing a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str, cluster_by: str | None = None) -> DataFrame:
    """One row per key value.

    Rows that share a key are copies, so keeping any one is exact.  With ``cluster_by`` the
    rows are first hash-partitioned on that column and de-duplicated on ``(cluster_by, key)``:
    the result stays partitioned on ``cluster_by``, so a following join or aggregate on it
    needs no second shuffle.  Only pass ``cluster_by`` for a column without hot values; the
    default partitions on the (uniform) key itself.
    """
    if cluster_by is None or cluster_by == key:
        return df.dropDuplicates([key])
    return df.repartition(F.col(cluster_by)).dropDuplicates([cluster_by, key])
