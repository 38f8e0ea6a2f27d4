"""Keeping every version of a table's rows, with the days from and to which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators.dedup import distinct_by_key
from motorlake.session import new_run_dir
from motorlake.sources import catalog

VALID_FROM, VALID_TO = "wazne_od", "wazne_do"


def with_delivery(history: DataFrame, delivery: DataFrame, key: str, day: dt.date) -> DataFrame:
    """``history`` after a full delivery of ``day``.

    A row that changed in any column, NULL being equal to NULL, closes its open version and opens a new one; a row that
    is missing closes its version, and one without an open version opens one.  Applying a delivery again changes nothing.
    Closed versions pass through as they are: only open ones meet the delivery, in one join on the key.
    """
    columns = delivery.columns
    known = history.filter(F.col(VALID_TO).isNull()).select(key, F.struct(*columns).alias("old"), F.col(VALID_FROM).alias("since"))
    brought = distinct_by_key(delivery, key).select(key, F.struct(*columns).alias("new"))
    changed, today, never = ~F.col("old").eqNullSafe(F.col("new")), F.lit(day), F.lit(None).cast("date")

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.alias(VALID_FROM), end.alias(VALID_TO))

    versions = F.array(F.when(F.col("old").isNotNull(), version("old", F.col("since"), F.when(changed, today))),
                       F.when(F.col("new").isNotNull() & changed, version("new", today, never)))
    current = known.join(brought, key, "full").select(F.inline(F.array_compact(versions))).select("row.*", VALID_FROM, VALID_TO)
    return history.filter(F.col(VALID_TO).isNotNull()).unionByName(current)


def apply_delivery(spark: SparkSession, name: str, delivery: DataFrame, key: str, day: dt.date) -> DataFrame:
    """Apply a full delivery to the history stored as catalog table ``name``, which the first delivery creates.

    The new state is written to a folder of its own before the table is pointed at it, so an interrupted run leaves the
    earlier state in place and can simply be repeated.
    """
    if spark.catalog.tableExists(name):
        history = spark.table(name)
    else:
        history = delivery.limit(0).withColumns({c: F.lit(None).cast("date") for c in (VALID_FROM, VALID_TO)})
    versions = with_delivery(history, delivery, key, day)
    path = new_run_dir(spark, "history")
    versions.write.parquet(path)
    return catalog.register_external(spark, name, path, versions.schema)
