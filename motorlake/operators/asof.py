"""As-of join: each row finds the next event of its own group, without comparing ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(rows: DataFrame, events: DataFrame, by: Sequence[str], row_id: str, event_id: str, at: str) -> DataFrame:
    """(row_id, at, event_id, event_at): for every row the first event of the same group at or after ``at``.

    Both sides have the columns ``by`` and ``at``; of events at the same time the smallest ``event_id`` counts, and
    rows without a later event get NULLs.  Repeated rows and events count once.  A NULL in ``by`` or ``at`` matches
    nothing.  Rows and events are shuffled together once and sorted backwards in time, so that the event seen last is
    the next one; a group must fit the disk of one task, not its memory.
    """
    usable = F.col(at).isNotNull()
    for c in by:
        usable &= F.col(c).isNotNull()
    asked = rows.select(*by, F.col(at).alias("_at"), F.col(row_id).alias("_row"), F.lit(None).cast(events.schema[event_id].dataType).alias("_event"), usable.alias("_usable"))
    seen = events.filter(usable).select(*by, F.col(at).alias("_at"), F.lit(None).cast(rows.schema[row_id].dataType).alias("_row"), F.col(event_id).alias("_event"), F.lit(True).alias("_usable"))
    together = asked.union(seen).repartition(*by).dropDuplicates([*by, "_at", "_row", "_event"])
    backwards = Window.partitionBy(*by).orderBy(F.col("_at").desc(), F.col("_event").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    event = F.when(F.col("_event").isNotNull(), F.struct("_event", "_at"))
    found = together.withColumn("_next", F.last(event, ignorenulls=True).over(backwards)).filter("_event is null")
    found = found.withColumn("_next", F.when(F.col("_usable"), F.col("_next")))
    return found.select(F.col("_row").alias(row_id), F.col("_at").alias(at), F.col("_next._event").alias(event_id), F.col("_next._at").alias(f"event_{at}"))
