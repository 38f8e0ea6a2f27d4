"""Broadcasting the small side of a join by its planned size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Planned size up to which a table is sent to every task instead of being shuffled.
BROADCAST_BYTES = 16 << 20


def is_small(df: DataFrame) -> bool:
    """Whether Spark's statistics put ``df`` at no more than BROADCAST_BYTES; no job is run."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= BROADCAST_BYTES


def maybe_broadcast(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Broadcast ``df`` if it is small; otherwise Spark chooses the join.

    ``small`` is the answer for a table that ``df`` is derived from and no larger than.
    """
    return F.broadcast(df) if (is_small(df) if small is None else small) else df
