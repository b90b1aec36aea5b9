"""Join helpers with checked broadcast sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side broadcast without a shuffle; above it the join shuffles.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a count proves it has at most ``limit`` rows.

    The count is one cheap aggregate over a dimension; a side that turns out
    larger is returned unchanged and the planner shuffles it.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df
