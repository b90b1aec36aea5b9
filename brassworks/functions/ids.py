"""Dense, ordered ids for new rows without a single-partition window.

A global ``row_number()`` needs every row in one task. Here rows are range
partitioned and sorted by the order columns, each row takes its position within
its partition, and a tiny per-partition count table (one row per partition,
broadcast) turns positions into global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str,
              start_after: Column | int = 0) -> DataFrame:
    """Add ``id_col`` = start_after + rank (1, 2, ...) of each row in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely. ``start_after`` may be a literal
    or a column of a one-row value already joined in; new ids are dense and
    never below ``start_after + 1``.
    """
    tagged = cut_lineage(
        df.orderBy(*order_cols)
          .withColumn("_pid", F.spark_partition_id())
          .withColumn("_pos", F.monotonically_increasing_id()
                      - F.shiftleft(F.spark_partition_id().cast("bigint"), _PARTITION_SHIFT)))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    start = F.lit(start_after) if isinstance(start_after, int) else start_after
    # One row per partition of ``tagged``: bounded by the partition count, safe to broadcast.
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(id_col, (start + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
                  .drop("_pid", "_pos", "_offset"))


def largest_id(df: DataFrame | None, col: str, floor: int | None = None):
    """The largest ``col`` of ``df`` (0 when absent), raised to ``floor`` when given."""
    base = F.lit(0) if df is None else df.agg(F.coalesce(F.max(col), F.lit(0))).scalar()
    return base if floor is None else F.greatest(base, F.lit(floor).cast("bigint"))
