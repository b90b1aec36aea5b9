"""Running sums that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone puts every row of a hot key into one
task. Here the order column is cut into blocks: each (key, block) partition
holds at most ``block_size`` order values, per-block totals are summed over
earlier blocks on a table that is ``block_size`` times smaller, and the two
parts are added back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_sums(df: DataFrame, key_cols: list[str], order_col: str,
                 values: dict[str, Column], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add, for each name in ``values``, the sum of that value over rows of the same key
    with a strictly smaller ``order_col`` (an exclusive running sum; 0 for the first row).

    ``order_col`` must be integral and unique within a key.
    """
    names = list(values)
    base = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    for n, v in values.items():
        base = base.withColumn(f"_v_{n}", F.coalesce(v, F.lit(0)))
    within = Window.partitionBy(*key_cols, "_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = base
    for n in names:
        inner = inner.withColumn(f"_in_{n}", F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)))
    totals = base.groupBy(*key_cols, "_block").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    earlier = Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key_cols, "_block",
                            *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_off_{n}")
                              for n in names])
    out = inner.join(offsets, [*key_cols, "_block"], "left")
    for n in names:
        out = out.withColumn(n, F.col(f"_in_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0)))
    return out.drop("_block", *[f"_{p}_{n}" for n in names for p in ("v", "in", "off")])


def units_before(df: DataFrame, key: str, day: Column, order: list[Column], units: str, name: str, latest_first: bool = False) -> DataFrame:
    """Add ``name``: the ``units`` of the key's rows that come before a row, by ``day`` and then by ``order``.

    The days of a key are summed first and run through on their own, so that no task holds all rows
    of a key. ``order`` must be unique within a day; with ``latest_first`` days are run through backwards.
    """
    rows = df.withColumn("_day", day)
    days = rows.groupBy(key, "_day").agg(F.sum(units).alias("_units"))
    whole = Window.partitionBy(key).orderBy(F.desc("_day") if latest_first else F.asc("_day"))
    whole = whole.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.coalesce(F.sum("_units").over(whole), F.lit(0)).alias("_days_before"))
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same_day = F.coalesce(F.sum(units).over(within), F.lit(0))
    return rows.join(days, [key, "_day"]).withColumn(name, F.col("_days_before") + same_day).drop("_day", "_days_before")
