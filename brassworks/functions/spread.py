"""Grouping by keys that hardly repeat, in tasks of bounded size.

Such groups don't shrink before they are shuffled, so every task would hold as many of them as its
part of the input has. Here the rows are dealt out first, over more tasks the more rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups, on average.
ROWS_PER_TASK = 1_000_000


def spread_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, with equal ``keys`` in one task."""
    return df.repartition(rows // ROWS_PER_TASK + 1, *keys)


def repeated_values(df: DataFrame, value: Column, name: str, rows: int) -> DataFrame:
    """``name, row_count``: each value that more than one of the ``rows`` rows of ``df`` has."""
    values = spread_by(df.select(value.alias(name)), rows, name)
    return values.groupBy(name).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
