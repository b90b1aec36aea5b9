"""Text expressions shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What separates words: the space and the control characters from tab to carriage return.
SPACES = "\\x20\\x09-\\x0D"

#: Most ids that are sent to every executor (8 bytes each); longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def rows_with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` occurs in ``ids``, a table that is cheap to count.

    Few ids are sent to the rows; more than ``BROADCAST_IDS`` are joined by shuffle.
    """
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, column, "left_semi")


def rows_without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` does not occur in ``ids``; joined as in ``rows_with_ids``."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, column, "left_anti")
