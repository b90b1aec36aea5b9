"""Reading numbers out of JSON text.

Request bodies send numbers either as JSON numbers or as numeric strings.
Fields are extracted as text and converted here; unreadable values give null
rather than failing the job (ANSI casts would fail on them).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def as_number(c: Column | str) -> Column:
    """Any JSON number or numeric string as a decimal; null when unreadable."""
    return col_of(c).try_cast("decimal(38,10)")


def as_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """The value as an integer type when it is a whole number that fits, else null."""
    n = as_number(c)
    return F.when(n == F.floor(n), n.try_cast(type_name))


def as_long(c: Column | str) -> Column:
    return as_integer(c, "bigint")


def as_int(c: Column | str) -> Column:
    return as_integer(c, "int")


def rounded(c: Column | str, scale: int = 2) -> Column:
    """The value rounded half up to ``scale`` digits behind the point.

    It is read with 18 such digits where it fits, so that it isn't rounded twice.
    """
    return F.coalesce(F.round(col_of(c).try_cast("decimal(38,18)"), scale), F.round(as_number(c), scale))


def as_money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """The value rounded half up to cents as decimal(precision, scale); null if it does not fit."""
    return rounded(c, scale).try_cast(f"decimal({precision},{scale})")
