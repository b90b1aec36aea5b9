"""Money expressions. Money is always decimal, never floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Value added tax applied to catalogue prices: 20 percent.
VAT_FACTOR = Decimal("1.20")


def with_vat(price: Column | str) -> Column:
    """Price including VAT, decimal(14,4) for a decimal(10,2) price; not rounded."""
    return col_of(price) * F.lit(VAT_FACTOR)


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact: decimal(21,2) for int × decimal(10,2)."""
    return col_of(quantity) * col_of(unit_price)


def effective_price(price: Column | str) -> Column:
    """Price a cart charges: the VAT price unless it is null or 0, else the net price, else 0."""
    vat = with_vat(price)
    return F.coalesce(F.when(vat != 0, vat), col_of(price).cast("decimal(14,4)"),
                      F.lit(Decimal("0")).cast("decimal(14,4)"))
