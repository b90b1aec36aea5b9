"""Declared column defaults, filled for columns a request or a row set omitted.

An omitted column takes its declared default; a column given as null stays
null. Defaults that are a clock reading use ``as_of`` (the local time of the
run when not given).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import as_int, as_long, as_money
from ..sources.requests import ADD_PRODUCT, has_field, route_requests
from ..sources.schema import SCHEMAS

CLOCK, TODAY = "clock", "today"

# Declared defaults by table and column.
DEFAULTS: dict[str, dict[str, object]] = {
    "domestic_region": {"shipping_cost_multiplier": Decimal("1.00")},
    "product": {"stock_quantity": 0},
    "raw_material": {"stock_quantity": 0, "safety_stock_level": 0},
    "sales_order": {"order_date": CLOCK, "order_status": "New", "total_amount": Decimal("0.00")},
    "payment": {"payment_date": CLOCK, "payment_status": "Pending"},
    "purchase_order": {"order_date": CLOCK, "order_status": "New", "total_amount": Decimal("0.00")},
    "production_order": {"start_date": TODAY, "production_status": "Planned"},
}


def default_value(table: str, column: str, as_of: Column | None = None) -> Column:
    value = DEFAULTS[table][column]
    clock = as_of if as_of is not None else F.localtimestamp()
    dtype = SCHEMAS[table][column].dataType
    if value == CLOCK:
        return clock.cast(dtype)
    if value == TODAY:
        return F.to_date(clock)
    return F.lit(value).cast(dtype)


def apply_defaults(table: str, rows: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Rows with every column of ``table``: omitted columns take their default (or null)."""
    out = rows
    for field in SCHEMAS[table].fields:
        if field.name not in rows.columns:
            filler = (default_value(table, field.name, as_of) if field.name in DEFAULTS.get(table, {})
                      else F.lit(None).cast(field.dataType))
            out = out.withColumn(field.name, filler)
    return out.select(*SCHEMAS[table].fieldNames(), *[c for c in rows.columns if c not in SCHEMAS[table].fieldNames()])


def product_requests_with_defaults(api_request: DataFrame) -> DataFrame:
    """Products as the add-product requests would store them, defaults filled.

    A body without ``stockQuantity`` gets the declared stock default 0; a body
    sending ``"stockQuantity": null`` keeps null. ``defaulted`` lists the
    columns that took their default.
    """
    req = route_requests(api_request, ADD_PRODUCT).filter("ok_json")
    omitted_stock = ~has_field("stockQuantity")
    return req.select(
        "request_id",
        F.col("j.productCode").alias("product_code"), F.col("j.productName").alias("product_name"),
        as_money("j.salesPrice").alias("sales_price"), F.col("j.color").alias("color"),
        F.when(omitted_stock, default_value("product", "stock_quantity"))
         .otherwise(as_int("j.stockQuantity")).alias("stock_quantity"),
        as_long("j.classId").alias("class_id"), as_long("j.collectionId").alias("collection_id"),
        F.when(omitted_stock, F.array(F.lit("stock_quantity"))).otherwise(F.array().cast("array<string>"))
         .alias("defaulted"))
