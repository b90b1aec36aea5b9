"""Catalogue jobs: adding products, changing prices, deleting products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import with_vat
from ..functions.numbers import as_int, as_long, as_money, as_number
from ..functions.text import match_key
from ..sources.requests import ADD_PRODUCT, DELETE_PRODUCT, UPDATE_PRICE, given, route_requests
from .common import JobResult, first_failure, last_per_key, mark_first, outcomes, rejects

NEW_ORDER = "New"  # products on an order in this status cannot be deleted


def _code_keys(product: DataFrame, flag: str) -> DataFrame:
    return product.select(match_key("product_code").alias("_key")).distinct().withColumn(flag, F.lit(True))


def add_products(api_request: DataFrame, product: DataFrame, product_class: DataFrame) -> JobResult:
    """Add products with the catalogue's guards.

    Refused, first rule wins: unreadable body; blank code, name or color or
    missing price or stock; negative price; negative stock; a given class that
    does not exist; a code equal (without case and trailing spaces) to a
    product's or to an earlier accepted request's. Prices are rounded to cents;
    ``priced_product`` lists those of the new products with VAT.
    """
    req = route_requests(api_request, ADD_PRODUCT)
    price, stock = as_number("j.salesPrice"), as_int("j.stockQuantity")
    classes = product_class.select(F.col("class_id").alias("_class")).distinct().withColumn("_class_ok", F.lit(True))

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    req = (req.withColumn("_class", as_long("j.classId")).join(classes, "_class", "left")
              .withColumn("reason", first_failure(
                  (~F.col("ok_json"), "bad_json"),
                  (blank("j.productCode") | blank("j.productName") | blank("j.color")
                   | as_money("j.salesPrice").isNull() | stock.isNull(), "missing_fields"),
                  (price < 0, "negative_price"),
                  (stock < 0, "negative_stock"),
                  (given("classId") & F.col("_class_ok").isNull(), "unknown_class")))
              .withColumn("_key", match_key("j.productCode"))
              .join(_code_keys(product, "_exists"), "_key", "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_exists").isNotNull(),
                                                                F.lit("code_exists")))))
    req = mark_first(req, ["_key"], F.col("reason").isNull(), "_first")
    req = req.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first"), F.lit("code_exists"))
                                    .otherwise(F.col("reason")))
    added = req.filter(F.col("reason").isNull()).select(
        "request_id", F.col("j.productCode").alias("product_code"), F.col("j.productName").alias("product_name"),
        as_money("j.salesPrice").alias("sales_price"), F.col("j.color").alias("color"),
        stock.alias("stock_quantity"), F.col("_class").alias("class_id"),
        as_long("j.collectionId").alias("collection_id"))
    out = outcomes(req)
    return JobResult(report=out, outcomes=out,
                     tables={"product": product.unionByName(added.select(*product.columns)),
                             "priced_product": added.select("product_code", "sales_price",
                                                            with_vat("sales_price").alias("sales_price_with_vat")),
                             "added_product": added},
                     rejects=rejects(req))


def update_product_prices(api_request: DataFrame, product: DataFrame) -> JobResult:
    """Change product prices; the VAT price follows and old order lines keep theirs.

    A request changes every product whose code matches it without case and
    trailing spaces; per product the accepted request with the largest
    request_id wins.
    """
    req = (route_requests(api_request, UPDATE_PRICE)
           .withColumn("_key", match_key("j.productCode"))
           .join(_code_keys(product, "_exists"), "_key", "left"))
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json") | F.col("j.productCode").isNull() | as_money("j.newPrice").isNull(), "bad_request"),
        (F.col("_exists").isNull(), "product_not_found"),
        (as_number("j.newPrice") < 0, "negative_price")))
    accepted = req.filter(F.col("reason").isNull()).select("_key", "request_id",
                                                           as_money("j.newPrice").alias("new_price"))
    changed = (product.select("product_code", match_key("product_code").alias("_key"))
               .join(accepted, "_key").drop("_key"))
    winners = last_per_key(changed, ["product_code"], ["new_price"])
    report = winners.select("product_code", F.col("new_price").alias("sales_price"),
                            with_vat("new_price").alias("sales_price_with_vat"), "request_id")
    new_product = (product.join(winners, "product_code", "left")
                   .withColumn("sales_price", F.coalesce("new_price", "sales_price"))
                   .select(*product.columns))
    return JobResult(report=report, outcomes=outcomes(req), tables={"product": new_product},
                     rejects=rejects(req))


def delete_products(api_request: DataFrame, product: DataFrame, bill_of_materials: DataFrame,
                    order_detail: DataFrame, sales_order: DataFrame) -> JobResult:
    """Delete products and their bills of materials; sales history stays.

    Refused: no remaining product matches (so a repeat of a successful delete),
    or a line with the code belongs to a New order.
    """
    new_orders = sales_order.filter(F.col("order_status") == NEW_ORDER).select("order_id")
    on_new = (order_detail.join(new_orders, "order_id", "left_semi")
              .select(match_key("product_code").alias("_key")).distinct().withColumn("_on_new", F.lit(True)))
    req = (route_requests(api_request, DELETE_PRODUCT)
           .withColumn("_key", match_key("j.productCode"))
           .join(_code_keys(product, "_exists"), "_key", "left")
           .join(on_new, "_key", "left"))
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json") | F.col("j.productCode").isNull(), "bad_request"),
        (F.col("_exists").isNull(), "product_not_found"),
        (F.col("_on_new").isNotNull(), "on_new_order")))
    req = mark_first(req, ["_key"], F.col("reason").isNull(), "_first")
    req = req.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first"),
                                          F.lit("product_not_found")).otherwise(F.col("reason")))
    gone = req.filter(F.col("reason").isNull()).select("_key")
    out = outcomes(req)
    return JobResult(
        report=out, outcomes=out,
        tables={"product": product.withColumn("_key", match_key("product_code"))
                                  .join(gone, "_key", "left_anti").drop("_key"),
                "bill_of_materials": bill_of_materials.withColumn("_key", match_key("product_code"))
                                                      .join(gone, "_key", "left_anti").drop("_key")},
        rejects=rejects(req))
