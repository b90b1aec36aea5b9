"""Checkouts, production runs and purchases decided together in request order.

The three routes move the same stock: a checkout takes product stock, a
production run takes materials and adds its product's stock, a one-line
purchase adds material stock at once. Deciding them route by route would let
a checkout miss units a run made before it, or a run miss material bought
before it. Here every request of the three routes is one admission request in
request_id order over the items ``p|<product key>`` and ``m|<material id>``:
takes must fit, additions count once their request is accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .checkout import checkout_candidates, checkout_rules, finish_checkout, with_stock_verdict
from .common import JobResult
from .production import finish_production, production_rules, run_candidates, with_material_verdict
from .purchasing import purchase_materials
from .stock import decide_with_stock, product_keys


def _product_item(key):
    return F.concat(F.lit("p|"), key)


def _material_item(material_id):
    return F.concat(F.lit("m|"), material_id.cast("string"))


def apply_stock_requests(api_request: DataFrame, shopper: DataFrame, product: DataFrame,
                         bill_of_materials: DataFrame, raw_material: DataFrame, employee: DataFrame,
                         sales_order: DataFrame, order_detail: DataFrame, payment: DataFrame,
                         production_order: DataFrame) -> dict[str, JobResult]:
    """Apply checkout, production and one-line purchase requests in one request order.

    ``shopper`` and ``product`` may carry ``_since``: the request that created
    a row, which only exists for later requests.

    Returns the three job results under ``checkout``, ``production`` and
    ``purchase``; the product and material tables of ``production`` are the
    stock after all three.
    """
    stored_product = product.drop("_since")
    co_req, co_lines = checkout_rules(api_request, shopper, product)
    pr_req, runs, needs = production_rules(api_request, product, bill_of_materials, raw_material, employee)
    bought = purchase_materials(api_request, raw_material, employee)
    purchases = bought.tables["material_bought"]

    lines = (co_lines.join(co_req.filter(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
             .select("request_id", _product_item(F.col("_key")).alias("item"), F.col("need").cast("bigint"))
             .unionByName(needs.select("request_id", _material_item(F.col("material_id")).alias("item"), "need"))
             .unionByName(runs.select("request_id", _product_item(F.col("_key")).alias("item"),
                                      (-F.col("quantity").cast("bigint")).alias("need")))
             .unionByName(purchases.select("request_id", _material_item(F.col("material_id")).alias("item"),
                                           (-F.col("quantity").cast("bigint")).alias("need"))))
    candidates = (checkout_candidates(co_req)
                  .unionByName(run_candidates(runs))
                  .unionByName(purchases.select("request_id", F.lit(True).alias("_takes"))))
    stock = (product_keys(product).filter(F.col("_matches") == 1)
             .select(_product_item(F.col("_key")).alias("item"), F.col("_stock").cast("bigint").alias("available"))
             .unionByName(raw_material.select(_material_item(F.col("material_id")).alias("item"),
                                              F.col("stock_quantity").cast("bigint").alias("available"))))
    short = decide_with_stock(candidates, lines, stock, "item")

    sold = finish_checkout(with_stock_verdict(co_req, short), co_lines, stored_product, sales_order, order_detail,
                           payment)
    made = finish_production(with_material_verdict(pr_req, short), needs, sold.tables["product"],
                             bought.tables["raw_material"], production_order)
    return {"checkout": sold, "production": made, "purchase": bought}
