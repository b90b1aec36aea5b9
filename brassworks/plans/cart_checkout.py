"""Checkout of finished browser carts.

A cart is finished when its event log holds a ``checkout`` action. Its
content is the replay of the events before its last checkout; that content
becomes one checkout request (items at the cart's prices, which checkout
trusts) for the cart's owner, and the requests are applied in the order the
checkouts were logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import dense_ids
from ..operators.carts import normalise_events, replay_carts
from ..sources.requests import CHECKOUT
from .checkout import checkout_orders
from .common import JobResult

CHECKOUT_ACTION = "checkout"


def checkout_requests_from_carts(cart_event: DataFrame, product: DataFrame, owners: DataFrame) -> DataFrame:
    """Request-log rows (request_id, received_at, route, body) for finished carts.

    ``owners`` has cart_id, customer_id, used_currency, country_id and
    payment_method, one row per cart. A finished cart without an owner makes a
    request without these fields, which checkout refuses, so that no cart is lost
    from the report. A cart's items are its lines, one array per request (bounded
    by the number of distinct products in the cart).
    """
    events = normalise_events(cart_event)
    finished = (events.filter(F.col("action") == CHECKOUT_ACTION).groupBy("cart_id")
                .agg(F.max("seq").alias("_checkout_seq"), F.max("logged_at").alias("received_at")))
    before = (events.join(finished, "cart_id").filter(F.col("seq") < F.col("_checkout_seq"))
              .select(*cart_event.columns))
    lines = replay_carts(before, product)
    items = (lines.groupBy("cart_id")
             .agg(F.collect_list(F.struct(F.col("product_code").alias("productCode"),
                                          F.col("quantity").alias("quantity"),
                                          F.round("unit_price", 2).alias("unitPrice"))).alias("items")))
    requests = (finished.join(owners, "cart_id", "left").join(items, "cart_id", "left")
                .select("cart_id", "received_at",
                        F.to_json(F.struct(F.col("customer_id").alias("customerId"),
                                           F.col("used_currency").alias("usedCurrency"),
                                           F.col("country_id").alias("countryId"),
                                           F.col("payment_method").alias("paymentMethod"),
                                           F.coalesce("items", F.array()).alias("items"))).alias("body")))
    return (dense_ids(requests, ["received_at", "cart_id"], "request_id")
            .select("request_id", "received_at", F.lit(CHECKOUT).alias("route"), "body", "cart_id"))


def checkout_from_carts(cart_event: DataFrame, product: DataFrame, owners: DataFrame, shopper: DataFrame,
                        sales_order: DataFrame, order_detail: DataFrame | None = None,
                        payment: DataFrame | None = None) -> JobResult:
    """Turn finished carts into checkout requests and apply them; the report adds cart_id."""
    requests = checkout_requests_from_carts(cart_event, product, owners)
    result = checkout_orders(requests.drop("cart_id"), shopper, product, sales_order, order_detail, payment)
    report = result.report.join(requests.select("request_id", "cart_id"), "request_id")
    return JobResult(report=report, outcomes=result.outcomes, tables=result.tables, rejects=result.rejects)
