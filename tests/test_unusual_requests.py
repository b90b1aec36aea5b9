"""Requests and stocks that must not disturb the others of their batch. All rows are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import types as T

from brassworks.plans.customers import delete_customers
from brassworks.sources.requests import CHECKOUT, DELETE_CUSTOMER, PURCHASE, PURCHASE_ORDER, route_requests
from brassworks.sources.schema import SCHEMAS

NOON = datetime(2025, 1, 1, 12)


def log(spark, route, *bodies):
    rows = [(i, NOON, route, json.dumps(b)) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, SCHEMAS["api_request"])


def table(spark, name, *rows):
    full = [tuple(row.get(f) for f in SCHEMAS[name].fieldNames()) for row in rows]
    return spark.createDataFrame(full, T.StructType([T.StructField(f.name, f.dataType) for f in SCHEMAS[name]]))


def test_removed_lines_return_to_stock_even_below_zero(spark):
    result = delete_customers(
        log(spark, DELETE_CUSTOMER, {"customerId": 1}), shopper=table(spark, "shopper", {"customer_id": 1}),
        sales_order=table(spark, "sales_order", {"order_id": 5, "order_status": "Paid", "customer_id": 1}),
        order_detail=table(spark, "order_detail", {"order_detail_id": 1, "quantity": 2, "order_id": 5, "product_code": "a "},
                           {"order_detail_id": 2, "quantity": 3, "order_id": 5, "product_code": "B"}),
        payment=table(spark, "payment"),
        product=table(spark, "product", {"product_code": "A", "stock_quantity": -5}, {"product_code": "B", "stock_quantity": 7},
                      {"product_code": "C", "stock_quantity": 1}))
    stock = {r.product_code: r.stock_quantity for r in result.tables["product"].collect()}
    assert stock == {"A": -3, "B": 10, "C": 1}


def test_a_lone_item_object_is_no_list(spark):
    item = {"productCode": "A", "quantity": 1, "unitPrice": 1}
    rows = route_requests(log(spark, CHECKOUT, {"items": item}, {"items": [item]}), CHECKOUT).collect()
    assert {r.request_id: r["items"] and len(r["items"]) for r in rows} == {1: None, 2: 1}
