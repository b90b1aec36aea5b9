"""The whole request log at once. All rows are made up for the test."""

from __future__ import annotations

import json

from brassworks.plans.request_log import apply_request_log
from brassworks.sources.requests import CHECKOUT, DELETE_CUSTOMER, REGISTER, UPDATE_STATUS
from brassworks.sources.schema import SCHEMAS
from tests.test_unusual_requests import NOON, table

STORED = ["shopper", "product", "product_class", "bill_of_materials", "raw_material", "employee", "sales_order", "order_detail", "payment",
          "production_order"]


def test_later_phases_read_what_earlier_ones_wrote(spark, tmp_path):
    """Customers are joined with their registrations once, not again for each phase that reads them."""
    rows = {"shopper": {"customer_id": 1, "email": "a@example.com"}, "product": {"product_code": "A", "stock_quantity": 3}}
    for name in STORED:
        table(spark, name, *([rows[name]] if name in rows else [])).write.parquet(f"{tmp_path}/{name}.parquet")
    order = {"customerId": 2, "countryId": 1, "usedCurrency": "EUR", "paymentMethod": "Cash",
             "items": [{"productCode": "a", "quantity": 2, "unitPrice": 5}]}
    new = {"firstName": "B", "lastName": "C", "phoneNumber": "1", "email": "b@example.com", "address": "D", "customerType": "other"}
    sent = [(CHECKOUT, order), (REGISTER, new), (CHECKOUT, order), (CHECKOUT, order), (UPDATE_STATUS, {"orderId": 1, "newStatus": "Paid"}),
            (DELETE_CUSTOMER, {"customerId": 2})]
    log = spark.createDataFrame([(i, NOON, route, json.dumps(body)) for i, (route, body) in enumerate(sent, 1)], SCHEMAS["api_request"])
    result = apply_request_log(log, {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in STORED})

    assert not [file for file in result.outcomes.inputFiles() if f"{tmp_path}/shopper.parquet" in file]
    assert {r.request_id: r.reason for r in result.outcomes.collect()} == {
        1: "unknown_customer", 2: None, 3: None, 4: "short_stock", 5: None, 6: None}
    assert [r.customer_id for r in result.tables["shopper"].collect()] == [1]
