"""Finished carts become orders of the customers that their sessions name."""

from __future__ import annotations

import datetime
from decimal import Decimal

from brassworks import jobs
from brassworks.sources.schema import SCHEMAS
from brassworks.sources.tables import read_table

DAY = datetime.datetime(2025, 5, 1)


def test_finished_carts_are_checked_out_for_their_sessions(spark, tmp_path):
    """Carts made up for the test: bought, a guest's, one without a session, one beyond the stock, one not finished."""
    events = []
    for cart, quantity, finished in ((1, 2, True), (2, 1, True), (3, 1, True), (4, 9, True), (5, 1, False)):
        events += [(cart, 1, "ADD", "A", quantity, DAY, DAY)]
        events += [(cart, 2, "checkout", None, None, DAY, DAY + datetime.timedelta(minutes=cart)), (cart, 3, "add", "A", 1, DAY, DAY)] if finished else []
    rows = {
        "cart_event": events,
        "cart_session": [(i, customer, "EUR", 1, "CreditCard") for i, customer in ((1, 7), (2, None), (4, 7), (5, 7))],
        "product": [("A", "Tap", Decimal("10.00"), "Red", 5, None, None)],
        "sales_order": [(1, DAY, "New", Decimal("1.00"), "EUR", 7, None, 1)],
        "order_detail": [(1, 1, Decimal("1.00"), 1, "A")],
        "payment": [],
    }
    folder, out = str(tmp_path / "shop"), str(tmp_path / "out")
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    shopper = SCHEMAS["shopper"]
    values = {"bigint": 7, "string": "x", "timestamp": DAY, "date": DAY.date(), "int": 1}
    spark.createDataFrame([tuple(values[f.dataType.simpleString()] for f in shopper)], shopper).write.parquet(f"{folder}/shopper.parquet")

    report = {r.cart_id: r for r in jobs.checkout_from_carts(spark, folder, out).collect()}
    assert set(report) == {1, 2, 3, 4}
    assert [report[i].status for i in (1, 2, 3, 4)] == ["accepted", "rejected", "rejected", "rejected"]
    orders = {r.order_id: r for r in read_table(spark, out, "sales_order").collect()}
    assert len(orders) == 2 and orders[2].customer_id == 7
    lines = [r for r in read_table(spark, out, "order_detail").collect() if r.order_id == 2]
    assert [(r.product_code, r.quantity) for r in lines] == [("A", 2)]
    assert [r.stock_quantity for r in read_table(spark, out, "product").collect()] == [3]
