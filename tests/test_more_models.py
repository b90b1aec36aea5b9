"""Request parsing, login matching and last-request-wins jobs against Python models."""

from __future__ import annotations

import os

import pytest

from brassworks import jobs

from . import models
from .conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_ingest_matches_model(spark, folder):
    got = {(r["request_id"], r["route"], r["item_pos"], r["customer_id"], r["product_code"], r["quantity"],
            r["unit_price"], r["material_id"], r["employee_id"], r["order_id"], r["new_status"], r["email"])
           for r in jobs.ingest_requests(spark, folder).collect()}
    assert got == models.ingest(folder)


def test_match_customers_matches_model(spark, folder):
    got = {r["request_id"]: (r["customer_id"], r["first_name"], r["last_name"], r["is_admin"])
           for r in jobs.match_customers(spark, folder).collect()}
    assert got == models.match_customers(folder)


def test_update_customers_matches_model(spark, folder):
    known = {s["customer_id"] for s in models.table(folder, "shopper")}
    want = models.last_wins(
        folder, "/api/admin/customers/update",
        lambda j: bool(models.whole(j.get("customerId"))) and j.get("phoneNumber") is not None
        and j.get("address") is not None,
        lambda j: [c for c in [models.whole(j.get("customerId"))] if c in known],
        lambda j: (models.text(j.get("phoneNumber")), models.text(j.get("address"))))
    got = {r["customer_id"]: ((r["phone_number"], r["address"]), r["request_id"])
           for r in jobs.update_customers(spark, folder).collect()}
    assert got == want


def test_update_prices_matches_model(spark, folder):
    products = models.product_index(folder)
    want = models.last_wins(
        folder, "/api/admin/products/update-price",
        lambda j: j.get("productCode") is not None and models.money(j.get("newPrice")) is not None
        and models.key(j.get("productCode")) in products and models.num(j.get("newPrice")) >= 0,
        lambda j: [p["product_code"] for p in products.get(models.key(j.get("productCode")), [])],
        lambda j: models.money(j.get("newPrice")))
    got = {r["product_code"]: (r["sales_price"], r["request_id"])
           for r in jobs.update_product_prices(spark, folder).collect()}
    assert got == want


def test_assign_sales_matches_model(spark, folder):
    orders = {o["order_id"] for o in models.table(folder, "sales_order")}
    sales = {e["employee_id"] for e in models.table(folder, "employee") if models.key(e["role"]) == "sales"}
    want = models.last_wins(
        folder, "/api/admin/orders/assign-employee",
        lambda j: models.whole(j.get("orderId")) in orders and models.whole(j.get("employeeId")) in sales,
        lambda j: [models.whole(j.get("orderId"))], lambda j: models.whole(j.get("employeeId")))
    got = {r["order_id"]: (r["sales_employee_id"], r["request_id"])
           for r in jobs.assign_sales_employees(spark, folder).collect()}
    assert got == want
