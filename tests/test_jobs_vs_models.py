"""The bulk jobs give the same outcome per request as request-at-a-time models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brassworks import jobs
from brassworks.sources.tables import Tables

from . import models
from .conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def outcomes(df, *cols):
    return {r["request_id"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def test_checkout_matches_model(spark, folder):
    result = jobs.checkout_result(spark, folder)
    got = outcomes(result.report, "status", "reason", "total_amount")
    want = models.checkout(folder)
    assert got == want
    accepted = result.report.filter("status = 'accepted'")
    ids = [r[0] for r in accepted.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    max_old = Tables(spark, folder)["sales_order"].agg(F.max("order_id")).first()[0]
    assert min(ids) > max_old
    assert result.tables["product"].filter("stock_quantity < 0").count() == \
        Tables(spark, folder)["product"].filter("stock_quantity < 0").count()


def test_production_matches_model(spark, folder):
    result = jobs.production_result(spark, folder)
    got = outcomes(result.report, "status", "reason")
    want, stock = models.production(folder)
    assert got == want
    after = {r["material_id"]: r["stock_quantity"] for r in result.tables["raw_material"].collect()}
    assert after == stock


def test_carts_match_model(spark, folder):
    got = {tuple(r) for r in jobs.replay_carts(spark, folder).collect()}
    assert got == models.carts(folder)


def test_register_matches_model(spark, folder):
    got = outcomes(jobs.register_customers(spark, folder), "status", "reason", "link")
    assert got == models.register(folder)
    ids = jobs.assign_ids(spark, folder).orderBy("request_id").collect()
    start = Tables(spark, folder)["shopper"].agg(F.max("customer_id")).first()[0]
    assert [r["customer_id"] for r in ids] == list(range(start + 1, start + 1 + len(ids)))


def test_add_products_matches_model(spark, folder):
    assert outcomes(jobs.add_products(spark, folder), "status", "reason") == models.add_products(folder)


def test_delete_products_matches_model(spark, folder):
    assert outcomes(jobs.delete_products(spark, folder), "status", "reason") == models.delete_products(folder)


def test_delete_customers_matches_model(spark, folder):
    got = outcomes(jobs.delete_customers(spark, folder), "status", "reason", "orders_removed")
    assert got == models.delete_customers(folder)


def test_order_statuses_match_model(spark, folder):
    t = Tables(spark, folder)
    from brassworks.plans.orders import update_order_statuses
    got = outcomes(update_order_statuses(t["api_request"], t["sales_order"]).outcomes, "status", "reason")
    assert got == models.update_order_statuses(folder)


def test_purchases_match_model(spark, folder):
    got = outcomes(jobs.purchase_materials(spark, folder), "status", "reason", "total_amount")
    assert got == models.purchases(folder)


def test_purchase_orders_match_model(spark, folder):
    got = outcomes(jobs.create_purchase_orders(spark, folder), "status", "reason", "total_amount")
    assert got == models.purchase_orders(folder)


def test_stock_flow_matches_model(spark, folder):
    from brassworks.plans.stock_flow import apply_stock_requests
    t = Tables(spark, folder)
    flow = apply_stock_requests(t["api_request"], t["shopper"], t["product"], t["bill_of_materials"],
                                t["raw_material"], t["employee"], t["sales_order"], t["order_detail"],
                                t["payment"], t["production_order"])
    got = {}
    for part in flow.values():
        got.update(outcomes(part.outcomes, "status", "reason"))
    assert got == models.stock_flow(folder)


def test_stock_flow_sees_only_earlier_creations(spark, folder):
    from brassworks.plans.customers import register_customers
    from brassworks.plans.products import add_products
    from brassworks.plans.stock_flow import apply_stock_requests
    t = Tables(spark, folder)
    reg = register_customers(t["api_request"], t["shopper"])
    added = add_products(t["api_request"], t["product"], t["product_class"])
    shoppers = reg.tables["shopper"].join(
        reg.outcomes.filter("status = 'accepted'").select("customer_id", F.col("request_id").alias("_since")),
        "customer_id", "left")
    products = added.tables["product"].join(
        added.tables["added_product"].select("product_code", F.col("request_id").alias("_since")),
        "product_code", "left")
    flow = apply_stock_requests(t["api_request"], shoppers, products, t["bill_of_materials"], t["raw_material"],
                                t["employee"], t["sales_order"], t["order_detail"], t["payment"],
                                t["production_order"])
    got = {}
    for part in flow.values():
        got.update(outcomes(part.outcomes, "status", "reason"))
    assert got == models.stock_flow(folder, with_creations=True)
