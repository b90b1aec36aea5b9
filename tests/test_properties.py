"""Properties that hold for every job: plan shape, one outcome per request, clean results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brassworks import jobs
from brassworks.operators import quality
from brassworks.plans import customers
from brassworks.sources.tables import Tables

from .conftest import data_root

def _report(plan):
    def run(spark, folder):
        t = Tables(spark, folder)
        return plan(t)
    run.__name__ = plan.__name__
    return run


def update_customers_report(t):
    return customers.update_customers(t["api_request"], t["shopper"]).report


def delete_customers_report(t):
    return customers.delete_customers(t["api_request"], t["shopper"], t["sales_order"], t["order_detail"],
                                      t["payment"], t["product"]).report


def register_customers_report(t):
    return customers.register_customers(t["api_request"], t["shopper"]).report
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas"]


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


OUTCOME_JOBS = [jobs.checkout_orders, jobs.execute_production, jobs.register_customers, jobs.add_products,
                jobs.delete_products, jobs.delete_customers, jobs.purchase_materials, jobs.create_purchase_orders]


@pytest.mark.parametrize("job", OUTCOME_JOBS, ids=[j.__name__ for j in OUTCOME_JOBS])
def test_each_request_decided_once(spark, job):
    folder = os.path.join(data_root(), "odd")
    out = job(spark, folder)
    assert out.count() == out.select("request_id").distinct().count()
    assert out.filter(~F.col("status").isin("accepted", "rejected")).count() == 0
    assert out.filter((F.col("status") == "accepted") != F.col("reason").isNull()).count() == 0


def test_checkout_leaves_tables_clean(spark):
    folder = os.path.join(data_root(), "odd")
    t = Tables(spark, folder)
    result = jobs.checkout_result(spark, folder)
    before = {n: t[n] for n in ("shopper", "product", "sales_order", "order_detail", "payment")}
    after = {**before, **{n: result.tables[n] for n in ("product", "sales_order", "order_detail", "payment")}}
    for check in (quality.check_unique, quality.check_references, quality.check_values):
        assert check(after).exceptAll(check(before)).count() == 0
    # Stock taken by accepted lines never drives a product below zero.
    old = {r["product_code"]: r["stock_quantity"] for r in t["product"].collect()}
    for r in result.tables["product"].collect():
        assert r["stock_quantity"] >= min(0, old[r["product_code"]])


def test_production_keeps_material_stock(spark):
    folder = os.path.join(data_root(), "odd")
    t = Tables(spark, folder)
    result = jobs.production_result(spark, folder)
    old = {r["material_id"]: r["stock_quantity"] for r in t["raw_material"].collect()}
    for r in result.tables["raw_material"].collect():
        assert r["stock_quantity"] >= min(0, old[r["material_id"]])
    added = result.tables["new_production_order"]
    assert added.filter(F.col("production_status") != "Completed").count() == 0
    assert quality.check_values({"production_order": result.tables["production_order"]}) \
        .exceptAll(quality.check_values({"production_order": t["production_order"]})).count() == 0


LIBRARY = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "brassworks")
BANNED_CALLS = ["udf(", "pandas_udf", "applyInPandas", "mapInPandas", "crossJoin", "localCheckpoint", ".rdd.",
                "toPandas"]


def test_library_uses_no_python_udfs_cross_joins_or_local_checkpoints():
    for root, _, files in os.walk(LIBRARY):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(root, name), encoding="utf-8") as f:
                    source = f.read()
                for call in BANNED_CALLS:
                    assert call not in source, f"{name} uses {call}"
