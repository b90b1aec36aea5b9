"""Apply the whole request log to all tables.

Routes are applied in phases, each phase taking the tables the previous ones
produced, and within a phase in request_id order: registrations, profile
updates, new products, price changes; then checkouts, production runs and
one-line purchases together, in request_id order over the stock they share;
then order status changes, sales assignments, production assignments,
many-line purchases, product deletions, customer deletions. Logins change
nothing and are matched. Every request gets one outcome: request_id, route,
status, reason.

Stock moves in strict request order. For the other rules the phases stand in
for it: a request sees the effects of earlier phases, whatever its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import uuid

from ..operators.people import match_customers
from ..session import checkpoint_dir
from ..sources import requests as rq
from ..sources.tables import Tables
from . import customers, orders, production, products, purchasing, stock_flow
from .common import JobResult


def stage_by_route(api_request: DataFrame) -> DataFrame:
    """Write the log once, retries dropped, partitioned by route, and read it back.

    Every route job then reads only its own route's partition instead of
    scanning the whole log again. The copy lives under the shared checkpoint
    folder.
    """
    spark = api_request.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/request-log/{uuid.uuid4().hex}"
    rq.distinct_requests(api_request).write.partitionBy("route").parquet(path)
    return spark.read.parquet(path).select(*api_request.columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write what several later phases read once, under the shared checkpoint folder, and read it back.

    Else each of them would work out all phases before it again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/request-log/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def apply_request_log(api_request: DataFrame, t: Tables) -> JobResult:
    api_request = stage_by_route(api_request)
    reg = customers.register_customers(api_request, t["shopper"])
    upd = customers.update_customers(api_request, reg.tables["shopper"])
    added = products.add_products(api_request, t["product"], t["product_class"])
    priced = products.update_product_prices(api_request, added.tables["product"])
    # Customers and products created by requests exist only for later requests.
    registered = written(reg.outcomes, "registrations")
    new_customers = registered.filter(F.col("status") == "accepted").select(
        "customer_id", F.col("request_id").alias("_since"))
    shoppers_then = written(upd.tables["shopper"].join(new_customers, "customer_id", "left"), "shopper")
    shopper = shoppers_then.select(*t["shopper"].columns)
    new_products = added.tables["added_product"].select("product_code", F.col("request_id").alias("_since"))
    products_then = written(priced.tables["product"].join(new_products, "product_code", "left"), "product")
    flow = stock_flow.apply_stock_requests(api_request, shoppers_then, products_then,
                                           t["bill_of_materials"], t["raw_material"], t["employee"],
                                           t["sales_order"], t["order_detail"], t["payment"], t["production_order"])
    sold, made, bought = flow["checkout"], flow["production"], flow["purchase"]
    status = orders.update_order_statuses(api_request, sold.tables["sales_order"])
    sales_order = written(status.tables["sales_order"], "sales_order")
    assigned = orders.assign_sales_employees(api_request, sales_order, t["employee"])
    staffed = production.assign_production_employees(api_request, made.tables["production_order"], t["employee"])
    ordered = purchasing.create_purchase_orders(api_request, made.tables["raw_material"], t["employee"],
                                                bought.tables["purchase_order"],
                                                bought.tables["purchase_order_detail"])
    dropped = products.delete_products(api_request, made.tables["product"], t["bill_of_materials"],
                                       sold.tables["order_detail"], assigned.tables["sales_order"])
    removed = customers.delete_customers(api_request, shopper, assigned.tables["sales_order"],
                                         sold.tables["order_detail"], sold.tables["payment"],
                                         dropped.tables["product"])
    logins = (rq.route_requests(api_request, rq.LOGIN))
    matched = match_customers(removed.tables["shopper"], logins.filter("ok_json").select(
        "request_id", F.col("j.firstName").alias("first_name"), F.col("j.lastName").alias("last_name"),
        F.col("j.email").alias("email")))
    login_outcomes = (logins.join(matched, "request_id", "left")
                      .select("request_id",
                              F.when(F.col("customer_id").isNotNull(), "accepted").otherwise("rejected").alias("status"),
                              F.when(~F.col("ok_json"), "bad_json")
                               .when(F.col("customer_id").isNull(), "no_match").alias("reason")))
    parts = [upd, added, priced, sold, status, assigned, made, staffed, bought, ordered, dropped, removed]
    outcome = login_outcomes
    for decided in [registered, *(part.outcomes for part in parts)]:
        outcome = outcome.unionByName(decided.select("request_id", "status", "reason"))
    routes = rq.distinct_requests(api_request).select("request_id", "route")
    outcome = routes.join(outcome, "request_id", "left").select(
        "request_id", "route", F.coalesce("status", F.lit("rejected")).alias("status"),
        F.when(F.col("status").isNull(), F.lit("unknown_route")).otherwise(F.col("reason")).alias("reason"))
    tables = {
        "shopper": removed.tables["shopper"],
        "domestic_customer": reg.tables["domestic_customer"],
        "international_customer": reg.tables["international_customer"],
        "product": removed.tables["product"],
        "bill_of_materials": dropped.tables["bill_of_materials"],
        "sales_order": removed.tables["sales_order"],
        "order_detail": removed.tables["order_detail"],
        "payment": removed.tables["payment"],
        "production_order": staffed.tables["production_order"],
        "raw_material": made.tables["raw_material"],
        "purchase_order": ordered.tables["purchase_order"],
        "purchase_order_detail": ordered.tables["purchase_order_detail"],
    }
    return JobResult(report=outcome, outcomes=outcome, tables=tables,
                     rejects=outcome.filter(F.col("status") == "rejected"))
