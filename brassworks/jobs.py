"""Entry points: read the tables of a data folder and run one job.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``<folder>/<table>.parquet``), and returns the job's result
DataFrame without running it. The DataFrame-level functions in
``brassworks.operators`` and ``brassworks.plans`` take the tables directly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.numbers import as_long
from .operators import accounting, carts, catalog, forecast, inventory, people, planning, quality, recall, repeat_orders, sales
from .operators import sales_analysis
from .operators import production as production_reports
from .plans import cart_checkout, checkout, customer_merge, customers, defaults, employees, office_log, office_purchases, office_sales, office_staff, orders
from .plans import production, products, purchasing, request_log
from .plans import bulk_load as bulk_loading
from .sources import requests as rq
from .sources.publish import publish_tables, read_published
from .sources.tables import Tables, load_report
from .sources.json_sink import export_json, read_json_records
from .session import checkpoint_dir


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's output, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/outputs/{job}-{uuid.uuid4().hex}"


def _run(spark: SparkSession, result, job: str, out_folder: str | None) -> DataFrame:
    """Write a job's changed tables, report and quarantine, and return the report as written."""
    path = result.write(out_folder or output_folder(spark, job))
    return spark.read.parquet(path)


def _write(spark: SparkSession, frames: dict[str, DataFrame], returned: str, job: str, out_folder: str | None) -> DataFrame:
    """Write a job's tables to a new folder and return one of them as written."""
    base = (out_folder or output_folder(spark, job)).rstrip("/")
    for name, frame in frames.items():
        frame.write.mode("errorifexists").parquet(f"{base}/{name}.parquet")
    return spark.read.parquet(f"{base}/{returned}.parquet")


# Catalogue
def product_stock_status(spark, folder):
    return catalog.product_stock_status(_t(spark, folder)["product"])


def price_with_vat(spark, folder):
    return catalog.price_with_vat(_t(spark, folder)["product"])


def effective_price(spark, folder):
    return catalog.effective_price(_t(spark, folder)["product"])


def search_products(spark, folder, search: str | None = None, limit: int = 500):
    return catalog.search_products(_t(spark, folder)["product"], search, limit)


def filter_products(spark, folder, class_id: int | None = None, collection_id: int | None = None,
                    limit: int = 500):
    return catalog.filter_products(_t(spark, folder)["product"], class_id, collection_id, limit)


def list_product_classes(spark, folder):
    return catalog.list_product_classes(_t(spark, folder)["product_class"])


# Stock and materials
def material_stock_status(spark, folder):
    return inventory.material_stock_status(_t(spark, folder)["raw_material"])


def material_reorder_report(spark, folder):
    return inventory.material_reorder_report(_t(spark, folder)["raw_material"])


def list_materials(spark, folder):
    return inventory.list_materials(_t(spark, folder)["raw_material"])


def product_bom(spark, folder):
    t = _t(spark, folder)
    return inventory.product_bom(t["bill_of_materials"], t["raw_material"], t["product"])


def bom_availability(spark, folder):
    t = _t(spark, folder)
    return inventory.bom_availability(t["product"], t["bill_of_materials"], t["raw_material"])


def plan_material_purchases(spark, folder):
    t = _t(spark, folder)
    return planning.plan_material_purchases(t["production_order"], t["bill_of_materials"], t["raw_material"],
                                            t["purchase_order"], t["purchase_order_detail"])


def value_material_stock(spark, folder):
    t = _t(spark, folder)
    return accounting.value_material_stock(t["raw_material"], t["purchase_order"], t["purchase_order_detail"])


def trace_production_runs(spark, folder):
    t = _t(spark, folder)
    return recall.trace_production_runs(t["production_order"], t["order_detail"], t["sales_order"], t["product"])


# Sales
def order_line_totals(spark, folder):
    return sales.order_line_totals(_t(spark, folder)["order_detail"])


def best_selling_products(spark, folder):
    t = _t(spark, folder)
    return sales.best_selling_products(t["order_detail"], t["sales_order"], t["product"])


def top_sellers(spark, folder, n: int = 3):
    return sales.top_sellers(best_selling_products(spark, folder), n)


def export_best_sellers_json(spark, folder, out_folder: str | None = None):
    """Write the best sellers as JSON lines to ``out_folder`` (a new folder) and read them back."""
    target = out_folder or f"{checkpoint_dir(spark).rstrip('/')}/exports/best-sellers-{uuid.uuid4().hex}"
    export_json(best_selling_products(spark, folder), target)
    return read_json_records(spark, target, best_selling_products(spark, folder).schema)


def sales_order_totals(spark, folder):
    t = _t(spark, folder)
    return sales.sales_order_totals(t["sales_order"], t["order_detail"])


def recalculate_order_totals(spark, folder, out_folder: str | None = None):
    """The written ``sales_order``; orders whose new total does not fit its column are in quarantine."""
    t = _t(spark, folder)
    updated, refused = sales.recalculate_order_totals(t["sales_order"], t["order_detail"])
    return _write(spark, {"sales_order": updated, "_quarantine": refused}, "sales_order", "recalculate_order_totals", out_folder)


def stale_order_totals(spark, folder):
    t = _t(spark, folder)
    return sales.stale_order_totals(t["sales_order"], t["order_detail"])


def settle_orders(spark, folder, settled_status: str = "New", out_folder: str | None = None):
    t = _t(spark, folder)
    report, updated = sales.settle_orders(t["sales_order"], t["payment"], settled_status=settled_status)
    return _write(spark, {"sales_order": updated, "_report": report}, "_report", "settle_orders", out_folder)


def customer_orders(spark, folder):
    t = _t(spark, folder)
    return sales.customer_orders(t["sales_order"], t["shopper"])


def order_lines(spark, folder):
    t = _t(spark, folder)
    return sales.order_lines(t["order_detail"], t["sales_order"])


def order_total(spark, folder):
    t = _t(spark, folder)
    keys = (rq.route_requests(t["api_request"], rq.UPDATE_STATUS).filter("ok_json")
            .select(as_long("j.orderId").alias("order_id")).filter(F.col("order_id").isNotNull()))
    return sales.order_total(t["sales_order"], keys)


def list_sales_orders(spark, folder, limit: int = 500):
    return sales.list_sales_orders(_t(spark, folder)["sales_order"], limit)


def cascade_delete_cancelled_orders(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    report, kept = sales.cascade_delete_cancelled_orders(t["sales_order"], t["order_detail"], t["payment"])
    return _write(spark, {**kept, "_report": report}, "_report", "cascade_delete_cancelled_orders", out_folder)


def bought_together(spark, folder, k: int = 5):
    t = _t(spark, folder)
    return sales_analysis.bought_together(t["order_detail"], t["sales_order"], t["product"], k)


def sales_trends(spark, folder):
    t = _t(spark, folder)
    return sales_analysis.sales_trends(t["sales_order"], t["order_detail"])


def age_receivables(spark, folder):
    t = _t(spark, folder)
    return accounting.age_receivables(t["sales_order"], t["order_detail"], t["payment"])


def predict_repeat_orders(spark, folder):
    return repeat_orders.predict_repeat_orders(_t(spark, folder)["sales_order"])


def forecast_demand(spark, folder):
    t = _t(spark, folder)
    return forecast.forecast_demand(t["order_detail"], t["sales_order"], t["product"])


# People
def list_employees(spark, folder):
    return people.list_employees(_t(spark, folder)["employee"])


def list_customers(spark, folder):
    return people.list_customers(_t(spark, folder)["shopper"])


def employees_by_role(spark, folder):
    return people.employees_by_role(_t(spark, folder)["employee"])


def first_sales_employee(spark, folder):
    return people.first_sales_employee(_t(spark, folder)["employee"])


def assignment_candidates(spark, folder):
    t = _t(spark, folder)
    return people.assignment_candidates(t["sales_order"], t["production_order"], t["employee"])


def customer_profiles(spark, folder):
    t = _t(spark, folder)
    keys = (rq.route_requests(t["api_request"], rq.UPDATE_CUSTOMER).filter("ok_json")
            .select(as_long("j.customerId").alias("customer_id")).filter(F.col("customer_id").isNotNull()))
    return people.customer_profiles(t["shopper"], keys)


def match_customers(spark, folder):
    t = _t(spark, folder)
    logins = (rq.route_requests(t["api_request"], rq.LOGIN).filter("ok_json")
              .select("request_id", F.col("j.firstName").alias("first_name"),
                      F.col("j.lastName").alias("last_name"), F.col("j.email").alias("email")))
    return people.match_customers(t["shopper"], logins)


# Data quality
def _checked(spark, folder, names):
    t = _t(spark, folder)
    return {n: t[n] for n in names}


def check_required(spark, folder):
    return quality.check_required(_checked(spark, folder, quality.CHECKED_TABLES + quality.EVENT_TABLES))


def check_types(spark, folder):
    return quality.check_types(_checked(spark, folder, quality.CHECKED_TABLES))


def check_values(spark, folder):
    return quality.check_values(_checked(spark, folder, quality.CHECKED_TABLES))


def check_unique(spark, folder):
    return quality.check_unique(_checked(spark, folder, quality.CHECKED_TABLES))


def check_references(spark, folder):
    return quality.check_references(_checked(spark, folder, quality.CHECKED_TABLES))


def unknown_order_products(spark, folder):
    t = _t(spark, folder)
    return quality.unknown_order_products(t["order_detail"], t["product"])


def unknown_production_products(spark, folder):
    t = _t(spark, folder)
    return quality.unknown_production_products(t["production_order"], t["product"])


def load_tables(spark, folder, out_folder: str | None = None):
    """Row and bad-row counts per table; typed copies and quarantined rows go to ``out_folder``."""
    target = out_folder or output_folder(spark, "load_tables")
    load_report(spark, folder, out_folder=target).write.parquet(f"{target}/_report.parquet")
    return spark.read.parquet(f"{target}/_report.parquet")


# Request log
def ingest_requests(spark, folder, out_folder: str | None = None):
    """The flat requests as written, beside the unreadable ones and the counts of repeats dropped."""
    rows, quarantine, counts = rq.ingest_requests(_t(spark, folder)["api_request"])
    return _write(spark, {"requests": rows, "_quarantine": quarantine, "_counts": counts}, "requests", "ingest_requests", out_folder)


def apply_stock_deltas(spark, folder, deltas: DataFrame, out_folder: str | None = None):
    """Change the folder's product stock by ``deltas`` (``product_key, delta``), all or nothing.

    The products that would fall below 0 are written to quarantine.
    """
    report, product, offenders = inventory.apply_stock_deltas(_t(spark, folder)["product"], deltas)
    return _write(spark, {"product": product, "_quarantine": offenders, "_report": report}, "_report", "apply_stock_deltas", out_folder)


def delete_employees(spark, folder, requests: DataFrame, out_folder: str | None = None):
    """Delete the employees named by ``requests`` (``request_id, employee_id``) unless an order names them."""
    t = _t(spark, folder)
    result = employees.delete_employees(requests, t["employee"], t["sales_order"], t["production_order"])
    return _run(spark, result, "delete_employees", out_folder)


def update_customers(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, customers.update_customers(t["api_request"], t["shopper"]), "update_customers", out_folder)


def delete_customers(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = customers.delete_customers(t["api_request"], t["shopper"], t["sales_order"], t["order_detail"],
                                        t["payment"], t["product"])
    return _run(spark, result, "delete_customers", out_folder)


def merge_duplicate_customers(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, customer_merge.merge_duplicate_customers(t["shopper"], t["sales_order"]),
                "merge_duplicate_customers", out_folder)


def register_customers(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, customers.register_customers(t["api_request"], t["shopper"]), "register_customers",
                out_folder)


def assign_ids(spark, folder):
    t = _t(spark, folder)
    return customers.assign_ids(customers.register_customers(t["api_request"], t["shopper"]))


def add_products(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, products.add_products(t["api_request"], t["product"], t["product_class"]), "add_products",
                out_folder)


def update_product_prices(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, products.update_product_prices(t["api_request"], t["product"]), "update_product_prices",
                out_folder)


def delete_products(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = products.delete_products(t["api_request"], t["product"], t["bill_of_materials"],
                                      t["order_detail"], t["sales_order"])
    return _run(spark, result, "delete_products", out_folder)


def update_order_statuses(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, orders.update_order_statuses(t["api_request"], t["sales_order"]), "update_order_statuses",
                out_folder)


def assign_sales_employees(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, orders.assign_sales_employees(t["api_request"], t["sales_order"], t["employee"]),
                "assign_sales_employees", out_folder)


def assign_production_employees(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = production.assign_production_employees(t["api_request"], t["production_order"], t["employee"])
    return _run(spark, result, "assign_production_employees", out_folder)


def checkout_result(spark, folder):
    t = _t(spark, folder)
    return checkout.checkout_orders(t["api_request"], t["shopper"], t["product"], t["sales_order"],
                                    t["order_detail"], t["payment"])


def checkout_orders(spark, folder, out_folder: str | None = None):
    return _run(spark, checkout_result(spark, folder), "checkout_orders", out_folder)


def checkout_from_carts(spark, folder, out_folder: str | None = None):
    """Check out every finished cart for the customer of its session, and write the changed tables."""
    t = _t(spark, folder)
    result = cart_checkout.checkout_from_carts(t["cart_event"], t["product"], t["cart_session"], t["shopper"], t["sales_order"],
                                               t["order_detail"], t["payment"])
    return _run(spark, result, "checkout_from_carts", out_folder)


def best_sellers_after_checkouts(spark, folder):
    result = checkout_result(spark, folder)
    t = _t(spark, folder)
    return sales.best_selling_products(result.tables["order_detail"], result.tables["sales_order"], t["product"])


def production_result(spark, folder):
    t = _t(spark, folder)
    return production.execute_production(t["api_request"], t["product"], t["bill_of_materials"],
                                         t["raw_material"], t["employee"], t["production_order"])


def execute_production(spark, folder, out_folder: str | None = None):
    return _run(spark, production_result(spark, folder), "execute_production", out_folder)


def material_reorder_after_production(spark, folder):
    return inventory.material_reorder_report(production_result(spark, folder).tables["raw_material"])


def purchase_materials(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, purchasing.purchase_materials(t["api_request"], t["raw_material"], t["employee"]),
                "purchase_materials", out_folder)


def create_purchase_orders(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, purchasing.create_purchase_orders(t["api_request"], t["raw_material"], t["employee"]),
                "create_purchase_orders", out_folder)


# Back office commands
def create_sales_orders(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = office_sales.create_sales_orders(t["office_request"], t["sales_order"], t["shopper"], t["employee"])
    return _run(spark, result, "create_sales_orders", out_folder)


def add_order_lines(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = office_sales.add_order_lines(t["office_request"], t["sales_order"], t["order_detail"], t["product"])
    return _run(spark, result, "add_order_lines", out_folder)


def add_payments(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = office_sales.add_payments(t["office_request"], t["sales_order"], t["payment"])
    return _run(spark, result, "add_payments", out_folder)


def link_customers(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, office_sales.link_customers(t["office_request"], t["shopper"]), "link_customers", out_folder)


def add_purchase_lines(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = office_purchases.add_purchase_lines(t["office_request"], t["purchase_order"], t["purchase_order_detail"],
                                                 t["raw_material"])
    return _run(spark, result, "add_purchase_lines", out_folder)


def update_purchase_statuses(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, office_purchases.update_purchase_statuses(t["office_request"], t["purchase_order"]),
                "update_purchase_statuses", out_folder)


def assign_purchase_employees(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    result = office_purchases.assign_purchase_employees(t["office_request"], t["purchase_order"], t["employee"])
    return _run(spark, result, "assign_purchase_employees", out_folder)


def add_employees(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, office_staff.add_employees(t["office_request"], t["employee"]), "add_employees", out_folder)


def update_employee_roles(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, office_staff.update_employee_roles(t["office_request"], t["employee"]), "update_employee_roles",
                out_folder)


def apply_office_log(spark, folder, out_folder: str | None = None):
    t = _t(spark, folder)
    return _run(spark, office_log.apply_office_log(t["office_request"], t), "apply_office_log", out_folder)


# Carts
def replay_carts(spark, folder):
    t = _t(spark, folder)
    return carts.replay_carts(t["cart_event"], t["product"])


def cart_totals(spark, folder):
    return carts.cart_totals(replay_carts(spark, folder))


def list_production_orders(spark, folder):
    t = _t(spark, folder)
    return production_reports.list_production_orders(t["production_order"], t["product"], t["employee"])


# Purchasing history
def purchase_line_totals(spark, folder):
    return purchasing.purchase_line_totals(_t(spark, folder)["purchase_order_detail"])


def recalculate_purchase_totals(spark, folder):
    t = _t(spark, folder)
    return purchasing.recalculate_purchase_totals(t["purchase_order"], t["purchase_order_detail"])


def list_purchase_orders(spark, folder):
    """Purchase history newest first; the folder stores no supplier names."""
    t = _t(spark, folder)
    return purchasing.list_purchase_orders(t["purchase_order"], t["employee"])


def apply_defaults(spark, folder):
    """Add-product requests as stored rows, with declared defaults for omitted columns."""
    return defaults.product_requests_with_defaults(_t(spark, folder)["api_request"])


BULK_TABLES = ["shopper", "product", "raw_material", "bill_of_materials", "sales_order", "order_detail", "payment"]


def bulk_load(spark, folder, out_folder: str | None = None):
    """Load the rows of ``folder``'s tables, ids kept, into a new folder; report per table.

    The loaded tables, the refused rows and the report become visible together.
    """
    t = _t(spark, folder)
    report, tables, refused = bulk_loading.bulk_load({"product_class": t["product_class"]}, {n: t[n] for n in BULK_TABLES})
    target = out_folder or output_folder(spark, "bulk_load")
    quarantine = {f"_quarantine_{name}": rows for name, rows in refused.items()}
    publish_tables(spark, {**tables, **quarantine, "_report": report}, target)
    return read_published(spark, target)["_report"]


def apply_request_log(spark, folder):
    t = _t(spark, folder)
    return request_log.apply_request_log(t["api_request"], t).report
