"""Customer jobs: profile updates, deletions and registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import dense_ids, largest_id
from ..functions.numbers import as_long
from ..functions.text import is_blank, js_trim, match_key
from ..operators.inventory import stock_deltas
from ..operators.sales import cascade_delete_orders
from ..sources.requests import (DELETE_CUSTOMER, REGISTER, UPDATE_CUSTOMER, given,
                                route_requests)
from .common import JobResult, first_failure, last_per_key, mark_first, outcomes, rejects

ACTIVE_ORDER_STATUSES = ["New", "Shipped"]  # orders that block deleting their customer


def update_customers(api_request: DataFrame, shopper: DataFrame) -> JobResult:
    """Overwrite phone number and address; unknown customers are no error.

    Per customer the accepted request with the largest request_id wins. The
    report has one row per changed customer with the winning values.
    """
    req = route_requests(api_request, UPDATE_CUSTOMER).withColumn("customer_id", as_long("j.customerId"))
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json"), "bad_json"),
        (F.col("customer_id").isNull() | (F.col("customer_id") == 0), "missing_fields"),
        (~given("phoneNumber") | ~given("address"), "missing_fields")))
    accepted = (req.filter(F.col("reason").isNull())
                   .select("customer_id", "request_id", F.col("j.phoneNumber").alias("phone_number"),
                           F.col("j.address").alias("address"))
                   .join(shopper.select("customer_id"), "customer_id", "left_semi"))
    winners = last_per_key(accepted, ["customer_id"], ["phone_number", "address"])
    new_shopper = (shopper.join(winners.withColumnsRenamed({"phone_number": "_p", "address": "_a"}),
                                "customer_id", "left")
                   .withColumn("phone_number", F.coalesce(F.when(F.col("request_id").isNotNull(), F.col("_p")),
                                                          F.col("phone_number")))
                   .withColumn("address", F.when(F.col("request_id").isNotNull(), F.col("_a"))
                                           .otherwise(F.col("address")))
                   .select(*shopper.columns))
    return JobResult(report=winners.select("customer_id", "phone_number", "address", "request_id"),
                     outcomes=outcomes(req), tables={"shopper": new_shopper}, rejects=rejects(req))


def delete_customers(api_request: DataFrame, shopper: DataFrame, sales_order: DataFrame,
                     order_detail: DataFrame, payment: DataFrame, product: DataFrame,
                     domestic_customer: DataFrame | None = None,
                     international_customer: DataFrame | None = None) -> JobResult:
    """Delete customers with their orders, lines and payments, restocking the lines.

    Refused: unknown or already deleted customers, and customers with an order
    that is New or Shipped. The lines of removed orders (Paid, Cancelled, any
    other status) go back to stock of products matching their code without case
    and trailing spaces.
    """
    req = route_requests(api_request, DELETE_CUSTOMER).withColumn("customer_id", as_long("j.customerId"))
    known = shopper.select("customer_id").distinct().withColumn("_known", F.lit(True))
    active = (sales_order.filter(F.col("order_status").isin(*ACTIVE_ORDER_STATUSES))
              .select("customer_id").distinct().withColumn("_active", F.lit(True)))
    req = (req.join(known, "customer_id", "left").join(active, "customer_id", "left")
              .withColumn("reason", first_failure(
                  (~F.col("ok_json") | F.col("customer_id").isNull(), "bad_request"),
                  (F.col("_known").isNull(), "customer_not_found"),
                  (F.col("_active").isNotNull(), "active_orders"))))
    req = mark_first(req, ["customer_id"], F.col("reason").isNull(), "_first")
    req = req.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first"),
                                          F.lit("customer_not_found")).otherwise(F.col("reason")))
    gone = req.filter(F.col("reason").isNull()).select("customer_id")
    order_counts = sales_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_removed"))
    req = req.join(order_counts, "customer_id", "left").withColumn(
        "orders_removed", F.coalesce("orders_removed", F.lit(0)))
    doomed = sales_order.join(gone, "customer_id", "left_semi").select("order_id")
    kept = cascade_delete_orders(sales_order, order_detail, payment, doomed)
    removed_lines = order_detail.join(doomed, "order_id", "left_semi")
    returned = stock_deltas(removed_lines, removed_lines.limit(0)).select("product_key", "delta")
    restocked = (product.withColumn("product_key", match_key("product_code")).join(returned, "product_key", "left")
                 .withColumn("stock_quantity", (F.col("stock_quantity") + F.coalesce("delta", F.lit(0))).cast("int"))
                 .select(*product.columns))
    tables = {"shopper": shopper.join(gone, "customer_id", "left_anti"), **kept, "product": restocked}
    if domestic_customer is not None:
        tables["domestic_customer"] = domestic_customer.join(gone, "customer_id", "left_anti")
    if international_customer is not None:
        tables["international_customer"] = international_customer.join(gone, "customer_id", "left_anti")
    out = outcomes(req, "orders_removed")
    return JobResult(report=out, outcomes=out, tables=tables, rejects=rejects(req))


def _email_key(c):
    return F.lower(js_trim(c))


def register_customers(api_request: DataFrame, shopper: DataFrame) -> JobResult:
    """Add new customers and their domestic or international link.

    Refused: blank required fields, a domestic registration without region or
    an international one without country, and e-mails already known (ignoring
    case and surrounding white space) to the shop or to an earlier accepted
    registration. Any other customer type adds no link. Accepted requests get
    dense customer ids above the current maximum, in request order.
    """
    req = route_requests(api_request, REGISTER)
    region, country = as_long("j.regionId"), as_long("j.countryId")
    ctype = F.col("j.customerType")
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json"), "bad_json"),
        (is_blank("j.firstName") | is_blank("j.lastName") | is_blank("j.phoneNumber")
         | is_blank("j.email") | is_blank("j.address") | is_blank(ctype), "missing_fields"),
        (((ctype == "domestic") & (region.isNull() | (region == 0)))
         | ((ctype == "international") & (country.isNull() | (country == 0))), "missing_region_or_country")))
    known = shopper.select(_email_key("email").alias("_email")).distinct().withColumn("_taken", F.lit(True))
    req = (req.withColumn("_email", _email_key("j.email")).join(known, "_email", "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_taken").isNotNull(),
                                                                F.lit("email_exists")))))
    req = mark_first(req, ["_email"], F.col("reason").isNull(), "_first")
    req = req.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first"), F.lit("email_exists"))
                                    .otherwise(F.col("reason")))
    start = shopper.agg(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    accepted = dense_ids(req.filter(F.col("reason").isNull()).select("request_id"), ["request_id"],
                         "customer_id", start_after=start)
    req = (req.join(accepted, "request_id", "left")
              .withColumn("link", F.when(ctype == "domestic", F.lit("domestic"))
                                   .when(ctype == "international", F.lit("international"))))
    new_rows = req.filter(F.col("reason").isNull())
    customers = new_rows.select("customer_id", js_trim("j.firstName").alias("first_name"),
                                js_trim("j.lastName").alias("last_name"),
                                js_trim("j.phoneNumber").alias("phone_number"),
                                js_trim("j.email").alias("email"), js_trim("j.address").alias("address"))
    out = outcomes(req, "customer_id", "link")
    return JobResult(
        report=out, outcomes=out,
        tables={"shopper": shopper.unionByName(customers),
                "domestic_customer": new_rows.filter(F.col("link") == "domestic")
                                             .select("customer_id", region.alias("region_id")),
                "international_customer": new_rows.filter(F.col("link") == "international")
                                                  .select("customer_id", country.alias("country_id"))},
        rejects=rejects(req))


def assign_ids(registrations: JobResult) -> DataFrame:
    """Customer ids given to accepted registrations: request_id, customer_id."""
    return (registrations.outcomes.filter(F.col("status") == "accepted")
            .select("request_id", "customer_id"))
