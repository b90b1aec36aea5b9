"""Sales order jobs: status changes and sales staff assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import as_long
from ..functions.text import match_key
from ..sources.requests import ASSIGN_SALES, UPDATE_STATUS, route_requests
from ..sources.schema import SALES_STATUSES
from .common import JobResult, first_failure, last_per_key, outcomes, rejects


def update_order_statuses(api_request: DataFrame, sales_order: DataFrame) -> JobResult:
    """Change order statuses; only the four status words, spelled exactly, are allowed.

    Any status may follow any other, and cancelling returns no stock or money.
    Per order the accepted request with the largest request_id wins.
    """
    known = sales_order.select("order_id").withColumn("_known", F.lit(True))
    req = (route_requests(api_request, UPDATE_STATUS).withColumn("order_id", as_long("j.orderId"))
           .join(known, "order_id", "left"))
    status = F.col("j.newStatus")
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json"), "bad_json"),
        (F.col("order_id").isNull() | (F.col("order_id") == 0) | status.isNull() | (status == ""),
         "missing_fields"),
        (~status.isin(*SALES_STATUSES), "invalid_status"),
        (F.col("_known").isNull(), "order_not_found")))
    winners = last_per_key(req.filter(F.col("reason").isNull()).select("order_id", "request_id",
                                                                       status.alias("order_status")),
                           ["order_id"], ["order_status"])
    new_orders = (sales_order.join(winners.withColumnRenamed("order_status", "_s"), "order_id", "left")
                  .withColumn("order_status", F.coalesce("_s", "order_status"))
                  .select(*sales_order.columns))
    return JobResult(report=winners.select("order_id", "order_status", "request_id"),
                     outcomes=outcomes(req), tables={"sales_order": new_orders}, rejects=rejects(req))


def assign_employees(requests: DataFrame, orders: DataFrame, employee: DataFrame, *, order_key: str,
                     body_order_field: str, assignee_col: str, role: str, role_reason: str,
                     table_name: str) -> JobResult:
    """Assign staff of one role to orders of one kind.

    Refused: unreadable body or missing ids; unknown order; no employee with
    that id whose role, lower-cased without trailing spaces, is ``role``. Per
    order the accepted request with the largest request_id wins.
    """
    known = orders.select(order_key).withColumn("_known", F.lit(True))
    eligible = (employee.filter(match_key("role") == role.lower())
                .select(F.col("employee_id").alias("_emp")).distinct().withColumn("_eligible", F.lit(True)))
    req = (requests.withColumn(order_key, as_long(f"j.{body_order_field}"))
           .withColumn("_emp", as_long("j.employeeId"))
           .join(known, order_key, "left").join(eligible, "_emp", "left"))
    req = req.withColumn("reason", first_failure(
        (~F.col("ok_json") | F.col(order_key).isNull() | F.col("_emp").isNull(), "bad_request"),
        (F.col("_known").isNull(), "order_not_found"),
        (F.col("_eligible").isNull(), role_reason)))
    winners = last_per_key(req.filter(F.col("reason").isNull())
                              .select(order_key, "request_id", F.col("_emp").alias(assignee_col)),
                           [order_key], [assignee_col])
    new_orders = (orders.join(winners.select(order_key, F.col(assignee_col).alias("_new")), order_key, "left")
                  .withColumn(assignee_col, F.coalesce("_new", assignee_col))
                  .select(*orders.columns))
    return JobResult(report=winners.select(order_key, assignee_col, "request_id"), outcomes=outcomes(req),
                     tables={table_name: new_orders}, rejects=rejects(req))


def assign_sales_employees(api_request: DataFrame, sales_order: DataFrame, employee: DataFrame) -> JobResult:
    """Assign sales staff to sales orders; the employee's role must be Sales."""
    return assign_employees(route_requests(api_request, ASSIGN_SALES), sales_order, employee,
                            order_key="order_id", body_order_field="orderId",
                            assignee_col="sales_employee_id", role="Sales",
                            role_reason="not_sales_employee", table_name="sales_order")
