"""Deleting employees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import JobResult, first_failure, mark_first


def _outcome(req: DataFrame, *extra: str) -> DataFrame:
    return req.select("request_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
                      .alias("status"), "reason",
                      *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in extra])


def delete_employees(requests: DataFrame, employee: DataFrame, sales_order: DataFrame,
                     production_order: DataFrame, purchase_order: DataFrame | None = None) -> JobResult:
    """Delete employees named on no order of any status.

    ``requests`` has request_id and employee_id. Refused: unknown or already
    deleted employees ('employee_not_found') and employees named on a sales,
    production or purchase order ('employee_in_use').
    """
    named = (sales_order.select(F.col("sales_employee_id").alias("employee_id"))
             .unionByName(production_order.select(F.col("responsible_employee_id").alias("employee_id"))))
    if purchase_order is not None:
        named = named.unionByName(purchase_order.select(F.col("responsible_employee_id").alias("employee_id")))
    in_use = named.filter(F.col("employee_id").isNotNull()).distinct().withColumn("_in_use", F.lit(True))
    known = employee.select("employee_id").distinct().withColumn("_known", F.lit(True))
    req = (requests.join(known, "employee_id", "left").join(in_use, "employee_id", "left")
           .withColumn("reason", first_failure((F.col("_known").isNull(), "employee_not_found"),
                                               (F.col("_in_use").isNotNull(), "employee_in_use"))))
    req = mark_first(req, ["employee_id"], F.col("reason").isNull(), "_first")
    req = req.withColumn("reason", F.when(F.col("reason").isNull() & ~F.col("_first"),
                                          F.lit("employee_not_found")).otherwise(F.col("reason")))
    gone = req.filter(F.col("reason").isNull()).select("employee_id")
    report = req.select("request_id", "employee_id", F.col("reason").isNull().alias("deletable"), "reason")
    return JobResult(report=report, outcomes=_outcome(req),
                     tables={"employee": employee.join(gone, "employee_id", "left_anti")},
                     rejects=req.filter(F.col("reason").isNotNull()).select("request_id", "reason"))
