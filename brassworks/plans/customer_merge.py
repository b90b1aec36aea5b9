"""Merging customers who registered more than once under the same e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import js_trim
from ..session import cut_lineage
from .common import JobResult


def duplicate_customers(shopper: DataFrame) -> DataFrame:
    """Customers to remove, with the one that stays: ``customer_id, kept_customer_id``.

    E-mails are compared in lower case without white space at either end; empty ones equal nothing.
    The lowest id stays. Only e-mails that occur more than once meet the table again.
    """
    keyed = (shopper.select("customer_id", F.lower(js_trim("email")).alias("_email"))
             .filter(F.col("_email") != ""))
    groups = (keyed.groupBy("_email").agg(F.min("customer_id").alias("kept_customer_id"), F.count(F.lit(1)).alias("_n"))
              .filter("_n > 1").drop("_n"))
    return (keyed.join(groups, "_email").filter("customer_id <> kept_customer_id")
            .select("customer_id", "kept_customer_id"))


def move_to_kept(table: DataFrame, merged: DataFrame) -> DataFrame:
    """``table`` with the ids of removed customers replaced; all its rows stay."""
    return (table.join(merged, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("kept_customer_id", "customer_id")).select(*table.columns))


def merge_duplicate_customers(shopper: DataFrame, sales_order: DataFrame, **referring: DataFrame) -> JobResult:
    """Leave one customer per e-mail and give it the orders of the others.

    The customer that stays keeps its own values, whatever the names. ``referring`` are further
    tables with a ``customer_id`` that must follow, such as ``cart_session``. The report has
    ``customer_id, kept_customer_id, orders_moved`` for every removed customer.
    """
    merged = cut_lineage(duplicate_customers(shopper))
    moved = (sales_order.join(merged, "customer_id", "left_semi").groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("orders_moved")))
    report = (merged.join(moved, "customer_id", "left")
              .withColumn("orders_moved", F.coalesce("orders_moved", F.lit(0).cast("bigint"))))
    tables = {"shopper": shopper.join(merged, "customer_id", "left_anti").select(*shopper.columns)}
    tables |= {name: move_to_kept(table, merged) for name, table in {"sales_order": sales_order, **referring}.items()}
    return JobResult(report=report, outcomes=report, tables=tables)


MERGE_DUPLICATE_CUSTOMERS_SQL = r"""
WITH keyed AS (
  SELECT customer_id, LOWER(REGEXP_REPLACE(email, '^\s+|\s+$', '', 'g')) AS email FROM shopper
), groups AS (
  SELECT customer_id, MIN(customer_id) OVER (PARTITION BY email) AS kept_customer_id FROM keyed WHERE email <> ''
)
SELECT g.customer_id, g.kept_customer_id,
       (SELECT COUNT(*) FROM sales_order o WHERE o.customer_id = g.customer_id) AS orders_moved
FROM groups g WHERE g.customer_id <> g.kept_customer_id
"""
