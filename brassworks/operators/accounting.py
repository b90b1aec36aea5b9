"""Figures for the books: what the material in stock is worth, what customers still owe."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_total
from ..functions.prefix import units_before
from .sales import CANCELLED


def value_material_stock(raw_material: DataFrame, purchase_order: DataFrame, purchase_order_detail: DataFrame) -> DataFrame:
    """The value of every material in stock at the prices last paid.

    Returns ``material_id, stock_quantity, purchased_units, stock_value``. The units in stock are
    taken to be those bought last; units that no purchase covers are worth the material's own price.
    Cancelled purchases and lines without units don't count. A stock of 0 or below is worth nothing.
    """
    bought = purchase_order.filter(F.col("order_status") != CANCELLED).select("purchase_order_id", "order_date")
    lines = (purchase_order_detail.filter("quantity_ordered > 0").join(bought, "purchase_order_id")
             .withColumn("quantity_ordered", F.col("quantity_ordered").cast("bigint")))
    lines = units_before(lines, "material_id", F.to_date("order_date"),
                         [F.desc("order_date"), F.desc("purchase_order_id"), F.desc("purchase_order_detail_id")],
                         "quantity_ordered", "_later", latest_first=True)
    stock = raw_material.select("material_id", F.greatest("stock_quantity", F.lit(0)).cast("bigint").alias("_stock"))
    taken = F.least(F.col("quantity_ordered"), F.col("_stock") - F.col("_later"))
    covered = (lines.join(stock, "material_id").filter("_later < _stock").withColumn("_taken", taken)
               .groupBy("material_id").agg(F.sum("_taken").alias("purchased_units"), F.sum(line_total("_taken", "unit_price")).alias("_paid")))
    units = F.coalesce("purchased_units", F.lit(0).cast("bigint"))
    rest = F.greatest("stock_quantity", F.lit(0)).cast("bigint") - units
    value = F.coalesce("_paid", F.lit(0)) + line_total(rest, "unit_price")
    return raw_material.join(covered, "material_id", "left").select(
        "material_id", "stock_quantity", units.alias("purchased_units"), value.cast("decimal(31,2)").alias("stock_value"))


VALUE_MATERIAL_STOCK_SQL = """
WITH lines AS (
  SELECT d.material_id, d.quantity_ordered AS units, d.unit_price,
         COALESCE(SUM(d.quantity_ordered) OVER (
           PARTITION BY d.material_id ORDER BY o.order_date DESC, o.purchase_order_id DESC, d.purchase_order_detail_id DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM purchase_order_detail d
  JOIN purchase_order o ON o.purchase_order_id = d.purchase_order_id AND o.order_status <> 'Cancelled'
  WHERE d.quantity_ordered > 0
), covered AS (
  SELECT m.material_id, SUM(LEAST(l.units, m.stock_quantity - l.later)) AS units,
         SUM(LEAST(l.units, m.stock_quantity - l.later) * l.unit_price) AS paid
  FROM raw_material m JOIN lines l ON l.material_id = m.material_id AND l.later < m.stock_quantity
  GROUP BY m.material_id
)
SELECT m.material_id, m.stock_quantity, CAST(COALESCE(c.units, 0) AS BIGINT) AS purchased_units,
       CAST(COALESCE(c.paid, 0) + (GREATEST(m.stock_quantity, 0) - COALESCE(c.units, 0)) * m.unit_price AS DECIMAL(31,2)) AS stock_value
FROM raw_material m LEFT JOIN covered c ON c.material_id = m.material_id
"""


def age_receivables(sales_order: DataFrame, order_detail: DataFrame, payment: DataFrame,
                    day: datetime.date = datetime.date(2026, 12, 31)) -> DataFrame:
    """What every customer owes on ``day``, by age of the debt, and what was paid too much.

    Returns ``customer_id, currency, due_30, due_60, due_90, due_older, overpaid``. An order bills the
    sum of its lines, a Cancelled one nothing, and Completed payments count. An overpaid order lowers
    no other order's debt, and currencies are kept apart.
    """
    billed = order_detail.groupBy("order_id").agg(F.sum(line_total()).alias("_billed"))
    paid = payment.filter("payment_status = 'Completed'").groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    bill = F.when(F.col("order_status") == CANCELLED, F.lit(0)).otherwise(F.coalesce("_billed", F.lit(0)))
    orders = (sales_order.join(billed, "order_id", "left").join(paid, "order_id", "left")
              .select("customer_id", F.upper(F.trim("used_currency")).alias("currency"),
                      (bill - F.coalesce("_paid", F.lit(0))).alias("_open"), F.datediff(F.lit(day), F.to_date("order_date")).alias("_age"))
              .filter("_open <> 0"))
    debt, age = F.col("_open") > 0, F.col("_age")
    columns = {"due_30": debt & (age <= 30), "due_60": debt & age.between(31, 60), "due_90": debt & age.between(61, 90),
               "due_older": debt & (age > 90), "overpaid": ~debt}
    sums = [F.coalesce(F.sum(F.when(rule, F.abs("_open"))), F.lit(0)).cast("decimal(31,2)").alias(name) for name, rule in columns.items()]
    return orders.groupBy("customer_id", "currency").agg(*sums)


AGE_RECEIVABLES_SQL = """
WITH billed AS (SELECT order_id, SUM(quantity * unit_price) AS total FROM order_detail GROUP BY order_id),
paid AS (SELECT order_id, SUM(amount) AS total FROM payment WHERE payment_status = 'Completed' GROUP BY order_id),
orders AS (
  SELECT o.customer_id, UPPER(TRIM(o.used_currency)) AS currency,
         CASE WHEN o.order_status = 'Cancelled' THEN 0 ELSE COALESCE(b.total, 0) END - COALESCE(p.total, 0) AS open,
         DATE_DIFF('day', CAST(o.order_date AS DATE), DATE '2026-12-31') AS age
  FROM sales_order o LEFT JOIN billed b ON b.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id
)
SELECT customer_id, currency,
       CAST(COALESCE(SUM(open) FILTER (WHERE open > 0 AND age <= 30), 0) AS DECIMAL(31,2)) AS due_30,
       CAST(COALESCE(SUM(open) FILTER (WHERE open > 0 AND age BETWEEN 31 AND 60), 0) AS DECIMAL(31,2)) AS due_60,
       CAST(COALESCE(SUM(open) FILTER (WHERE open > 0 AND age BETWEEN 61 AND 90), 0) AS DECIMAL(31,2)) AS due_90,
       CAST(COALESCE(SUM(open) FILTER (WHERE open > 0 AND age > 90), 0) AS DECIMAL(31,2)) AS due_older,
       CAST(COALESCE(-SUM(open) FILTER (WHERE open < 0), 0) AS DECIMAL(31,2)) AS overpaid
FROM orders WHERE open <> 0 GROUP BY customer_id, currency
"""
