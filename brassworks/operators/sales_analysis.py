"""What sales show over time and over orders: products bought together, monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_total
from ..functions.spread import spread_by
from ..session import cut_lineage
from .sales import CANCELLED


def counted_lines(order_detail: DataFrame, sales_order: DataFrame, product: DataFrame) -> DataFrame:
    """Lines that count as sales, with their order's date: known orders not Cancelled, known products."""
    orders = sales_order.filter(F.col("order_status") != CANCELLED).select("order_id", "order_date")
    return (order_detail.select("order_id", "product_code", "quantity").join(orders, "order_id")
            .join(product.select("product_code"), "product_code", "left_semi"))


def bought_together(order_detail: DataFrame, sales_order: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` products most often found in the same orders.

    Returns ``product_code, companion_code, orders_together, place``. An order counts once for a
    pair. Every pair is counted in one direction only. The pairs are spread over as many tasks as
    their number needs, and each task ranks its own part of a product's companions first, so that a
    product bought with nearly all others is never ranked in one place.
    """
    lines = counted_lines(order_detail, sales_order, product).select("order_id", "product_code")
    lines = cut_lineage(spread_by(lines, order_detail.count(), "order_id").distinct())
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    found, n_lines = sizes.agg(F.sum(F.expr("n * (n - 1) div 2")), F.sum("n")).first()
    lines = spread_by(lines, n_lines or 0, "order_id")
    others = lines.withColumnRenamed("product_code", "companion_code")
    pairs = lines.join(others, "order_id").filter(F.col("product_code") < F.col("companion_code"))
    pairs = (spread_by(pairs.select("product_code", "companion_code"), found or 0, "product_code", "companion_code")
             .groupBy("product_code", "companion_code").agg(F.count(F.lit(1)).alias("orders_together")))
    both = F.explode(F.array(F.struct("product_code", "companion_code"),
                             F.struct(F.col("companion_code").alias("product_code"),
                                      F.col("product_code").alias("companion_code"))))
    ranked = Window.partitionBy("product_code").orderBy(F.desc("orders_together"), "companion_code")
    return (pairs.select(both.alias("_pair"), "orders_together").select("_pair.*", "orders_together")
            .withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= k))


BOUGHT_TOGETHER_SQL = """
WITH counted AS (
  SELECT DISTINCT d.order_id, d.product_code
  FROM order_detail d
  JOIN sales_order o ON o.order_id = d.order_id AND o.order_status <> 'Cancelled'
  JOIN product p ON p.product_code = d.product_code
), pairs AS (
  SELECT a.product_code, b.product_code AS companion_code, COUNT(*) AS orders_together
  FROM counted a JOIN counted b ON b.order_id = a.order_id AND b.product_code <> a.product_code
  GROUP BY a.product_code, b.product_code
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY orders_together DESC, companion_code) AS place
  FROM pairs
)
SELECT product_code, companion_code, orders_together, CAST(place AS INTEGER) AS place FROM ranked WHERE place <= 5
"""


def sales_trends(sales_order: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Orders, units and revenue per month, country and currency, beside the revenue of the month before.

    Returns ``month, country_id, currency, orders, units, revenue, revenue_before``. Revenue is the
    sum of the lines, not the stored total. Orders without lines count with nothing sold; Cancelled
    ones don't count. ``revenue_before`` is 0 when nothing was ordered in the calendar month just
    before, even if there were sales earlier.
    """
    sums = order_detail.groupBy("order_id").agg(F.sum("quantity").alias("_units"), F.sum(line_total()).alias("_revenue"))
    keys = [F.trunc("order_date", "month").alias("month"), "country_id", F.upper(F.trim("used_currency")).alias("currency")]
    months = (sales_order.filter(F.col("order_status") != CANCELLED).join(sums, "order_id", "left")
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("_units"), F.lit(0).cast("bigint")).alias("units"),
                   F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(31,2)").alias("revenue")))
    earlier = Window.partitionBy("country_id", "currency").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.when(follows, F.lag("revenue").over(earlier)).otherwise(F.lit(0)).cast("decimal(31,2)")
    return months.withColumn("revenue_before", before)


SALES_TRENDS_SQL = """
WITH sums AS (
  SELECT order_id, SUM(quantity) AS units, SUM(quantity * unit_price) AS revenue FROM order_detail GROUP BY order_id
), months AS (
  SELECT CAST(DATE_TRUNC('month', o.order_date) AS DATE) AS month, o.country_id, UPPER(TRIM(o.used_currency)) AS currency,
         COUNT(*) AS orders, CAST(COALESCE(SUM(s.units), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(s.revenue), 0) AS DECIMAL(31,2)) AS revenue
  FROM sales_order o LEFT JOIN sums s ON s.order_id = o.order_id
  WHERE o.order_status <> 'Cancelled'
  GROUP BY 1, 2, 3
)
SELECT m.*, COALESCE(b.revenue, CAST(0 AS DECIMAL(31,2))) AS revenue_before
FROM months m
LEFT JOIN months b ON b.country_id = m.country_id AND b.currency = m.currency AND b.month = m.month - INTERVAL 1 MONTH
"""
