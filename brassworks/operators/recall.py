"""Tracing units from production runs to the orders that received them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import units_before

#: Sales that share a stretch of a product's units, on average.
STRETCH_SALES = 256


def trace_production_runs(production_order: DataFrame, order_detail: DataFrame, sales_order: DataFrame, product: DataFrame) -> DataFrame:
    """Which orders and customers received units of each run: ``production_order_id, order_id, customer_id, units``.

    Units leave the stock in the order in which they came in, the opening stock first. All units of a
    product are thus numbered in the order of their sale, and a run's units are one interval of these
    numbers, as are a sale's. The numbers are cut into stretches, and only intervals in the same
    stretch are compared, so that a product with very many sales and runs is spread over many tasks.
    """
    known = product.select("product_code", "stock_quantity")
    runs = (production_order.filter("production_status = 'Completed' AND quantity > 0")
            .select("product_code", "production_order_id", "start_date", F.col("quantity").cast("bigint").alias("made")))
    sales = (order_detail.filter("quantity > 0").join(sales_order.select("order_id", "order_date", "customer_id"), "order_id")
             .select("product_code", "order_id", "order_detail_id", "order_date", "customer_id", F.col("quantity").cast("bigint").alias("sold")))
    made = runs.groupBy("product_code").agg(F.sum("made").alias("_made"))
    sold = sales.groupBy("product_code").agg(F.sum("sold").alias("_sold"), F.count(F.lit(1)).alias("_sales"))
    opening = F.greatest(F.col("stock_quantity") + F.col("_sold") - F.col("_made"), F.lit(0))
    width = F.greatest(F.floor(F.col("_sold") * STRETCH_SALES / F.col("_sales")), F.lit(1))
    facts = known.join(made, "product_code").join(sold, "product_code").select(
        "product_code", opening.alias("_opening"), "_sold", width.alias("_width"))

    runs = units_before(runs, "product_code", F.col("start_date"), [F.col("production_order_id")], "made", "_first").join(facts, "product_code")
    first = F.col("_first") + F.col("_opening")
    runs = runs.select("product_code", "production_order_id", first.alias("run_from"), F.least(first + F.col("made"), "_sold").alias("run_to"), "_width")
    sales = units_before(sales, "product_code", F.to_date("order_date"), [F.col(c) for c in ("order_date", "order_id", "order_detail_id")],
                         "sold", "sale_from").join(facts, "product_code").filter("sale_from + sold > _opening")
    sales = sales.select("product_code", "order_id", "customer_id", "sale_from", (F.col("sale_from") + F.col("sold")).alias("sale_to"), "_width")

    def stretches(low: str, high: str):
        return F.explode(F.sequence(F.floor(F.col(low) / F.col("_width")), F.floor((F.col(high) - 1) / F.col("_width")))).alias("_stretch")

    runs = runs.filter("run_from < run_to").select("*", stretches("run_from", "run_to"))
    sales = sales.select("*", stretches("sale_from", "sale_to")).drop("_width")
    low = F.greatest("run_from", "sale_from", F.col("_stretch") * F.col("_width"))
    high = F.least("run_to", "sale_to", (F.col("_stretch") + 1) * F.col("_width"))
    return (runs.join(sales, ["product_code", "_stretch"]).withColumn("_shared", high - low).filter("_shared > 0")
            .groupBy("production_order_id", "order_id", "customer_id").agg(F.sum("_shared").alias("units")))


TRACE_PRODUCTION_RUNS_SQL = """
WITH sales AS (
  SELECT d.product_code, d.order_id, o.customer_id, d.quantity,
         SUM(d.quantity) OVER (PARTITION BY d.product_code ORDER BY o.order_date, o.order_id, d.order_detail_id) AS sale_to
  FROM order_detail d JOIN sales_order o ON o.order_id = d.order_id WHERE d.quantity > 0
), made AS (
  SELECT product_code, production_order_id, quantity,
         SUM(quantity) OVER (PARTITION BY product_code ORDER BY start_date, production_order_id) AS run_to
  FROM production_order WHERE production_status = 'Completed' AND quantity > 0
), opening AS (
  SELECT p.product_code, GREATEST(p.stock_quantity
           + COALESCE((SELECT SUM(quantity) FROM sales s WHERE s.product_code = p.product_code), 0)
           - COALESCE((SELECT SUM(quantity) FROM made m WHERE m.product_code = p.product_code), 0), 0) AS units
  FROM product p
), shared AS (
  SELECT m.production_order_id, s.order_id, s.customer_id,
         LEAST(m.run_to + o.units, s.sale_to) - GREATEST(m.run_to - m.quantity + o.units, s.sale_to - s.quantity) AS units
  FROM made m JOIN opening o ON o.product_code = m.product_code JOIN sales s ON s.product_code = m.product_code
)
SELECT production_order_id, order_id, customer_id, CAST(SUM(units) AS BIGINT) AS units
FROM shared WHERE units > 0 GROUP BY production_order_id, order_id, customer_id
"""
