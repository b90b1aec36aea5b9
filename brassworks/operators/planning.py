"""Requirements planning: what must be bought so that the open production runs can be made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sales import CANCELLED

OPEN_RUNS = ["Planned", "InProgress"]


def material_needs(production_order: DataFrame, bill_of_materials: DataFrame) -> DataFrame:
    """Units of each material that the open runs need: ``material_id, needed_quantity``.

    A run's need is rounded up by itself, so runs of the same product and quantity need the same.
    They are counted before they meet the bill of materials, which keeps a product with very many
    runs small.
    """
    runs = (production_order.filter(F.col("production_status").isin(*OPEN_RUNS) & (F.col("quantity") > 0))
            .groupBy("product_code", "quantity").agg(F.count(F.lit(1)).alias("_runs")))
    need = F.ceil(F.col("required_quantity") * F.col("quantity")).cast("decimal(38,0)") * F.col("_runs")
    return (runs.join(bill_of_materials, "product_code")
            .groupBy("material_id").agg(F.sum(need).cast("bigint").alias("needed_quantity")))


def fastest_suppliers(purchase_order: DataFrame, purchase_order_detail: DataFrame) -> DataFrame:
    """Who promised each material in the fewest days: ``material_id, supplier_id, lead_time_days``.

    Cancelled purchases and those without a promised date don't count; ties go to the lowest
    supplier id.
    """
    days = F.datediff("expected_delivery_date", F.to_date("order_date"))
    promises = (purchase_order.filter((F.col("order_status") != CANCELLED) & F.col("expected_delivery_date").isNotNull())
                .select("purchase_order_id", F.struct(days.alias("lead_time_days"), "supplier_id").alias("_promise")))
    return (purchase_order_detail.select("purchase_order_id", "material_id").join(promises, "purchase_order_id")
            .groupBy("material_id").agg(F.min("_promise").alias("_best"))
            .select("material_id", "_best.supplier_id", "_best.lead_time_days"))


def plan_material_purchases(production_order: DataFrame, bill_of_materials: DataFrame, raw_material: DataFrame,
                            purchase_order: DataFrame, purchase_order_detail: DataFrame) -> DataFrame:
    """The materials to buy, with quantity, cost and the supplier to ask.

    The stock must cover the needs of all open runs and leave the safety level. Purchases already
    placed are part of the stock. A material that nobody has promised yet has no supplier.
    """
    needed = F.coalesce("needed_quantity", F.lit(0).cast("bigint"))
    order = needed + F.col("safety_stock_level") - F.col("stock_quantity")
    short = (raw_material.join(material_needs(production_order, bill_of_materials), "material_id", "left")
             .withColumns({"needed_quantity": needed, "order_quantity": order}).filter("order_quantity > 0"))
    return (short.join(fastest_suppliers(purchase_order, purchase_order_detail), "material_id", "left")
            .select("material_id", "material_name", "needed_quantity", "order_quantity",
                    (F.col("order_quantity") * F.col("unit_price")).cast("decimal(31,2)").alias("cost"),
                    "supplier_id", "lead_time_days"))


PLAN_MATERIAL_PURCHASES_SQL = """
WITH needs AS (
  SELECT b.material_id, SUM(CEIL(b.required_quantity * r.quantity)) AS needed
  FROM production_order r JOIN bill_of_materials b ON b.product_code = r.product_code
  WHERE r.production_status IN ('Planned', 'InProgress') AND r.quantity > 0
  GROUP BY b.material_id
), promises AS (
  SELECT d.material_id, o.supplier_id,
         DATE_DIFF('day', CAST(o.order_date AS DATE), o.expected_delivery_date) AS days
  FROM purchase_order_detail d JOIN purchase_order o ON o.purchase_order_id = d.purchase_order_id
  WHERE o.order_status <> 'Cancelled' AND o.expected_delivery_date IS NOT NULL
), fastest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY material_id ORDER BY days, supplier_id) AS place FROM promises
), plan AS (
  SELECT m.*, CAST(COALESCE(n.needed, 0) AS BIGINT) AS needed_quantity,
         CAST(COALESCE(n.needed, 0) AS BIGINT) + m.safety_stock_level - m.stock_quantity AS order_quantity
  FROM raw_material m LEFT JOIN needs n ON n.material_id = m.material_id
)
SELECT p.material_id, p.material_name, p.needed_quantity, p.order_quantity,
       CAST(p.order_quantity * p.unit_price AS DECIMAL(31,2)) AS cost, f.supplier_id, f.days AS lead_time_days
FROM plan p LEFT JOIN fastest f ON f.material_id = p.material_id AND f.place = 1
WHERE p.order_quantity > 0
"""
