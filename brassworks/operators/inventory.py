"""Material and product stock reports, bills of materials and stock changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import match_key

REORDER, MATERIAL_OK = "REORDER REQUIRED", "OK"


def material_stock_status(raw_material: DataFrame) -> DataFrame:
    """Reorder label: stock strictly below the safety level needs reordering."""
    return raw_material.select(
        "material_id", "material_name", "stock_quantity", "safety_stock_level",
        F.when(F.col("stock_quantity") < F.col("safety_stock_level"), F.lit(REORDER))
         .otherwise(F.lit(MATERIAL_OK)).alias("stock_status"))


MATERIAL_STOCK_STATUS_SQL = """
SELECT material_id, material_name, stock_quantity, safety_stock_level,
       CASE WHEN stock_quantity < safety_stock_level THEN 'REORDER REQUIRED' ELSE 'OK' END AS stock_status
FROM raw_material
"""


def material_reorder_report(raw_material: DataFrame) -> DataFrame:
    """Materials to reorder first, then by name (code-point order), then id."""
    return (material_stock_status(raw_material)
            .orderBy(F.when(F.col("stock_status") == REORDER, 0).otherwise(1),
                     "material_name", "material_id"))


MATERIAL_REORDER_REPORT_SQL = MATERIAL_STOCK_STATUS_SQL + """
ORDER BY CASE WHEN stock_quantity < safety_stock_level THEN 0 ELSE 1 END, material_name, material_id
"""


def list_materials(raw_material: DataFrame) -> DataFrame:
    """The raw-material list with stock and price."""
    return raw_material.select("material_id", "material_name", "stock_quantity", "unit_price")


LIST_MATERIALS_SQL = "SELECT material_id, material_name, stock_quantity, unit_price FROM raw_material"


def product_bom(bill_of_materials: DataFrame, raw_material: DataFrame,
                product_codes: DataFrame) -> DataFrame:
    """Bill of materials of the given products with material names and current stock.

    ``product_codes`` has a ``product_code`` column; codes match exactly.
    """
    keys = product_codes.select("product_code").distinct()
    return (bill_of_materials.join(keys, "product_code", "left_semi")
            .join(raw_material.select("material_id", "material_name",
                                      F.col("stock_quantity").alias("current_stock")),
                  "material_id")
            .select("product_code", "material_id", "material_name", "current_stock",
                    F.col("required_quantity").alias("needed_per_unit")))


PRODUCT_BOM_SQL = """
SELECT b.product_code, b.material_id, m.material_name, m.stock_quantity AS current_stock,
       b.required_quantity AS needed_per_unit
FROM bill_of_materials b JOIN raw_material m ON m.material_id = b.material_id
WHERE b.product_code IN (SELECT product_code FROM product)
"""


def bom_availability(product: DataFrame, bill_of_materials: DataFrame,
                     raw_material: DataFrame) -> DataFrame:
    """For every product: its materials flagged when stock cannot cover one unit,
    or one row without recipe."""
    bom = product_bom(bill_of_materials, raw_material, product)
    return (product.select("product_code").join(bom, "product_code", "left")
            .select("product_code", "material_id", "material_name", "current_stock", "needed_per_unit",
                    (F.col("current_stock") < F.col("needed_per_unit")).alias("is_short"),
                    F.col("material_id").isNotNull().alias("has_recipe")))


BOM_AVAILABILITY_SQL = """
WITH bom AS (""" + PRODUCT_BOM_SQL + """)
SELECT p.product_code, bom.material_id, bom.material_name, bom.current_stock, bom.needed_per_unit,
       bom.current_stock < bom.needed_per_unit AS is_short, bom.material_id IS NOT NULL AS has_recipe
FROM product p LEFT JOIN bom ON bom.product_code = p.product_code
"""


def stock_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stock change per product implied by an order-line change set.

    ``before`` and ``after`` are order lines before and after a change; lines
    group by code without case and trailing spaces. ``delta`` is old quantity
    minus new quantity; groups with delta 0 are left out. One partial sum over a
    signed union: a hot product is combined map-side before the shuffle.
    """
    signed = (before.select(match_key("product_code").alias("product_key"),
                            F.col("quantity").cast("bigint").alias("q"))
              .unionByName(after.select(match_key("product_code").alias("product_key"),
                                        (-F.col("quantity").cast("bigint")).alias("q"))))
    return (signed.groupBy("product_key").agg(F.sum("q").alias("delta"))
                  .filter(F.col("delta") != 0))


def apply_stock_deltas(product: DataFrame, deltas: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add stock deltas to product stock, all or nothing.

    A product is touched when its compared code equals a ``product_key``;
    unknown keys are skipped. If any touched product would go below 0 the whole
    change is refused. Returns ``(report, new_product, offenders)``: the report has
    one row per touched product with ``old_stock``, ``new_stock`` and ``refused``,
    the last table names the products that would go below 0.
    """
    keyed = product.withColumn("product_key", match_key("product_code"))
    touched = (keyed.join(deltas.select("product_key", "delta"), "product_key")
                    .select("product_code", F.col("stock_quantity").alias("old_stock"),
                            (F.col("stock_quantity") + F.col("delta")).alias("_new")))
    refused = touched.agg(F.coalesce(F.max((F.col("_new") < 0).cast("int")), F.lit(0)) == 1).scalar()
    report = touched.select(
        "product_code", "old_stock",
        F.when(refused, F.col("old_stock")).otherwise(F.col("_new").cast("int")).alias("new_stock"),
        refused.alias("refused"))
    moved = (keyed.join(deltas.select("product_key", "delta"), "product_key", "left")
                  .withColumn("stock_quantity",
                              F.when(refused | F.col("delta").isNull(), F.col("stock_quantity"))
                               .otherwise((F.col("stock_quantity") + F.col("delta")).cast("int")))
                  .select(*product.columns))
    offenders = touched.filter("_new < 0").select("product_code", "old_stock", F.col("_new").alias("asked_stock"))
    return report, moved, offenders
