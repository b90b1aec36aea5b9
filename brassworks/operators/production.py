"""Production reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_production_orders(production_order: DataFrame, product: DataFrame, employee: DataFrame) -> DataFrame:
    """Production history, newest first, with product and employee names.

    Runs of deleted products stay with a null product name; the employee name
    is null when nobody is assigned or the id is unknown.
    """
    names = employee.select(F.col("employee_id").alias("responsible_employee_id"),
                            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"))
    return (production_order
            .join(product.select("product_code", "product_name"), "product_code", "left")
            .join(names, "responsible_employee_id", "left")
            .select("production_order_id", "start_date", "product_code", "product_name", "quantity",
                    "production_status", "responsible_employee_id", "employee_name")
            .orderBy(F.desc("start_date"), F.desc("production_order_id")))


LIST_PRODUCTION_ORDERS_SQL = """
SELECT o.production_order_id, o.start_date, o.product_code, p.product_name, o.quantity, o.production_status,
       o.responsible_employee_id, e.first_name || ' ' || e.last_name AS employee_name
FROM production_order o
LEFT JOIN product p ON p.product_code = o.product_code
LEFT JOIN employee e ON e.employee_id = o.responsible_employee_id
ORDER BY o.start_date DESC, o.production_order_id DESC
"""
