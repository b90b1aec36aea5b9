"""Sales reports and derived order values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import line_total

CANCELLED = "Cancelled"


def order_line_totals(order_detail: DataFrame) -> DataFrame:
    """Each order line with ``line_total`` = quantity × unit price, exact."""
    return order_detail.select("order_detail_id", "quantity", "unit_price", "order_id", "product_code",
                               line_total().alias("line_total"))


ORDER_LINE_TOTALS_SQL = """
SELECT order_detail_id, quantity, unit_price, order_id, product_code,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS line_total
FROM order_detail
"""


def best_selling_products(order_detail: DataFrame, sales_order: DataFrame,
                          product: DataFrame) -> DataFrame:
    """Quantity and revenue per product over orders not Cancelled.

    Lines are summed per code first (a hot product is combined map-side), and
    only the per-code sums meet the product table. Codes must match exactly;
    currencies are added as they stand.
    """
    live_orders = sales_order.filter(F.col("order_status") != CANCELLED).select("order_id")
    sums = (order_detail.join(live_orders, "order_id", "left_semi")
            .groupBy("product_code")
            .agg(F.sum("quantity").alias("total_qty_sold"),
                 F.sum(line_total()).alias("total_revenue")))
    return (sums.join(product.select("product_code", "product_name"), "product_code")
                .select("product_code", "product_name", "total_qty_sold", "total_revenue"))


BEST_SELLING_PRODUCTS_SQL = """
SELECT d.product_code, p.product_name,
       CAST(SUM(d.quantity) AS BIGINT) AS total_qty_sold,
       CAST(SUM(d.quantity * d.unit_price) AS DECIMAL(31,2)) AS total_revenue
FROM order_detail d
JOIN sales_order o ON o.order_id = d.order_id AND o.order_status <> 'Cancelled'
JOIN product p ON p.product_code = d.product_code
GROUP BY d.product_code, p.product_name
"""


def top_sellers(best_sellers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best sellers by quantity; ties go to the smaller code."""
    return (best_sellers.orderBy(F.desc("total_qty_sold"), "product_code").limit(n)
                        .select("product_code", "product_name", "total_qty_sold"))


TOP_SELLERS_SQL = """
WITH best AS (""" + BEST_SELLING_PRODUCTS_SQL + """)
SELECT product_code, product_name, total_qty_sold FROM best
ORDER BY total_qty_sold DESC, product_code LIMIT 3
"""


def _order_sums(order_detail: DataFrame) -> DataFrame:
    return order_detail.groupBy("order_id").agg(F.sum(line_total()).alias("order_total"),
                                                F.sum("quantity").alias("total_items"))


def sales_order_totals(sales_order: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Every line beside its order's total value and item count.

    Orders without lines appear once with null sums. The per-order sums are an
    aggregate joined back on the order key rather than a window, so a very large
    order is summed with partial aggregation instead of buffered in one task.
    """
    lines = order_detail.select("order_id", "order_detail_id", "product_code", "quantity",
                                "unit_price", line_total().alias("line_total"))
    return (sales_order.select("order_id", "order_date", "order_status", "customer_id")
            .join(lines, "order_id", "left")
            .join(_order_sums(order_detail), "order_id", "left")
            .select("order_id", "order_date", "order_status", "customer_id", "order_detail_id",
                    "product_code", "quantity", "unit_price", "line_total", "order_total",
                    "total_items"))


SALES_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.order_date, o.order_status, o.customer_id, d.order_detail_id, d.product_code,
       d.quantity, d.unit_price, CAST(d.quantity * d.unit_price AS DECIMAL(21,2)) AS line_total,
       CAST(SUM(d.quantity * d.unit_price) OVER (PARTITION BY o.order_id) AS DECIMAL(31,2)) AS order_total,
       CAST(SUM(d.quantity) OVER (PARTITION BY o.order_id) AS BIGINT) AS total_items
FROM sales_order o LEFT JOIN order_detail d ON d.order_id = o.order_id
"""


def recalculate_order_totals(sales_order: DataFrame, order_detail: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reset every stored total to the sum of its lines (0 without lines).

    Returns ``(sales_order, rejects)``. A sum that does not fit decimal(12,2)
    keeps the stored total and is reported in ``rejects`` (order_id, line_sum,
    reason).
    """
    sums = order_detail.groupBy("order_id").agg(F.sum(line_total()).alias("_sum"))
    joined = (sales_order.join(sums, "order_id", "left")
              .withColumn("_sum", F.coalesce("_sum", F.lit(0)))
              .withColumn("_fit", F.col("_sum").try_cast("decimal(12,2)")))
    updated = (joined.withColumn("total_amount", F.coalesce("_fit", "total_amount"))
                     .select(*sales_order.columns))
    rejects = (joined.filter(F.col("_fit").isNull())
                     .select("order_id", F.col("_sum").alias("line_sum"),
                             F.lit("total_overflow").alias("reason")))
    return updated, rejects


RECALCULATE_ORDER_TOTALS_SQL = """
SELECT o.order_id, o.order_date, o.order_status,
       CAST(COALESCE((SELECT SUM(d.quantity * d.unit_price) FROM order_detail d WHERE d.order_id = o.order_id), 0)
            AS DECIMAL(12,2)) AS total_amount,
       o.used_currency, o.customer_id, o.sales_employee_id, o.country_id
FROM sales_order o
"""


def stale_order_totals(sales_order: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines."""
    sums = order_detail.groupBy("order_id").agg(F.sum(line_total()).alias("line_sum"))
    return (sales_order.join(sums, "order_id", "left")
            .withColumn("line_sum", F.coalesce("line_sum", F.lit(0).cast("decimal(31,2)")))
            .filter(F.col("total_amount") != F.col("line_sum"))
            .select("order_id", "order_status", "total_amount", "line_sum",
                    (F.col("line_sum") - F.col("total_amount")).alias("difference")))


STALE_ORDER_TOTALS_SQL = """
WITH s AS (SELECT order_id, SUM(quantity * unit_price) AS line_sum FROM order_detail GROUP BY order_id)
SELECT o.order_id, o.order_status, o.total_amount,
       CAST(COALESCE(s.line_sum, 0) AS DECIMAL(31,2)) AS line_sum,
       CAST(COALESCE(s.line_sum, 0) - o.total_amount AS DECIMAL(32,2)) AS difference
FROM sales_order o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total_amount <> COALESCE(s.line_sum, 0)
"""


def settle_orders(sales_order: DataFrame, payment: DataFrame, new_payments: DataFrame | None = None,
                  settled_status: str = "New") -> tuple[DataFrame, DataFrame]:
    """Set fully paid orders to ``settled_status``.

    Orders touched by ``new_payments`` (all of ``payment`` when omitted) sum
    their Completed payments, old and new; when the sum reaches the stored
    total the status becomes ``settled_status``, whatever it was. Returns
    ``(report, sales_order)``; the report has order_id, order_status (after)
    and paid_amount (null for untouched orders).
    """
    if new_payments is not None:
        payment = payment.join(new_payments.select("order_id").distinct(), "order_id", "left_semi")
    paid = (payment.groupBy("order_id")
            .agg(F.coalesce(F.sum(F.when(F.col("payment_status") == "Completed", F.col("amount"))),
                            F.lit(0).cast("decimal(22,2)")).alias("paid_amount")))
    joined = sales_order.join(paid, "order_id", "left")
    status = (F.when(F.col("paid_amount") >= F.col("total_amount"), F.lit(settled_status))
               .otherwise(F.col("order_status")))
    updated = joined.withColumn("order_status", status)
    return (updated.select("order_id", "order_status", "paid_amount"),
            updated.select(*sales_order.columns))


SETTLE_ORDERS_SQL = """
WITH paid AS (
  SELECT order_id, CAST(COALESCE(SUM(CASE WHEN payment_status = 'Completed' THEN amount END), 0) AS DECIMAL(22,2))
         AS paid_amount
  FROM payment GROUP BY order_id
)
SELECT o.order_id,
       CASE WHEN p.paid_amount >= o.total_amount THEN 'New' ELSE o.order_status END AS order_status,
       p.paid_amount
FROM sales_order o LEFT JOIN paid p ON p.order_id = o.order_id
"""


def customer_orders(sales_order: DataFrame, customers: DataFrame) -> DataFrame:
    """Order history of the given customers, newest first, with the stored total."""
    return (sales_order.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
            .select("customer_id", "order_id", "order_date", "order_status",
                    F.col("total_amount").alias("calculated_total"), "used_currency")
            .orderBy("customer_id", F.desc("order_date"), F.desc("order_id")))


CUSTOMER_ORDERS_SQL = """
SELECT customer_id, order_id, order_date, order_status, total_amount AS calculated_total, used_currency
FROM sales_order WHERE customer_id IN (SELECT customer_id FROM shopper)
ORDER BY customer_id, order_date DESC, order_id DESC
"""


def order_lines(order_detail: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of the given orders with their values."""
    return (order_detail.join(orders.select("order_id").distinct(), "order_id", "left_semi")
            .select("order_id", "order_detail_id", "product_code", "quantity", "unit_price",
                    line_total().alias("line_total")))


ORDER_LINES_SQL = """
SELECT order_id, order_detail_id, product_code, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS line_total
FROM order_detail WHERE order_id IN (SELECT order_id FROM sales_order)
"""


def order_total(sales_order: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored total of each given order; unknown orders give no row."""
    return (sales_order.join(orders.select("order_id").distinct(), "order_id", "left_semi")
            .select("order_id", "total_amount"))


def list_sales_orders(sales_order: DataFrame, limit: int = 500) -> DataFrame:
    """The ``limit`` orders with the lowest ids (the oldest ids, not the latest dates)."""
    return sales_order.orderBy("order_id").limit(limit)


LIST_SALES_ORDERS_SQL = """
SELECT order_id, order_date, order_status, total_amount, used_currency, customer_id, sales_employee_id,
       country_id
FROM sales_order ORDER BY order_id LIMIT 500
"""


def cascade_delete_orders(sales_order: DataFrame, order_detail: DataFrame, payment: DataFrame,
                          doomed: DataFrame) -> dict[str, DataFrame]:
    """Remove the orders in ``doomed`` (an ``order_id`` column) with their lines and payments.

    Returns the three tables without the removed rows; rows of other orders,
    orphans included, stay. Stock is not changed.
    """
    keys = doomed.select("order_id").distinct()
    return {"sales_order": sales_order.join(keys, "order_id", "left_anti"),
            "order_detail": order_detail.join(keys, "order_id", "left_anti"),
            "payment": payment.join(keys, "order_id", "left_anti")}


def cascade_delete_cancelled_orders(sales_order: DataFrame, order_detail: DataFrame,
                                    payment: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove Cancelled orders with their lines and payments.

    Returns ``(report, tables)``: one report row per table with rows_removed
    and rows_left, computed in one counting pass per table.
    """
    doomed = sales_order.filter(F.col("order_status") == CANCELLED).select("order_id")
    kept = cascade_delete_orders(sales_order, order_detail, payment, doomed)
    flagged = {
        "sales_order": sales_order.select((F.col("order_status") == CANCELLED).alias("_gone")),
        "order_detail": order_detail.join(doomed.withColumn("_gone", F.lit(True)), "order_id", "left")
                                    .select(F.coalesce("_gone", F.lit(False)).alias("_gone")),
        "payment": payment.join(doomed.withColumn("_gone", F.lit(True)), "order_id", "left")
                          .select(F.coalesce("_gone", F.lit(False)).alias("_gone")),
    }
    report = None
    for name, df in flagged.items():
        part = df.agg(F.count(F.when(F.col("_gone"), 1)).alias("rows_removed"),
                      F.count(F.when(~F.col("_gone"), 1)).alias("rows_left")) \
                 .select(F.lit(name).alias("table_name"), "rows_removed", "rows_left")
        report = part if report is None else report.unionByName(part)
    return report, kept


CASCADE_DELETE_CANCELLED_ORDERS_SQL = """
WITH doomed AS (SELECT order_id FROM sales_order WHERE order_status = 'Cancelled')
SELECT 'sales_order' AS table_name,
       CAST(COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS BIGINT) AS rows_removed,
       CAST(COUNT(*) FILTER (WHERE order_status <> 'Cancelled') AS BIGINT) AS rows_left
FROM sales_order
UNION ALL
SELECT 'order_detail', CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM doomed)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM doomed)) AS BIGINT)
FROM order_detail
UNION ALL
SELECT 'payment', CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM doomed)) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM doomed)) AS BIGINT)
FROM payment
"""
