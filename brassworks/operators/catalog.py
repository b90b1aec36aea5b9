"""Catalogue reports: prices, stock labels, search and filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import effective_price as _effective_price
from ..functions.money import with_vat
from ..functions.text import col_of, like_pattern, match_key

OUT_OF_STOCK, LOW_STOCK, STOCK_OK = "OUT OF STOCK", "LOW STOCK", "OK"
LOW_STOCK_BELOW = 10  # stock under this level is reported as low


def stock_status(stock: Column | str = "stock_quantity") -> Column:
    """'OUT OF STOCK' at 0, 'LOW STOCK' below 10 (negative included), else 'OK'."""
    s = col_of(stock)
    return (F.when(s == 0, F.lit(OUT_OF_STOCK))
             .when(s < LOW_STOCK_BELOW, F.lit(LOW_STOCK))
             .otherwise(F.lit(STOCK_OK)))


def _status_rank(status: Column) -> Column:
    return F.when(status == OUT_OF_STOCK, 0).when(status == LOW_STOCK, 1).otherwise(2)


def price_with_vat(product: DataFrame) -> DataFrame:
    """Every product with ``sales_price_with_vat`` = price × 1.20, exact to four decimals."""
    return product.select("product_code", "product_name", "sales_price", "color", "stock_quantity",
                          "class_id", "collection_id",
                          with_vat("sales_price").alias("sales_price_with_vat"))


PRICE_WITH_VAT_SQL = """
SELECT product_code, product_name, sales_price, color, stock_quantity, class_id, collection_id,
       CAST(sales_price * 1.20 AS DECIMAL(14,4)) AS sales_price_with_vat
FROM product
"""


def effective_price(product: DataFrame) -> DataFrame:
    """The price a cart charges: the VAT price unless it is 0, else the net price, else 0."""
    return product.select("product_code", _effective_price("sales_price").alias("price"))


EFFECTIVE_PRICE_SQL = """
SELECT product_code,
       CAST(COALESCE(CASE WHEN sales_price * 1.20 <> 0 THEN sales_price * 1.20 END,
                     sales_price, 0) AS DECIMAL(14,4)) AS price
FROM product
"""


def product_stock_status(product: DataFrame) -> DataFrame:
    """Stock label of every product."""
    return product.select("product_code", "product_name", "stock_quantity",
                          stock_status().alias("stock_status"))


PRODUCT_STOCK_STATUS_SQL = """
SELECT product_code, product_name, stock_quantity,
       CASE WHEN stock_quantity = 0 THEN 'OUT OF STOCK'
            WHEN stock_quantity < 10 THEN 'LOW STOCK' ELSE 'OK' END AS stock_status
FROM product
"""


def search_products(product: DataFrame, search: str | None = None, limit: int = 500) -> DataFrame:
    """Catalogue search on code, name or color, scarce stock first.

    ``search`` matches as a case-insensitive substring where ``%`` and ``_`` are
    wildcards; empty or null text matches everything. Ordered by stock label,
    then code without case and trailing spaces, then the exact code; the first
    ``limit`` rows are kept (a top-k, planned as TakeOrderedAndProject).
    """
    rows = product
    if search:
        pattern = like_pattern(search)
        rows = rows.filter(F.col("product_code").ilike(pattern) | F.col("product_name").ilike(pattern)
                           | F.col("color").ilike(pattern))
    status = stock_status()
    return (rows.select("product_code", "product_name", "sales_price",
                        with_vat("sales_price").alias("sales_price_with_vat"), "color",
                        "stock_quantity", "class_id", "collection_id", status.alias("stock_status"))
                .orderBy(_status_rank(F.col("stock_status")), match_key("product_code"), "product_code")
                .limit(limit))


SEARCH_PRODUCTS_SQL = """
SELECT product_code, product_name, sales_price, CAST(sales_price * 1.20 AS DECIMAL(14,4)) AS sales_price_with_vat,
       color, stock_quantity, class_id, collection_id,
       CASE WHEN stock_quantity = 0 THEN 'OUT OF STOCK'
            WHEN stock_quantity < 10 THEN 'LOW STOCK' ELSE 'OK' END AS stock_status
FROM product
ORDER BY CASE WHEN stock_quantity = 0 THEN 0 WHEN stock_quantity < 10 THEN 1 ELSE 2 END,
         lower(rtrim(product_code)), product_code
LIMIT 500
"""


def filter_products(product: DataFrame, class_id: int | None = None,
                    collection_id: int | None = None, limit: int = 500,
                    independent: bool = False) -> DataFrame:
    """Catalogue filter by class and collection, ordered by code.

    As in the shop, the collection only applies together with a class; pass
    ``independent=True`` to filter on the collection alone as well.
    """
    rows = product
    if class_id is not None:
        rows = rows.filter(F.col("class_id") == F.lit(class_id))
    if collection_id is not None and (class_id is not None or independent):
        rows = rows.filter(F.col("collection_id") == F.lit(collection_id))
    return (rows.select("product_code", "product_name", "sales_price", "stock_quantity",
                        "class_id", "collection_id")
                .orderBy(match_key("product_code"), "product_code")
                .limit(limit))


FILTER_PRODUCTS_SQL = """
SELECT product_code, product_name, sales_price, stock_quantity, class_id, collection_id
FROM product
ORDER BY lower(rtrim(product_code)), product_code
LIMIT 500
"""


def list_product_classes(product_class: DataFrame) -> DataFrame:
    """Product classes by name (without case and trailing spaces), then id; repeats stay."""
    return (product_class.select("class_id", "class_name")
                         .orderBy(match_key("class_name"), "class_id"))


LIST_PRODUCT_CLASSES_SQL = """
SELECT class_id, class_name FROM product_class ORDER BY lower(rtrim(class_name)), class_id
"""


def list_product_collections(product_collection: DataFrame) -> DataFrame:
    """Product collections ordered by name, then id."""
    return (product_collection.select("collection_id", "collection_name")
                              .orderBy(match_key("collection_name"), "collection_id"))
