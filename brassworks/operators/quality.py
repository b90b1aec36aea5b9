"""Data-quality checks: the declared schema rules run as jobs over whole tables.

Each check scans a table once and turns every failed rule of a row into one
report row (``explode`` of the array of failures), so adding a rule adds no
extra scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.spread import repeated_values
from ..functions.text import is_blank, match_key
from ..sources.schema import (PAYMENT_STATUSES, PRODUCTION_STATUSES, REQUIRED, SALES_STATUSES,
                              SCHEMAS, TEXT_LIMITS, row_key_columns)

CHECKED_TABLES = ["product_class", "employee", "shopper", "product", "raw_material",
                  "bill_of_materials", "sales_order", "order_detail", "payment", "production_order"]
EVENT_TABLES = ["cart_event", "api_request"]

AT_LEAST_ZERO = {"product": ["sales_price", "stock_quantity"],
                 "raw_material": ["unit_price", "stock_quantity", "safety_stock_level"],
                 "order_detail": ["unit_price"]}
ABOVE_ZERO = {"bill_of_materials": ["required_quantity"], "order_detail": ["quantity"],
              "payment": ["amount"], "production_order": ["quantity"]}
ALLOWED_WORDS = {"sales_order": {"order_status": SALES_STATUSES},
                 "payment": {"payment_status": PAYMENT_STATUSES},
                 "production_order": {"production_status": PRODUCTION_STATUSES}}

UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "product_class": [["class_id"]],
    "employee": [["employee_id"], ["email"]],
    "shopper": [["customer_id"], ["email"]],
    "product": [["product_code"]],
    "raw_material": [["material_id"]],
    "bill_of_materials": [["product_code", "material_id"]],
    "sales_order": [["order_id"]],
    "order_detail": [["order_detail_id"], ["order_id", "product_code"]],
    "payment": [["payment_id"]],
    "production_order": [["production_order_id"]],
}

# (child table, column, parent table, parent column, compare as text key)
REFERENCES = [
    ("sales_order", "customer_id", "shopper", "customer_id", False),
    ("sales_order", "sales_employee_id", "employee", "employee_id", False),
    ("production_order", "responsible_employee_id", "employee", "employee_id", False),
    ("product", "class_id", "product_class", "class_id", False),
    ("bill_of_materials", "material_id", "raw_material", "material_id", False),
    ("bill_of_materials", "product_code", "product", "product_code", True),
    ("order_detail", "order_id", "sales_order", "order_id", False),
    ("payment", "order_id", "sales_order", "order_id", False),
]

VIOLATION = "struct<column_name:string,rule:string,detail:int>"


def row_key(table: str) -> Column:
    """A row's name in reports: its first column as text, or key parts joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in row_key_columns(table)])


def _violations(df: DataFrame, table: str, failures: list[Column]) -> DataFrame:
    """One row per failed rule: table_name, row_key and the fields of each failure."""
    if not failures:
        return None
    return (df.select(row_key(table).alias("row_key"),
                      F.explode(F.array_compact(F.array(*failures))).alias("v"))
              .select(F.lit(table).alias("table_name"), "v.column_name", "v.rule", "row_key", "v.detail"))


def _failure(cond: Column, column: str, rule: str, detail: Column | None = None) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                 (detail if detail is not None else F.lit(None)).cast("int").alias("detail")))


def _union(parts: list[DataFrame | None]) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def check_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required columns; for text of customers and staff also blank values."""
    parts = []
    for name, df in tables.items():
        failures = []
        for c in REQUIRED[name]:
            failures.append(_failure(F.col(c).isNull(), c, "null"))
            is_text = SCHEMAS[name][c].dataType.typeName() == "string"
            if name in ("shopper", "employee") and is_text:
                failures.append(_failure(F.col(c).isNotNull() & is_blank(c), c, "empty"))
        parts.append(_violations(df, name, failures))
    return (_union(parts).select("table_name", "column_name", "rule", "row_key")
            .dropDuplicates(["table_name", "column_name", "row_key"]))


def check_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Text values longer (in characters) than their declared limits."""
    parts = []
    for name, df in tables.items():
        failures = [_failure(F.char_length(c) > n, c, "too_long", F.char_length(c))
                    for c, n in TEXT_LIMITS.get(name, {}).items()]
        parts.append(_violations(df, name, failures))
    return _union(parts).select("table_name", "column_name", "row_key", F.col("detail").alias("length"))


def check_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Values breaking the sign rules and the allowed status words; null passes."""
    parts = []
    for name, df in tables.items():
        failures = [_failure(F.col(c) < 0, c, "at_least_0") for c in AT_LEAST_ZERO.get(name, [])]
        failures += [_failure(F.col(c) <= 0, c, "above_0") for c in ABOVE_ZERO.get(name, [])]
        failures += [_failure(~F.col(c).isin(*words), c, "allowed_words")
                     for c, words in ALLOWED_WORDS.get(name, {}).items()]
        parts.append(_violations(df, name, failures))
    return _union(parts).select("table_name", "column_name", "row_key")


def _compared(df: DataFrame, c: str) -> Column:
    return match_key(c) if df.schema[c].dataType.typeName() == "string" else F.col(c).cast("string")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of primary and other unique keys held by more than one row.

    Text is compared lower-cased without trailing spaces. Most values occur
    once, so each key's values are dealt out over as many tasks as its table needs.
    """
    parts = []
    for name, df in tables.items():
        rows = df.count() if name in UNIQUE_KEYS else 0
        for key in UNIQUE_KEYS.get(name, []):
            value = F.concat_ws("|", *[_compared(df, c) for c in key])
            parts.append(repeated_values(df, value, "key_value", rows)
                           .select(F.lit(name).alias("table_name"), F.lit("+".join(key)).alias("key_name"),
                                   "key_value", "row_count"))
    return _union(parts)


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key names no parent row; null keys pass."""
    parts = []
    for child, col, parent, parent_col, as_text in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        p = tables[parent]
        if as_text:
            child_key, parent_key = match_key(col), match_key(parent_col)
        else:
            child_key, parent_key = F.col(col), F.col(parent_col)
        keys = p.select(parent_key.alias("_k")).distinct()
        parts.append(c.filter(F.col(col).isNotNull())
                      .select(row_key(child).alias("row_key"), F.col(col).cast("string").alias("missing_value"),
                              child_key.alias("_k"))
                      .join(keys, "_k", "left_anti")
                      .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                              "row_key", "missing_value"))
    return _union(parts)


def unknown_products(rows: DataFrame, product: DataFrame, id_cols: list[str]) -> DataFrame:
    """Rows whose product code names no product (compared without case and trailing spaces)."""
    codes = product.select(match_key("product_code").alias("_k")).distinct()
    return (rows.withColumn("_k", match_key("product_code")).join(codes, "_k", "left_anti")
                .select(*id_cols, "product_code"))


def unknown_order_products(order_detail: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines the product check on insert would refuse."""
    return unknown_products(order_detail, product, ["order_detail_id", "order_id"])


UNKNOWN_ORDER_PRODUCTS_SQL = """
SELECT order_detail_id, order_id, product_code FROM order_detail d
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE lower(rtrim(p.product_code)) = lower(rtrim(d.product_code)))
"""


def unknown_production_products(production_order: DataFrame, product: DataFrame) -> DataFrame:
    """Production orders whose product code names no product."""
    return unknown_products(production_order, product, ["production_order_id"])


UNKNOWN_PRODUCTION_PRODUCTS_SQL = """
SELECT production_order_id, product_code FROM production_order d
WHERE NOT EXISTS (SELECT 1 FROM product p WHERE lower(rtrim(p.product_code)) = lower(rtrim(d.product_code)))
"""


def _sql_row_key(table: str) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in row_key_columns(table))


def _sql_text(table: str, c: str) -> str:
    return f"lower(rtrim({c}))" if SCHEMAS[table][c].dataType.typeName() == "string" else f"CAST({c} AS VARCHAR)"


CHECK_VALUES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(t)} AS row_key FROM {t} WHERE {c} < 0"
     for t, cols in AT_LEAST_ZERO.items() for c in cols]
    + [f"SELECT '{t}', '{c}', {_sql_row_key(t)} FROM {t} WHERE {c} <= 0" for t, cols in ABOVE_ZERO.items()
       for c in cols]
    + [f"SELECT '{t}', '{c}', {_sql_row_key(t)} FROM {t} WHERE {c} NOT IN ({', '.join(repr(w) for w in words)})"
       for t, rules in ALLOWED_WORDS.items() for c, words in rules.items()])

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_row_key(t)} AS row_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"
    for t in CHECKED_TABLES for c, n in TEXT_LIMITS.get(t, {}).items())

KEY_JOIN = " || '|' || "
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{'+'.join(key)}' AS key_name, "
    f"{KEY_JOIN.join(_sql_text(t, c) for c in key)} AS key_value, "
    f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {t} GROUP BY 3 HAVING COUNT(*) > 1"
    for t, keys in UNIQUE_KEYS.items() for key in keys)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, {_sql_row_key(child)} AS row_key, "
    f"CAST({col} AS VARCHAR) AS missing_value FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE "
    + (f"lower(rtrim(p.{pcol})) = lower(rtrim(c.{col}))" if as_text else f"p.{pcol} = c.{col}") + ")"
    for child, col, parent, pcol, as_text in REFERENCES)

CHECK_REQUIRED_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, {_sql_row_key(t)} AS row_key "
     f"FROM {t} WHERE {c} IS NULL" for t in CHECKED_TABLES + EVENT_TABLES for c in REQUIRED[t]]
    + [f"SELECT '{t}', '{c}', 'empty', {_sql_row_key(t)} FROM {t} "
       f"WHERE regexp_matches({c}, '^[\\s\\x0b\\xa0\\x{{3000}}\\x{{feff}}]*$')"
       for t in ("shopper", "employee") for c in REQUIRED[t]
       if SCHEMAS[t][c].dataType.typeName() == "string"]) + "\n)"
