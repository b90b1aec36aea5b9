"""Bulk load of given rows into the tables, keeping their ids.

Tables load parents before children, so a child row is checked against the
parents as loaded. A row is refused when it breaks the schema, repeats a
primary key (of the stored rows or of another given row) or names a parent
that is not loaded; refused rows go to quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.spread import repeated_values
from ..functions.text import match_key
from ..session import cut_lineage
from ..sources.schema import LOAD_LIMITS, REQUIRED, SCHEMAS, STORED_TABLES
from .common import first_failure

PRIMARY_KEYS = {"product_class": ["class_id"], "employee": ["employee_id"], "shopper": ["customer_id"],
                "product": ["product_code"], "raw_material": ["material_id"],
                "bill_of_materials": ["product_code", "material_id"], "sales_order": ["order_id"],
                "order_detail": ["order_detail_id"], "payment": ["payment_id"],
                "production_order": ["production_order_id"]}
# child table -> (column, parent table, parent column, compare as text key)
PARENTS = {"bill_of_materials": [("product_code", "product", "product_code", True),
                                 ("material_id", "raw_material", "material_id", False)],
           "product": [("class_id", "product_class", "class_id", False)],
           "sales_order": [("customer_id", "shopper", "customer_id", False)],
           "order_detail": [("order_id", "sales_order", "order_id", False)],
           "payment": [("order_id", "sales_order", "order_id", False)]}


def _key(df: DataFrame, cols: list[str]):
    return F.concat_ws("|", *[match_key(c) if df.schema[c].dataType.typeName() == "string"
                              else F.col(c).cast("string") for c in cols])


def _mark(rows: DataFrame, values: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``, true where ``column`` is one of the distinct ``values`` and null elsewhere.

    The values are found once and are few in sound data, so that the rows needn't be shuffled.
    """
    values = small_side(cut_lineage(values))
    return rows.join(values.withColumn(flag, F.lit(True)), column, "left")


def bulk_load(stored: dict[str, DataFrame], given: dict[str, DataFrame]) -> tuple[DataFrame, dict, dict]:
    """Load ``given`` rows on top of ``stored`` tables.

    Returns ``(report, tables, quarantine)``: one report row per given table
    (rows_given, rows_loaded, rows_refused), the loaded tables and the refused
    rows per table with their reason. Every parent table must be given or stored.
    """
    parents = {parent for name in given for _, parent, _, _ in PARENTS.get(name, [])}
    if missing := sorted(parents - {*stored, *given}):
        raise ValueError(f"rows can't be checked without their parent tables: {', '.join(missing)}")
    loaded: dict[str, DataFrame] = dict(stored)
    quarantine, reports = {}, []
    for name in [n for n in STORED_TABLES if n in given]:
        schema = SCHEMAS[name]
        rows = given[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        base = stored.get(name)
        key = PRIMARY_KEYS.get(name)
        rules = [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED[name]]
        rules += [(F.char_length(c) > n, f"too_long_{c}") for c, n in LOAD_LIMITS.get(name, {}).items()]
        checked = rows
        if key:
            checked = checked.withColumn("_pk", _key(rows, key))
            repeated = repeated_values(rows, _key(rows, key), "_pk", rows.count())
            checked = _mark(checked, repeated.select("_pk"), "_pk", "_repeated")
            rules.append((F.col("_repeated"), "repeated_key"))
            if base is not None:
                taken = base.select(_key(base, key).alias("_pk")).join(checked.select("_pk"), "_pk", "left_semi").distinct()
                checked = _mark(checked, taken, "_pk", "_taken")
                rules.append((F.col("_taken"), "key_exists"))
        for i, (col, parent, parent_col, as_text) in enumerate(PARENTS.get(name, [])):
            named = (match_key(col) if as_text else F.col(col)).alias(f"_pk{i}")
            parents = loaded[parent].select((match_key(parent_col) if as_text else F.col(parent_col)).alias(f"_pk{i}"))
            missing = rows.select(named).filter(F.col(f"_pk{i}").isNotNull()).join(parents, f"_pk{i}", "left_anti").distinct()
            checked = _mark(checked.withColumn(f"_pk{i}", named), missing, f"_pk{i}", f"_missing{i}")
            rules.append((F.col(f"_missing{i}"), f"unknown_{col}"))
        checked = checked.withColumn("reason", first_failure(*rules))
        accepted = checked.filter(F.col("reason").isNull()).select(*schema.fieldNames())
        quarantine[name] = checked.filter(F.col("reason").isNotNull()).select(*schema.fieldNames(), "reason")
        loaded[name] = accepted if base is None else base.unionByName(accepted)
        reports.append(checked.agg(F.count(F.lit(1)).alias("rows_given"),
                                   F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
                                   F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_refused"))
                       .select(F.lit(name).alias("table_name"), "rows_given", "rows_loaded", "rows_refused"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, {n: loaded[n] for n in given}, quarantine
