"""Declared schemas of the shop tables and the rules that come with them.

Every table is read with an explicit schema (no inference). ``REQUIRED`` lists
the columns that must not be null, ``TEXT_LIMITS`` the declared maximum length in
characters of text columns, ``LOAD_LIMITS`` the lengths checked when loading,
``ROW_KEY`` how a row is named in data-quality reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(12, 2)
VAT_PRICE = T.DecimalType(14, 4)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


# (column, type, nullable); a nullable column is optional in the data model.
SCHEMAS: dict[str, T.StructType] = {
    "product_class": _schema(("class_id", _L, False), ("class_name", _S, False),
                             ("sub_class_name", _S, True)),
    "employee": _schema(("employee_id", _L, False), ("first_name", _S, False), ("last_name", _S, False),
                        ("role", _S, False), ("phone_number", _S, False), ("email", _S, False)),
    "shopper": _schema(("customer_id", _L, False), ("first_name", _S, False), ("last_name", _S, False),
                       ("phone_number", _S, False), ("email", _S, False), ("address", _S, False)),
    "product": _schema(("product_code", _S, False), ("product_name", _S, False),
                       ("sales_price", MONEY, False), ("color", _S, False),
                       ("stock_quantity", _I, False), ("class_id", _L, True),
                       ("collection_id", _L, True)),
    "raw_material": _schema(("material_id", _L, False), ("material_name", _S, False),
                            ("unit_price", MONEY, False), ("stock_quantity", _I, False),
                            ("safety_stock_level", _I, False)),
    "bill_of_materials": _schema(("product_code", _S, False), ("material_id", _L, False),
                                 ("required_quantity", MONEY, False)),
    "sales_order": _schema(("order_id", _L, False), ("order_date", _TS, False),
                           ("order_status", _S, False), ("total_amount", AMOUNT, False),
                           ("used_currency", _S, False), ("customer_id", _L, False),
                           ("sales_employee_id", _L, True), ("country_id", _L, False)),
    "order_detail": _schema(("order_detail_id", _L, False), ("quantity", _I, False),
                            ("unit_price", MONEY, False), ("order_id", _L, False),
                            ("product_code", _S, False)),
    "payment": _schema(("payment_id", _L, False), ("payment_date", _TS, False),
                       ("payment_method", _S, False), ("amount", AMOUNT, False),
                       ("payment_status", _S, False), ("order_id", _L, False)),
    "production_order": _schema(("production_order_id", _L, False), ("quantity", _I, False),
                                ("start_date", _D, False), ("production_status", _S, False),
                                ("product_code", _S, False), ("responsible_employee_id", _L, True)),
    "cart_event": _schema(("cart_id", _L, False), ("seq", _L, False), ("action", _S, False),
                          ("product_code", _S, True), ("quantity", _I, True),
                          ("event_time", _TS, False), ("logged_at", _TS, False)),
    "cart_session": _schema(("cart_id", _L, False), ("customer_id", _L, True), ("used_currency", _S, True),
                            ("country_id", _L, True), ("payment_method", _S, True)),
    "api_request": _schema(("request_id", _L, False), ("received_at", _TS, False),
                           ("route", _S, False), ("body", _S, False)),
    "office_request": _schema(("request_id", _L, False), ("received_at", _TS, False),
                              ("command", _S, False), ("body", _S, False)),
    "purchase_order": _schema(("purchase_order_id", _L, False), ("order_date", _TS, False),
                              ("expected_delivery_date", _D, True), ("order_status", _S, False),
                              ("total_amount", AMOUNT, False), ("supplier_id", _L, False),
                              ("responsible_employee_id", _L, True)),
    "purchase_order_detail": _schema(("purchase_order_detail_id", _L, False),
                                     ("quantity_ordered", _I, False), ("unit_price", MONEY, False),
                                     ("purchase_order_id", _L, False), ("material_id", _L, False)),
    # Tables the jobs create.
    "domestic_customer": _schema(("customer_id", _L, False), ("region_id", _L, False)),
    "international_customer": _schema(("customer_id", _L, False), ("country_id", _L, False)),
    "priced_product": _schema(("product_code", _S, False), ("sales_price", MONEY, False),
                              ("sales_price_with_vat", VAT_PRICE, False)),
    "supplier": _schema(("supplier_id", _L, False), ("company_name", _S, False),
                        ("contact_person", _S, True), ("phone_number", _S, True),
                        ("email", _S, True), ("address", _S, True)),
    "domestic_region": _schema(("region_id", _L, False), ("region_name", _S, False),
                               ("shipping_cost_multiplier", T.DecimalType(6, 2), False)),
    "country": _schema(("country_id", _L, False), ("country_name", _S, False),
                       ("currency_code", _S, True), ("shipping_zone", _S, True)),
    "product_collection": _schema(("collection_id", _L, False), ("collection_name", _S, False)),
}

# Tables stored in the shop's data folder, parents before children.
STORED_TABLES = ["product_class", "employee", "shopper", "product", "raw_material",
                 "bill_of_materials", "sales_order", "order_detail", "payment",
                 "production_order", "cart_event", "api_request"]

REQUIRED: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if not f.nullable] for name, schema in SCHEMAS.items()
}

# Declared maximum lengths in characters.
_NAME, _PHONE, _ADDRESS, _LONG_NAME, _CODE, _COLOR, _STATUS = 50, 20, 250, 100, 20, 30, 20
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "product_class": {"class_name": _LONG_NAME, "sub_class_name": _LONG_NAME},
    "employee": {"first_name": _NAME, "last_name": _NAME, "role": _NAME,
                 "phone_number": _PHONE, "email": 250},
    "shopper": {"first_name": _NAME, "last_name": _NAME, "phone_number": _PHONE,
                "email": 100, "address": _ADDRESS},
    "product": {"product_code": _CODE, "product_name": _LONG_NAME, "color": _COLOR},
    "raw_material": {"material_name": _LONG_NAME},
    "bill_of_materials": {"product_code": _CODE},
    "sales_order": {"order_status": _STATUS, "used_currency": 3},
    "order_detail": {"product_code": _CODE},
    "payment": {"payment_method": 30, "payment_status": _STATUS},
    "production_order": {"production_status": _STATUS, "product_code": _CODE},
    "cart_event": {"product_code": _CODE},
}

# Limits checked when loading: person names, e-mails, addresses, product names,
# codes, colors, statuses and payment methods.
LOAD_LIMITS: dict[str, dict[str, int]] = {
    "employee": {"first_name": _NAME, "last_name": _NAME, "email": 250},
    "shopper": {"first_name": _NAME, "last_name": _NAME, "email": 100, "address": _ADDRESS},
    "product": {"product_code": _CODE, "product_name": _LONG_NAME, "color": _COLOR},
    "bill_of_materials": {"product_code": _CODE},
    "sales_order": {"order_status": _STATUS},
    "order_detail": {"product_code": _CODE},
    "payment": {"payment_method": 30, "payment_status": _STATUS},
    "production_order": {"production_status": _STATUS, "product_code": _CODE},
    "cart_event": {"product_code": _CODE},
}

# Columns naming a row in reports; several columns are joined with '|'.
ROW_KEY: dict[str, list[str]] = {
    "bill_of_materials": ["product_code", "material_id"],
    "cart_event": ["cart_id", "seq"],
}


def row_key_columns(table: str) -> list[str]:
    return ROW_KEY.get(table, [SCHEMAS[table].fields[0].name])


SALES_STATUSES = ["New", "Paid", "Shipped", "Cancelled"]
PAYMENT_STATUSES = ["Completed", "Pending", "Failed", "Refunded"]
PURCHASE_STATUSES = ["New", "Ordered", "Received", "Cancelled"]
PRODUCTION_STATUSES = ["Planned", "InProgress", "Completed", "Cancelled"]
