"""The raw API request log: routes, body fields and parsing.

``api_request`` holds one row per request received by the shop's web API:
``request_id`` (arrival order), ``received_at``, ``route`` and the JSON
``body`` as sent. Retries repeat a row exactly. Bodies are parsed with
``from_json`` against the fields of their route, every field read as text so
that numbers sent as strings and as numbers are treated alike; conversion to
numbers happens in the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import as_int, as_long, as_money

CHECKOUT = "/api/orders/checkout-pay"
REGISTER = "/api/auth/register"
LOGIN = "/api/auth/login"
PRODUCE = "/api/admin/production/produce"
PURCHASE = "/api/admin/purchase"
PURCHASE_ORDER = "/api/admin/purchase-orders/create"
ADD_PRODUCT = "/api/admin/products/add"
UPDATE_PRICE = "/api/admin/products/update-price"
DELETE_PRODUCT = "/api/admin/products/delete"
UPDATE_STATUS = "/api/admin/orders/update-status"
ASSIGN_SALES = "/api/admin/orders/assign-employee"
UPDATE_CUSTOMER = "/api/admin/customers/update"
DELETE_CUSTOMER = "/api/admin/customers/delete"
ASSIGN_PRODUCTION = "/api/admin/production/assign-employee"

# Body fields of each route, as sent (camelCase).
ROUTE_FIELDS: dict[str, list[str]] = {
    CHECKOUT: ["customerId", "usedCurrency", "countryId", "paymentMethod", "items"],
    REGISTER: ["firstName", "lastName", "phoneNumber", "email", "address", "customerType",
               "regionId", "countryId"],
    LOGIN: ["firstName", "lastName", "email"],
    PRODUCE: ["productCode", "quantity", "employeeId"],
    PURCHASE: ["supplierId", "employeeId", "materialId", "quantity", "expectedDate"],
    PURCHASE_ORDER: ["supplierId", "employeeId", "items"],
    ADD_PRODUCT: ["productCode", "productName", "salesPrice", "color", "stockQuantity", "classId",
                  "collectionId"],
    UPDATE_PRICE: ["productCode", "newPrice"],
    DELETE_PRODUCT: ["productCode"],
    UPDATE_STATUS: ["orderId", "newStatus"],
    ASSIGN_SALES: ["orderId", "employeeId"],
    UPDATE_CUSTOMER: ["customerId", "phoneNumber", "address"],
    DELETE_CUSTOMER: ["customerId"],
    ASSIGN_PRODUCTION: ["productionOrderId", "employeeId"],
}
ITEM_FIELDS: dict[str, list[str]] = {
    CHECKOUT: ["productCode", "quantity", "unitPrice"],
    PURCHASE_ORDER: ["materialId", "quantity", "unitPrice"],
}
ALL_ITEM_FIELDS = ["productCode", "materialId", "quantity", "unitPrice"]


def _text_struct(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def distinct_requests(api_request: DataFrame, route: str | list[str] | None = None) -> DataFrame:
    """Requests of one route (or several), each request_id once.

    Rows with the same request_id are retries of one request, so one is kept.
    The route filter is pushed down to the Parquet scan.
    """
    df = api_request
    if isinstance(route, str):
        df = df.filter(F.col("route") == route)
    elif route:
        df = df.filter(F.col("route").isin(*route))
    return df.dropDuplicates(["request_id"])


def is_json_object(body: Column | str = "body") -> Column:
    """True when the body parses as a JSON object."""
    return F.json_object_keys(body).isNotNull()


def parse_body(requests: DataFrame, fields: list[str], item_fields: list[str] | None = None) -> DataFrame:
    """Add ``ok_json``, ``keys`` (fields present in the body), ``j`` (fields as text)
    and, with ``item_fields``, ``items`` (array of item structs, null when not an array)."""
    df = (requests.withColumn("ok_json", is_json_object("body"))
                  .withColumn("keys", F.json_object_keys("body"))
                  .withColumn("j", F.from_json("body", _text_struct(fields))))
    if item_fields:
        is_array = F.col("j.items").rlike("^\\s*\\[")  # a lone object would be read as an array of one
        df = df.withColumn("items", F.when(is_array, F.from_json(F.col("j.items"), T.ArrayType(_text_struct(item_fields)))))
    return df


def route_requests(api_request: DataFrame, route: str) -> DataFrame:
    """Distinct requests of ``route`` with their parsed body (see ``parse_body``)."""
    return parse_body(distinct_requests(api_request, route), ROUTE_FIELDS[route], ITEM_FIELDS.get(route))


def has_field(name: str) -> Column:
    """The body carries the field (possibly as null)."""
    return F.coalesce(F.array_contains(F.col("keys"), name), F.lit(False))


def given(name: str) -> Column:
    """The body carries the field with a non-null value."""
    return F.col(f"j.{name}").isNotNull()


INGEST_COLUMNS = ["request_id", "received_at", "route", "item_pos", "customer_id", "product_code",
                  "quantity", "unit_price", "material_id", "employee_id", "order_id", "new_status", "email"]

_ALL_FIELDS = sorted({f for fs in ROUTE_FIELDS.values() for f in fs})


def ingest_requests(api_request: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse the whole request log into flat typed rows.

    Returns ``(rows, quarantine, stats)``:

    * ``rows``: one row per item of a non-empty ``items`` array (``item_pos``
      from 0), else one row with ``item_pos`` null; fields in snake_case,
      numbers read from numbers or numeric strings, unreadable values null;
    * ``quarantine``: request_id, route, body of bodies that are not a JSON object;
    * ``stats``: one row with rows_read, repeats_dropped, quarantined.
    """
    unique = api_request.dropDuplicates(["request_id"])
    parsed = parse_body(unique, _ALL_FIELDS, ALL_ITEM_FIELDS)
    good = parsed.filter("ok_json")
    exploded = good.select("request_id", "received_at", "route", "j",
                           F.posexplode_outer(F.when(F.size("items") > 0, F.col("items")))
                            .alias("item_pos", "item"))

    def pick(field: str) -> Column:
        top = F.col(f"j.{field}") if field in _ALL_FIELDS else None
        if field in ALL_ITEM_FIELDS:
            return F.coalesce(F.col(f"item.{field}"), top) if top is not None else F.col(f"item.{field}")
        return top

    rows = exploded.select(
        "request_id", "received_at", "route", F.col("item_pos").cast("int").alias("item_pos"),
        as_long(pick("customerId")).alias("customer_id"),
        pick("productCode").alias("product_code"),
        as_int(pick("quantity")).alias("quantity"),
        as_money(pick("unitPrice")).alias("unit_price"),
        as_long(pick("materialId")).alias("material_id"),
        as_long(pick("employeeId")).alias("employee_id"),
        as_long(pick("orderId")).alias("order_id"),
        pick("newStatus").alias("new_status"),
        pick("email").alias("email"))
    quarantine = parsed.filter(~F.col("ok_json")).select("request_id", "route", "body",
                                                         F.lit("bad_json").alias("reason"))
    stats = api_request.agg(
        F.count(F.lit(1)).alias("rows_read"),
        (F.count(F.lit(1)) - F.count_distinct("request_id")).alias("repeats_dropped"),
        F.count_distinct(F.when(~is_json_object("body"), F.col("request_id"))).alias("quarantined"))
    return rows, quarantine, stats
