"""Jobs write the tables they change; the tests read them back."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from brassworks import jobs
from brassworks.plans.bulk_load import bulk_load
from brassworks.sources.publish import LIST, publish_tables, read_published
from brassworks.sources.schema import SCHEMAS
from brassworks.sources.tables import read_table

DAY = datetime.datetime(2025, 5, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Three orders, made up for the test: one paid, one Cancelled, one with a sum that no column holds."""
    rows = {
        "sales_order": [(i, DAY, status, Decimal(total), "EUR", 1, i, 1) for i, status, total in ((1, "Paid", 5), (2, "Cancelled", 9), (3, "New", 7))],
        "order_detail": [(1, 2, Decimal("1.50"), 1, "A"), (2, 4, Decimal("1.00"), 2, "A"), (3, 2**31 - 1, Decimal("99999999.99"), 3, "B")],
        "payment": [(1, DAY, "Cash", Decimal("5.00"), "Completed", 1), (2, DAY, "Cash", Decimal("1.00"), "Completed", 2)],
        "product": [("A", "Tap", Decimal("1.00"), "Red", 3, None, None), ("B", "Sink", Decimal("1.00"), "Red", 5, None, None)],
        "employee": [(i, "A", "B", "Sales", "1", f"{i}@x") for i in range(1, 6)],
        "production_order": [(1, 1, DAY.date(), "Planned", "A", 4)],
        "api_request": [(1, DAY, "/api/admin/products/add", '{"productCode": "C", "productName": "n", "color": "c", "salesPrice": 2.345, "stockQuantity": 1}'),
                        (1, DAY, "/api/admin/products/add", "{}"), (2, DAY, "/x", "{")],
        "product_class": [(1, "x", None)],
    }
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def column(table, key, value):
    return {r[0]: r[1] for r in table.select(key, value).collect()}


def test_order_jobs_write_their_tables(spark, shop, tmp_path):
    out = str(tmp_path)
    jobs.recalculate_order_totals(spark, shop, f"{out}/totals")
    assert column(read_table(spark, f"{out}/totals", "sales_order"), "order_id", "total_amount") == {1: 3, 2: 4, 3: 7}
    assert [r.order_id for r in spark.read.parquet(f"{out}/totals/_quarantine.parquet").collect()] == [3]
    jobs.settle_orders(spark, shop, out_folder=f"{out}/settled")
    assert column(read_table(spark, f"{out}/settled", "sales_order"), "order_id", "order_status") == {1: "New", 2: "Cancelled", 3: "New"}
    jobs.cascade_delete_cancelled_orders(spark, shop, f"{out}/deleted")
    left = [{r[0] for r in read_table(spark, f"{out}/deleted", n).select("order_id").collect()} for n in ("sales_order", "order_detail", "payment")]
    assert left == [{1, 3}, {1, 3}, {1}]


def test_stock_changes_are_written_unless_refused(spark, shop, tmp_path):
    for delta, stock, offenders in ((-3, 0, []), (-4, 3, ["A"])):
        deltas = spark.createDataFrame([("a", delta), ("b", 1)], "product_key string, delta long")
        out = str(tmp_path / str(delta))
        jobs.apply_stock_deltas(spark, shop, deltas, out)
        assert column(read_table(spark, out, "product"), "product_code", "stock_quantity") == {"A": stock, "B": 5 if offenders else 6}
        assert [r.product_code for r in spark.read.parquet(f"{out}/_quarantine.parquet").collect()] == offenders


def test_employees_products_and_requests_are_written(spark, shop, tmp_path):
    out = str(tmp_path)
    requests = spark.createDataFrame([(i, i) for i in range(1, 8)], "request_id long, employee_id long")
    jobs.delete_employees(spark, shop, requests, f"{out}/staff")
    assert {r.employee_id for r in read_table(spark, f"{out}/staff", "employee").collect()} == {1, 2, 3, 4}
    jobs.ingest_requests(spark, shop, f"{out}/requests")
    assert [r.request_id for r in spark.read.parquet(f"{out}/requests/_quarantine.parquet").collect()] == [2]
    assert spark.read.parquet(f"{out}/requests/_counts.parquet").first().repeats_dropped == 1


def test_new_products_are_written_with_their_vat_price(spark, shop, tmp_path):
    rows = [(5, DAY, "/api/admin/products/add", '{"productCode": "C", "productName": "n", "color": "c", "salesPrice": 2.345, "stockQuantity": 1}')]
    from brassworks.plans.products import add_products
    result = add_products(spark.createDataFrame(rows, SCHEMAS["api_request"]), read_table(spark, shop, "product"), read_table(spark, shop, "product_class"))
    result.write(str(tmp_path / "out"))
    priced = spark.read.parquet(str(tmp_path / "out/priced_product.parquet")).collect()
    assert [tuple(r) for r in priced] == [("C", Decimal("2.35"), Decimal("2.8200"))]


def test_a_stopped_load_shows_nothing(spark, shop, tmp_path):
    """A table that can't be written stops the load before the list of tables is written."""
    product = read_table(spark, shop, "product")
    broken = product.selectExpr("raise_error('stopped') AS product_code")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"product": product, "broken": broken}, str(tmp_path / "load"))
    assert not (tmp_path / "load" / LIST).exists()
    publish_tables(spark, {"product": product}, str(tmp_path / "load"))
    assert read_published(spark, str(tmp_path / "load"))["product"].count() == 2


def test_loads_check_every_parent(spark, shop):
    lines = read_table(spark, shop, "order_detail")
    with pytest.raises(ValueError, match="sales_order"):
        bulk_load({}, {"order_detail": lines})
    report, tables, refused = bulk_load({"sales_order": read_table(spark, shop, "sales_order").filter("order_id = 1")}, {"order_detail": lines})
    assert report.first()[1:] == (3, 1, 2) and tables["order_detail"].count() == 1
    assert {r.order_id: r.reason for r in refused["order_detail"].collect()} == {2: "unknown_order_id", 3: "unknown_order_id"}
