"""Back office jobs against a model that applies one command at a time; written tables are read back."""

from __future__ import annotations

import datetime
import json
import os

import pytest

from brassworks import jobs
from brassworks.sources.schema import SCHEMAS
from brassworks.sources.tables import Tables, read_table

from .office_model import Office

TABLES = ["sales_order", "order_detail", "product", "payment", "shopper", "employee", "raw_material", "purchase_order", "purchase_order_detail"]
T0 = datetime.datetime(2026, 3, 1, 9, 30)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "clashes"])
def folder(request, spark, tmp_path_factory):
    """Two stored folders, and one whose commands, made up for the test, compete for the same rows."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01" if request.param == "clashes" else request.param)
    if request.param != "clashes":
        return root
    t = Tables(spark, root)
    product = t["product"].filter("stock_quantity between 5 and 200").orderBy("product_code").first()
    orders = [r.order_id for r in t["sales_order"].orderBy("order_id").limit(8).collect()]
    staff = t["employee"].count()
    bodies = []
    for n in range(240):
        order = orders[n % 8] if n % 5 else max(r.order_id for r in t["sales_order"].tail(1)) + n // 20
        bodies += [
            ("add_order_line", {"orderId": order, "productCode": product.product_code.lower() + " ", "quantity": 1 + n * 7 % 9, "unitPrice": "1.005"}),
            ("add_payment", {"orderId": str(order), "paymentMethod": "Cash", "amount": n * 1.005}),
            ("add_payment", {"orderId": order, "paymentMethod": "", "amount": 1}),
            ("add_order_line", {"orderId": order, "productCode": product.product_code, "quantity": 10**17, "unitPrice": 1}),
            ("create_sales_order", {"customerId": 1 + n % 3, "usedCurrency": "EUR", "countryId": n % 32, "salesEmployeeId": staff + n // 30}),
            ("add_domestic_customer", {"customerId": n % 20, "regionId": n % 9}),
            ("add_international_customer", {"customerId": n % 20, "countryId": n % 40}),
            ("add_employee", {"firstName": "A", "lastName": "B", "role": "Purchasing " if n % 2 else "Sales", "phoneNumber": "1", "email": f"E{n // 3}@x.example "}),
            ("update_employee_role", {"employeeId": staff + n % 12, "newRole": "PURCHASING" if n % 3 else "Cook"}),
            ("assign_purchase_employee", {"purchaseOrderId": 1 + n % 9, "employeeId": 1 + n * 3 % (staff + 12)}),
            ("update_purchase_status", {"purchaseOrderId": 1 + n % 9, "newStatus": ["New", "Received", "received", None][n % 4]}),
            ("add_purchase_line", {"purchaseOrderId": 1 + n % 9, "materialId": n % 15, "quantity": 2**31 if n % 50 == 7 else 3, "unitPrice": 99999999.99}),
            ("drop_table", {}), ("add_payment", [1])]
    rows = [(i, T0, command, json.dumps(body)) for i, (command, body) in enumerate(bodies)]
    out = str(tmp_path_factory.mktemp("office"))
    for name in TABLES:
        t[name].write.parquet(f"{out}/{name}.parquet")
    spark.createDataFrame(rows + rows[:50], SCHEMAS["office_request"]).repartition(4).write.parquet(f"{out}/office_request.parquet")
    return out


def model(spark, folder):
    t = Tables(spark, folder)
    return Office({name: t[name] for name in TABLES}), t["office_request"].collect()


JOBS = [
    (jobs.create_sales_orders, ["create_sales_order"], 1),
    (jobs.add_order_lines, ["add_order_line"], 2),
    (jobs.add_payments, ["add_payment"], 2),
    (jobs.add_purchase_lines, ["add_purchase_line"], 0),
    (jobs.update_purchase_statuses, ["update_purchase_status"], 0),
    (jobs.assign_purchase_employees, ["assign_purchase_employee"], 0),
    (jobs.add_employees, ["add_employee"], 1),
    (jobs.update_employee_roles, ["update_employee_role"], 0),
]


@pytest.mark.parametrize("job,commands,width", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_reports_equal_one_command_at_a_time(spark, folder, job, commands, width):
    office, requests = model(spark, folder)
    expected = {i: (reason, values or (None,) * width) for i, (_, reason, values) in office.run(requests, *commands).items()}
    got = {r[0]: (r[2], tuple(r)[3:]) for r in job(spark, folder).collect()}
    assert got == expected and None in {reason for reason, _ in got.values()}


def test_links_equal_one_command_at_a_time(spark, folder, tmp_path):
    office, requests = model(spark, folder)
    expected = office.run(requests, "add_domestic_customer", "add_international_customer")
    rows = jobs.link_customers(spark, folder, str(tmp_path / "out")).collect()
    assert {r.request_id: (r.reason, r.place_id) for r in rows} == {i: (reason, v and v[1]) for i, (_, reason, v) in expected.items()}
    assert all(r.link == expected[r.request_id][0].split("_")[1] for r in rows)
    written = {(r[0], kind): r[1] for kind in ("domestic", "international") for r in read_table(spark, str(tmp_path / "out"), f"{kind}_customer").collect()}
    assert written == office.links


def test_written_tables_hold_what_was_accepted(spark, folder, tmp_path):
    """Stock, lines, payments and statuses are read back; rejected commands are in quarantine."""
    office, requests = model(spark, folder)
    made = office.run(requests, "add_order_line")
    jobs.add_order_lines(spark, folder, str(tmp_path / "lines"))
    assert {r.product_code: r.stock_quantity for r in read_table(spark, str(tmp_path / "lines"), "product").collect()} == office.stock
    before, after = read_table(spark, folder, "order_detail"), read_table(spark, str(tmp_path / "lines"), "order_detail")
    accepted = sum(reason is None for _, reason, _ in made.values())
    assert after.count() == before.count() + accepted == after.select("order_detail_id").distinct().count()
    refused = spark.read.parquet(str(tmp_path / "lines/_quarantine.parquet")).collect()
    assert {r.request_id: r.reason for r in refused} == {i: reason for i, (_, reason, _) in made.items() if reason}

    office, requests = model(spark, folder)
    made = office.run(requests, "add_payment")
    jobs.add_payments(spark, folder, str(tmp_path / "payments"))
    orders = read_table(spark, str(tmp_path / "payments"), "sales_order").collect()
    assert {r.order_id: r.order_status for r in orders} == office.status
    new = read_table(spark, str(tmp_path / "payments"), "payment").exceptAll(read_table(spark, folder, "payment"))
    assert new.count() == sum(reason is None for _, reason, _ in made.values())
    times = {r.received_at for r in requests}
    assert all(r.payment_date in times and r.payment_status == "Completed" for r in new.collect())


def test_the_whole_log_equals_one_command_at_a_time(spark, folder, tmp_path):
    """Commands may name orders and employees that earlier ones made, and roles that these changed."""
    office, requests = model(spark, folder)
    expected = {}
    for i, (command, reason, values) in office.run(requests).items():
        new = values[0] if values and command in ("create_sales_order", "add_employee") else None
        expected[i] = (command, "rejected" if reason else "accepted", reason, new)
    out = str(tmp_path / "out")
    assert {r.request_id: tuple(r)[1:] for r in jobs.apply_office_log(spark, folder, out).collect()} == expected

    def stored(name, *columns):
        return {r[0]: r[1] if len(columns) == 2 else tuple(r)[1:] for r in read_table(spark, out, name).select(*columns).collect()}

    assert stored("sales_order", "order_id", "order_status") == office.status
    assert stored("product", "product_code", "stock_quantity") == office.stock
    assert stored("employee", "employee_id", "role") == office.roles
    assert stored("purchase_order", "purchase_order_id", "order_status") == office.purchases
    assert stored("purchase_order", "purchase_order_id", "responsible_employee_id") == office.buyers
    lines = read_table(spark, out, "purchase_order_detail")
    assert {(r.purchase_order_id, r.material_id) for r in lines.collect()} == office.purchase_lines
    refused = spark.read.parquet(f"{out}/_quarantine.parquet")
    assert {r.request_id: r.reason for r in refused.collect()} == {i: reason for i, (_, _, reason, _) in expected.items() if reason}
