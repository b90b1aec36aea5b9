"""Planning, sales analysis and customer merging on small tables made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brassworks import jobs
from brassworks.operators.forecast import demand_forecasts
from brassworks.operators.planning import plan_material_purchases
from brassworks.operators.recall import trace_production_runs
from brassworks.operators.repeat_orders import predict_repeat_orders
from brassworks.operators.sales_analysis import bought_together, sales_trends
from brassworks.plans.customer_merge import merge_duplicate_customers
from brassworks.sources.schema import SCHEMAS
from brassworks.sources.tables import read_table

DAY = datetime.datetime(2025, 1, 30, 23, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def order(i, status="Paid", date=DAY, currency="EUR", country=1, customer=1):
    return (i, date, status, Decimal("0.00"), currency, customer, None, country)


def products(spark, codes):
    return frame(spark, "product", [(c, "name", Decimal("1.00"), "White", 1, None, None) for c in codes])


def test_purchases_round_each_run_and_prefer_the_fastest_supplier(spark):
    runs = frame(spark, "production_order", [
        (1, 3, DAY.date(), "Planned", "A", None), (2, 3, DAY.date(), "InProgress", "A", None), (3, 9, DAY.date(), "Completed", "A", None),
        (4, 0, DAY.date(), "Planned", "A", None), (5, 1, DAY.date(), "planned", "A", None), (6, 1, DAY.date(), "Planned", "a", None)])
    recipe = frame(spark, "bill_of_materials", [("A", 1, Decimal("0.25")), ("A", 2, Decimal("2.00")), ("A", 9, Decimal("1.00"))])
    materials = frame(spark, "raw_material", [
        (1, "glue", Decimal("2.50"), 1, 0), (2, "brass", Decimal("10.00"), 12, 0), (3, "zinc", Decimal("1.00"), -5, 5), (4, "tin", Decimal("1.00"), 5, 5)])
    expected = [(1, 5, 3), (2, 4, 3), (3, 3, 7), (4, None, 8), (5, 1, 6), (6, 6, 6)]
    purchases = frame(spark, "purchase_order", [
        (i, DAY, DAY.date() + datetime.timedelta(days) if days else None, "Cancelled" if i == 5 else "New", Decimal("0.00"), supplier, None)
        for i, days, supplier in expected])
    lines = frame(spark, "purchase_order_detail", [(i, 1, Decimal("1.00"), i, 1) for i in range(1, 5)] + [(5, 1, Decimal("1.00"), 5, 1), (6, 1, Decimal("1.00"), 6, 2)])
    got = {r.material_id: tuple(r)[2:] for r in plan_material_purchases(runs, recipe, materials, purchases, lines).collect()}
    # 3 x 0.25 is rounded up to 1 for each of the two runs; material 2 is exactly covered.
    assert got == {1: (2, 1, Decimal("2.50"), 7, 3), 3: (0, 10, Decimal("10.00"), None, None)}
    tied = purchases.filter("purchase_order_id <> 3").union(frame(spark, "purchase_order", [(3, DAY, DAY.date() + datetime.timedelta(4), "New", Decimal("0.00"), 2, None)]))
    assert plan_material_purchases(runs, recipe, materials, tied, lines).filter("material_id = 1").first().supplier_id == 2


def test_companions_equal_plain_counts(spark):
    codes = [f"P{i}" for i in range(12)]
    baskets = {i: {codes[0], codes[i % 12], codes[i * 7 % 12], codes[i * i % 12]} for i in range(60)}
    lines = [(n, 1, Decimal("1.00"), i, c) for n, (i, c) in enumerate((i, c) for i, b in baskets.items() for c in sorted(b) * 2)]
    lines += [(1000, 1, Decimal("1.00"), 0, "gone"), (1001, 1, Decimal("1.00"), 99, "P1"), (1002, 1, Decimal("1.00"), 99, "P2")]
    orders = frame(spark, "sales_order", [order(i, "Cancelled" if i % 10 == 3 else "New") for i in range(60)])
    counts = Counter(pair for i, b in baskets.items() if i % 10 != 3 for pair in itertools.permutations(b, 2))
    expected = {}
    for c in codes:
        found = sorted(((-n, b) for (a, b), n in counts.items() if a == c))[:3]
        expected |= {(c, b): (-n, place) for place, (n, b) in enumerate(found, 1)}
    rows = bought_together(frame(spark, "order_detail", lines), orders, products(spark, codes), k=3)
    assert {(r.product_code, r.companion_code): (r.orders_together, r.place) for r in rows.collect()} == expected
    assert "WindowGroupLimit" in rows._jdf.queryExecution().toString()  # companions are ranked where they were counted


def test_trends_look_at_the_calendar_month_before(spark):
    dates = [datetime.datetime(2024, 12, 31, 23), datetime.datetime(2025, 1, 1), datetime.datetime(2025, 3, 31), datetime.datetime(2025, 4, 1)]
    orders = [order(i, date=d, currency=c) for i, (d, c) in enumerate(zip(dates, ["EUR", " eur ", "EUR", "EUR"]))]
    orders += [order(9, "Cancelled"), order(10, date=dates[1], currency="USD")]
    lines = frame(spark, "order_detail", [(i, 2, Decimal("1.50"), i, "A") for i in (0, 1, 2, 9)] + [(20, 1, Decimal("0.50"), 0, "B")])
    rows = sales_trends(frame(spark, "sales_order", orders), lines).orderBy("currency", "month").collect()
    assert [(r.month.isoformat(), r.currency, r.orders, r.units, r.revenue, r.revenue_before) for r in rows] == [
        ("2024-12-01", "EUR", 1, 3, Decimal("3.50"), 0), ("2025-01-01", "EUR", 1, 2, 3, Decimal("3.50")), ("2025-03-01", "EUR", 1, 2, 3, 0),
        ("2025-04-01", "EUR", 1, 0, 0, 3), ("2025-01-01", "USD", 1, 0, 0, 0)]


def test_merged_customers_leave_no_repeated_email(spark, tmp_path):
    """The written tables are read back; merging them again changes nothing."""
    emails = {1: "a@x", 2: " A@X\t", 3: "b@x", 4: "a@x ", 5: "", 6: " ", 7: "B@x"}
    shopper = frame(spark, "shopper", [(i, f"n{i}", "l", "1", e, "street") for i, e in emails.items()])
    orders = frame(spark, "sales_order", [order(i, customer=c) for i, c in enumerate([1, 2, 2, 4, 7, 5, 99])])
    carts = frame(spark, "international_customer", [(2, 8), (3, 9)])
    result = merge_duplicate_customers(shopper, orders, international_customer=carts)
    result.write(str(tmp_path / "merged"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "merged/_report.parquet")).collect())) == [(2, 1, 2), (4, 1, 1), (7, 3, 1)]
    shopper, orders, carts = (read_table(spark, str(tmp_path / "merged"), n) for n in ("shopper", "sales_order", "international_customer"))
    assert sorted((r.customer_id, r.first_name) for r in shopper.collect()) == [(1, "n1"), (3, "n3"), (5, "n5"), (6, "n6")]
    assert [r.customer_id for r in orders.orderBy("order_id").collect()] == [1, 1, 1, 1, 3, 5, 99]
    assert sorted(map(tuple, carts.collect())) == [(1, 8), (3, 9)]
    assert merge_duplicate_customers(shopper, orders).report.count() == 0


def test_forecasts_follow_a_trend_and_average_steady_sales(spark):
    monthly = [("steady", m, 10 + 3 * (-1) ** m) for m in range(36)] + [("rising", m, m * 20) for m in range(36)] + [("late", 35, 36)]
    table = spark.createDataFrame([r for r in monthly if r[2]], "product_code string, month int, units long")
    got = {r.product_code: r.forecast_units for r in demand_forecasts(table, 36).collect()}
    assert got["steady"] == pytest.approx(10, abs=0.5) and got["rising"] > 600 and 0 < got["late"] < 10


def test_forecasts_beat_the_last_years_mean_and_ignore_later_orders(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = jobs.forecast_demand(spark, folder).toPandas()
    tables = {n: read_table(spark, folder, n) for n in ("order_detail", "sales_order", "product")}
    counted = tables["order_detail"].join(tables["sales_order"].filter("order_status <> 'Cancelled'"), "order_id")
    year = counted.filter("order_date >= '2025-10-01' and order_date < '2026-10-01'").groupBy("product_code").agg((F.sum("quantity") / 12).alias("mean"))
    joined = rows.merge(year.toPandas(), "left", "product_code").fillna({"mean": 0})
    assert len(rows) == len(joined) == 3 * rows["product_code"].nunique()
    assert ((joined["forecast_units"] - joined["actual_units"]) ** 2).sum() <= 1.05 * ((joined["mean"] - joined["actual_units"]) ** 2).sum()
    from brassworks.operators.forecast import forecast_demand
    early = tables["sales_order"].filter("order_date < '2026-10-01'")
    again = forecast_demand(tables["order_detail"], early, tables["product"]).toPandas()
    key = ["product_code", "month"]
    both = rows.merge(again, on=key)
    assert len(both) == len(rows) == len(again) and (both["forecast_units_x"] - both["forecast_units_y"]).abs().max() < 1e-9
    assert again["actual_units"].sum() == 0 < rows["actual_units"].sum()


def test_repeat_orders_beat_one_chance_for_all(spark):
    """The chances are judged on a quarter that they weren't learned from; its orders change ``ordered`` only."""
    orders = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "sales_order")
    rows = predict_repeat_orders(orders).toPandas().sort_values(["chance", "customer_id"], ascending=[False, True])
    counted = orders.filter("order_status <> 'Cancelled'")
    known = counted.filter("order_date < '2026-07-01'").select("customer_id").distinct()
    again = counted.filter("order_date >= '2026-07-01' and order_date < '2026-10-01'").select("customer_id").distinct()
    plain = known.join(again, "customer_id", "left_semi").count() / known.count()
    ordered = rows["ordered"].astype(float)
    assert ((rows["chance"] - ordered) ** 2).mean() <= ((plain - ordered) ** 2).mean()
    assert ordered[: -(-len(rows) // 10)].mean() >= 1.5 * ordered.mean()
    early = predict_repeat_orders(orders.filter("order_date < '2026-10-01'")).collect()
    assert {r.customer_id: r.chance for r in early} == dict(zip(rows["customer_id"], rows["chance"]))
    assert not any(r.ordered for r in early)
    assert predict_repeat_orders(orders.limit(0)).count() == 0


def test_units_of_a_run_are_traced_through_opening_stock_and_oversized_sales(spark):
    sales = [(1, 5, 1), (2, 4, 2), (3, 1000, 3), (4, 3, 3)]  # line, units, order
    lines = frame(spark, "order_detail", [(i, n, Decimal("1.00"), o, "A") for i, n, o in sales])
    orders = frame(spark, "sales_order", [order(i, "Cancelled", DAY + datetime.timedelta(i), customer=i + 10) for i in (1, 2, 3)])
    runs = frame(spark, "production_order", [(i, n, DAY.date(), s, "A", None) for i, n, s in ((1, 6, "Completed"), (2, 1003, "Completed"), (3, 9, "Planned"))])
    product = frame(spark, "product", [("A", "n", Decimal("1.00"), "Red", 4, None, None)])
    # Opening stock: 4 + 1012 sold - 1009 made = 7.
    got = sorted(map(tuple, trace_production_runs(runs, lines, orders, product).collect()))
    assert got == [(1, 2, 12, 2), (1, 3, 13, 4), (2, 3, 13, 999)]
