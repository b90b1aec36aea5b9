"""Grouping in tasks of bounded size, and bulk loads that leave their rows where they are."""

from __future__ import annotations

from itertools import combinations

from brassworks.functions import spread
from brassworks.operators.quality import check_unique
from brassworks.operators.sales_analysis import bought_together
from brassworks.plans.bulk_load import bulk_load
from brassworks.sources.schema import SCHEMAS


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_unique_values_are_dealt_out_by_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    rows = [(i, f"Name {i}") for i in range(230)] + [(7, "again"), (None, "no id"), (None, "no id")]
    found = check_unique({"product_class": spark.createDataFrame(rows, "class_id long, class_name string")})
    assert {(r.key_value, r.row_count) for r in found.collect()} == {("7", 2), ("", 2)}
    assert ", 24), REPARTITION_BY_NUM" in plan(found, capsys)


def test_pairs_are_dealt_out_by_their_number(spark, monkeypatch, capsys):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    codes = [f"p{i:02}" for i in range(20)]
    lines = spark.createDataFrame([(1, c, 1) for c in codes + codes[:3]] + [(2, c, 1) for c in codes[:2]],
                                  "order_id long, product_code string, quantity int")
    orders = spark.createDataFrame([(1, "New"), (2, "Paid")], "order_id long, order_status string").selectExpr("*", "now() AS order_date")
    found = bought_together(lines, orders, spark.createDataFrame([(c,) for c in codes], "product_code string"), k=20)
    got = {(r.product_code, r.companion_code): r.orders_together for r in found.collect()}
    expected = {pair: 1 + (pair == ("p00", "p01")) for pair in combinations(codes, 2)}
    assert got == expected | {(b, a): n for (a, b), n in expected.items()}
    assert ", 20), REPARTITION_BY_NUM" in plan(found, capsys)


def test_bulk_load_does_not_shuffle_the_rows(spark, capsys):
    def lines(*rows):
        named = spark.createDataFrame(rows, "order_detail_id long, order_id long, product_code string, quantity int, unit_price double")
        return named.select(*[named[f.name].cast(f.dataType) for f in SCHEMAS["order_detail"].fields])

    orders = spark.createDataFrame([(1, "New")], "order_id long, order_status string")
    given = lines((1, 1, "a", 1, 2.0), (2, 1, "b", 1, 2.0), (2, 1, "c", 1, 2.0), (3, 9, "a", 1, 2.0), (4, None, "a", 1, 2.0), (5, 1, "a", 1, 2.0))
    report, tables, refused = bulk_load({"sales_order": orders, "order_detail": lines((5, 1, "z", 1, 2.0))}, {"order_detail": given})
    assert report.first()[1:] == (6, 1, 5)
    assert sorted((r.order_detail_id, r.reason) for r in refused["order_detail"].collect()) == [
        (2, "repeated_key"), (2, "repeated_key"), (3, "unknown_order_id"), (4, "null_order_id"), (5, "key_exists")]
    assert sorted(r.order_detail_id for r in tables["order_detail"].collect()) == [1, 5]
    assert "Exchange hashpartitioning" not in plan(tables["order_detail"], capsys)
