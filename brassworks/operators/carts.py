"""Browser carts rebuilt from their event log.

Events of a cart apply in ``seq`` order: ``add`` puts a quantity of a product
in the cart (refused if the line would exceed the product's stock), ``remove``
drops a product's line and ``clear`` empties the cart.

Only adds after the last reset of a line matter (the later of the cart's last
clear and the line's last remove), and a refused add changes nothing. So the
final quantity of a line is the sum of its admitted adds after its last reset,
and admission is the same stock-admission problem as checkout: every add is a
one-line request on the item (cart, product) with the product's stock as limit.
No cart's events are ever collected into one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import with_vat
from ..functions.text import js_trim
from ..session import cut_lineage
from .admission import admit

ADD, REMOVE, CLEAR = "add", "remove", "clear"


def normalise_events(cart_event: DataFrame) -> DataFrame:
    """Drop repeated events and normalise the action word (trimmed, lower case)."""
    return (cart_event.dropDuplicates(["cart_id", "seq"])
                      .withColumn("action", F.lower(js_trim("action"))))


def replay_carts(cart_event: DataFrame, product: DataFrame) -> DataFrame:
    """Final content of every cart: one row per cart and product left at the end.

    The line price is the product's VAT price when it is not 0, else 0
    (fixed when the line opens; product prices do not change during replay).
    """
    events = cut_lineage(normalise_events(cart_event).select("cart_id", "seq", "action", "product_code",
                                                            "quantity"))
    last_clear = (events.filter(F.col("action") == CLEAR)
                  .groupBy("cart_id").agg(F.max("seq").alias("_clear_seq")))
    last_remove = (events.filter((F.col("action") == REMOVE) & F.col("product_code").isNotNull())
                   .groupBy("cart_id", "product_code").agg(F.max("seq").alias("_remove_seq")))
    stock = product.select("product_code", F.col("stock_quantity").alias("available"),
                           F.coalesce(F.when(with_vat("sales_price") != 0, with_vat("sales_price")),
                                      F.lit(0)).cast("decimal(14,4)").alias("unit_price"))
    adds = cut_lineage(
           events.filter((F.col("action") == ADD) & F.col("product_code").isNotNull())
            .withColumn("need", F.coalesce("quantity", F.lit(1)))
            .filter(F.col("need") > 0)
            .join(stock.select("product_code"), "product_code", "left_semi")
            .join(last_clear, "cart_id", "left")
            .join(last_remove, ["cart_id", "product_code"], "left")
            .filter((F.col("seq") > F.coalesce("_clear_seq", F.lit(-1)))
                    & (F.col("seq") > F.coalesce("_remove_seq", F.lit(-1))))
            .select("cart_id", "product_code", "seq", "need"))
    item_stock = (adds.select("cart_id", "product_code").distinct()
                  .join(stock.select("product_code", "available"), "product_code"))
    decided = admit(adds, item_stock, request_cols=["cart_id", "seq"], order_col="seq",
                    item_cols=["cart_id", "product_code"], single_line=True)
    return (adds.join(decided.filter("admitted"), ["cart_id", "seq"], "left_semi")
            .groupBy("cart_id", "product_code").agg(F.sum("need").cast("int").alias("quantity"))
            .join(stock.select("product_code", "unit_price"), "product_code")
            .select("cart_id", "product_code", "quantity", "unit_price"))


def cart_totals(cart_lines: DataFrame) -> DataFrame:
    """Quantity and value of every non-empty cart; null parts count as 0."""
    return (cart_lines.groupBy("cart_id")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
                 F.coalesce(F.sum(F.coalesce("quantity", F.lit(0)) * F.coalesce("unit_price", F.lit(0))),
                            F.lit(0)).cast("decimal(35,4)").alias("total_price")))
