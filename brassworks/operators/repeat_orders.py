"""How likely customers are to order again, learned from earlier quarters."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .sales import CANCELLED

AHEAD_MONTHS = 3

#: Earlier starts, one after the other, whose outcomes are known and learned from.
PAST_STARTS = 4

#: Customers for whom the average over all counts in a group of similar ones.
PRIOR_CUSTOMERS = 30


def _months_earlier(date: datetime.date, months: int) -> datetime.date:
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    return datetime.date(year, month + 1, 1)


def _customers_at(monthly: DataFrame, start: datetime.date) -> DataFrame:
    """Customers with an order before ``start``: their activity group, and whether they ordered soon after.

    The group follows the orders to be expected from a customer's months so far, of which the last
    twelve count twice.
    """
    end = _months_earlier(start, -AHEAD_MONTHS)
    before, ahead = F.col("month") < F.lit(start), F.col("month").between(F.lit(start), F.lit(_months_earlier(end, 1)))
    recent = before & (F.col("month") >= F.lit(_months_earlier(start, 12)))
    span = F.greatest(F.months_between(F.lit(start), F.min("_begin")), F.lit(1.0))
    total, year = (F.coalesce(F.sum(F.when(rule, F.col("orders"))), F.lit(0)) for rule in (before, recent))
    expected = AHEAD_MONTHS * (total / span + 2 * year / F.least(span, F.lit(12.0))) / 3
    return (monthly.groupBy("customer_id")
            .agg(total.alias("_orders"), F.floor(4 * F.sqrt(expected)).alias("group"), F.coalesce(F.max(ahead), F.lit(False)).alias("ordered"))
            .filter("_orders > 0").select("customer_id", "group", "ordered"))


def predict_repeat_orders(sales_order: DataFrame, start: datetime.date = datetime.date(2026, 10, 1)) -> DataFrame:
    """The chance that a customer orders in the three months from ``start``: ``customer_id, chance, ordered``.

    Customers are grouped by how much they ordered before; a group's chance is the share that ordered
    again after earlier starts, drawn towards the share of all customers where the group is small.
    ``start`` must be the first of a month. Orders from then on only decide ``ordered``.
    """
    monthly = (sales_order.filter(F.col("order_status") != CANCELLED)
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    monthly = cut_lineage(monthly)
    begin = monthly.filter(F.col("month") < F.lit(start)).agg(F.min("month")).first()[0]
    monthly = monthly.withColumn("_begin", F.lit(begin).cast("date"))
    past = None
    for back in range(1, PAST_STARTS + 1):
        known = _customers_at(monthly.filter(F.col("month") < F.lit(start)), _months_earlier(start, AHEAD_MONTHS * back))
        past = known if past is None else past.unionByName(known)
    groups = cut_lineage(past.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("ordered").cast("int")).alias("again")))
    n, again = groups.agg(F.sum("n"), F.sum("again")).first()
    share = again / n if n else 0.0
    chance = (F.coalesce("again", F.lit(0)) + PRIOR_CUSTOMERS * share) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
    return _customers_at(monthly, start).join(groups, "group", "left").select("customer_id", chance.cast("double").alias("chance"), "ordered")
