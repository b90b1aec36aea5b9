"""Demand forecasts per product, fitted on past months.

A product's monthly units are averaged with weights that fall by a constant factor for every month
back. Factor 1 weighs all months alike, which suits steady sales; smaller ones follow a trend. The
factor is chosen for each product by how well it would have forecast the months already known.
One product's months are few and noisy, so the errors over all products count as well.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .sales_analysis import counted_lines

FACTORS = [1.0, 0.97, 0.94, 0.9, 0.8]

#: Months known before the first forecast that is judged.
WARM_UP_MONTHS = 12

#: How many months of its own errors a product needs to outweigh the errors over all products.
SHARED_MONTHS = 60


def _month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _smoothed(series: Column, factor: float) -> Column:
    """The weighted mean of the series, and the squared errors that it had on the way."""
    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("error"), F.lit(0).alias("months"))

    def add(state: Column, units: Column) -> Column:
        miss = units - state["sum"] / state["weight"]
        return F.struct((state["sum"] * factor + units).alias("sum"), (state["weight"] * factor + 1).alias("weight"),
                        (state["error"] + F.when(state["months"] >= WARM_UP_MONTHS, miss * miss).otherwise(0.0)).alias("error"),
                        (state["months"] + 1).alias("months"))

    return F.aggregate(series, zero, add, lambda s: F.struct((s["sum"] / s["weight"]).alias("mean"), s["error"].alias("error")))


def demand_forecasts(monthly: DataFrame, next_month: int) -> DataFrame:
    """Units expected per month from ``next_month`` on: ``product_code, forecast_units``.

    ``monthly`` has ``product_code, month`` (a month number below ``next_month``) and ``units``.
    Months without a sale count as 0, from the first month in which anything was sold.
    """
    first = monthly.agg(F.coalesce(F.min("month"), F.lit(next_month - 1))).first()[0]
    series = (monthly.groupBy("product_code").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("_sold"))
              .withColumn("_series", F.transform(F.sequence(F.lit(first), F.lit(next_month - 1)),
                                                 lambda m: F.coalesce(F.col("_sold")[m], F.lit(0)).cast("double"))))
    fits = series.select("product_code", F.array(*[_smoothed(F.col("_series"), f) for f in FACTORS]).alias("_fits"),
                         F.greatest(F.size("_series") - WARM_UP_MONTHS, F.lit(0)).alias("_judged"))
    shared = fits.agg(F.array(*[F.sum(F.col("_fits")[i]["error"]) for i in range(len(FACTORS))])).scalar()
    scored = fits.withColumn("_shared", shared)

    def relative(own: Column, steady: Column) -> Column:
        return F.when(steady > 0, own / steady).otherwise(1.0)

    ranked = [F.struct((F.col("_judged") * relative(F.col("_fits")[i]["error"], F.col("_fits")[0]["error"])
                        + SHARED_MONTHS * relative(F.col("_shared")[i], F.col("_shared")[0])).alias("score"),
                       F.lit(i).alias("place"), F.col("_fits")[i]["mean"].alias("mean")) for i in range(len(FACTORS))]
    return scored.select("product_code", F.greatest(F.array_min(F.array(*ranked))["mean"], F.lit(0.0)).alias("forecast_units"))


def forecast_demand(order_detail: DataFrame, sales_order: DataFrame, product: DataFrame,
                    first_month: datetime.date = datetime.date(2026, 10, 1), months: int = 3) -> DataFrame:
    """Units that each product should sell in the months from ``first_month`` on, beside what it sold.

    Returns ``product_code, month, forecast_units, actual_units`` for products with a sale before
    ``first_month``. Only orders dated before it are learned from.
    """
    start = first_month.year * 12 + first_month.month - 1
    monthly = cut_lineage(
        counted_lines(order_detail, sales_order, product)
        .groupBy("product_code", _month_number("order_date").alias("month")).agg(F.sum("quantity").alias("units")))
    expected = demand_forecasts(monthly.filter(F.col("month") < start), start)
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + months - 1)))
    sold = monthly.filter(F.col("month").between(start, start + months - 1))
    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return (expected.withColumn("month", ahead).join(sold, ["product_code", "month"], "left")
            .select("product_code", date.alias("month"), "forecast_units",
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("actual_units")))
