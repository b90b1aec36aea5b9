"""Shared steps of the jobs that take stock: product matching and admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import running_sums
from ..functions.text import match_key
from ..operators.admission import admit
from ..session import cut_lineage


LARGEST_STOCK = 2**31 - 1  # of the column


def as_stock(units: Column) -> Column:
    """Units as a stock column holds them: more than fit are stored as the largest value."""
    return F.least(units, F.lit(LARGEST_STOCK)).cast("int")


def too_many_for(stock: Column | str, quantity: Column | str) -> Column:
    """The quantity alone would take a stock beyond what its column holds."""
    held = F.col(stock) if isinstance(stock, str) else stock
    return F.greatest(held, F.lit(0)).cast("bigint") + F.col(quantity) > LARGEST_STOCK


def product_keys(product: DataFrame) -> DataFrame:
    """One row per compared code: how many products share it, and the product when unique.

    Columns: ``_key``, ``_matches``, ``_code`` (stored spelling), ``_stock`` and
    ``_since``: when ``product`` has a ``_since`` column (the request that
    created the product; null for stored products), the product only exists for
    later requests.
    """
    since = F.min("_since") if "_since" in product.columns else F.lit(None).cast("bigint")
    return (product.groupBy(match_key("product_code").alias("_key"))
            .agg(F.count(F.lit(1)).alias("_matches"), F.first("product_code").alias("_code"),
                 F.first("stock_quantity").alias("_stock"), since.alias("_since")))


def exists_for(since: str, request: str = "request_id"):
    """A row created by request ``since`` (null: stored before) exists for ``request``."""
    return F.col(since).isNull() | (F.col(since) < F.col(request))


def decide_with_stock(candidates: DataFrame, lines: DataFrame, stock: DataFrame, item_col: str) -> DataFrame:
    """Decide stock for requests that passed every other rule.

    ``candidates`` has request_id and ``_takes`` (whether the request would take
    stock if it fits; a request failing a later rule only needs the verdict on
    stock). ``lines`` has request_id, ``item_col`` and ``need``; ``stock`` has
    ``item_col`` and ``available``. Returns request_id and ``_short``.
    """
    takers = candidates.filter("_takes").select("request_id")
    taking_lines = lines.join(takers, "request_id", "left_semi")
    # Read several times below; it joins the decisions of all rounds.
    verdict = cut_lineage(admit(taking_lines, stock, request_cols=["request_id"], order_col="request_id",
                                item_cols=[item_col]))
    accepted = verdict.filter("admitted").select("request_id")
    # Requests that take nothing (failing a later rule) are only checked against
    # the stock left by the accepted requests before them.
    watchers = candidates.filter(~F.col("_takes")).select("request_id")
    watcher_lines = lines.join(watchers, "request_id", "left_semi")
    # Only the items the watching requests need are probed.
    probe = (taking_lines.join(accepted, "request_id", "left_semi")
             .join(watcher_lines.select(item_col).distinct(), item_col, "left_semi")
             .withColumn("_acc", F.lit(True))
             .unionByName(watcher_lines.withColumn("_acc", F.lit(False))))
    probed = (running_sums(probe, [item_col], "request_id",
                           {"_taken": F.when(F.col("_acc"), F.col("need"))})
              .join(stock, item_col, "left")
              .filter(~F.col("_acc"))
              .groupBy("request_id")
              .agg(F.max((F.col("need") > F.coalesce("available", F.lit(0)) - F.col("_taken"))
                         .cast("int")).alias("_s")))
    has_lines = lines.select("request_id").distinct()
    return cut_lineage(candidates.select("request_id", "_takes")
            .join(verdict, "request_id", "left")
            .join(probed, "request_id", "left")
            .join(has_lines.withColumn("_has", F.lit(True)), "request_id", "left")
            .select("request_id",
                    F.when(F.col("_has").isNull(), F.lit(False))
                     .when(F.col("_takes"), ~F.col("admitted"))
                     .otherwise(F.col("_s") == 1).alias("_short")))
