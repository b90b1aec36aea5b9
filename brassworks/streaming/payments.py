"""Streaming settlement of orders as payments arrive.

What every order has been paid is kept as a running sum in the stream's state, so a micro-batch
reads its own payments only, however many came before. It gives the new sums of the orders it
touches, and these are recorded with the order's status under the batch's number. The current state
of an order is its row from the latest batch that touched it.

The state is split into as many parts as ``spark.sql.shuffle.partitions`` says when the stream first
starts; choose it for the number of orders that will ever be paid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .common import BatchStore, latest, new_state_folder, prefer_rocksdb_state, run_until_drained, stream_table

SETTLED = "New"


def start_payment_settlement(spark: SparkSession, source: DataFrame, sales_order: DataFrame, state: str,
                             settled_status: str = SETTLED, trigger: dict | None = None):
    """Start settling; ``source`` streams payments, ``state`` is the folder for progress and results."""
    prefer_rocksdb_state(spark)
    store = BatchStore(spark, state)
    completed = F.when(F.col("payment_status") == "Completed", F.col("amount"))
    paid = source.groupBy("order_id").agg(F.coalesce(F.sum(completed), F.lit(0)).cast("decimal(22,2)").alias("paid_amount"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("paid_amount") >= F.col("total_amount"), F.lit(settled_status)).otherwise(F.col("order_status"))
        store.put("settled", batch_id, sales_order.join(changed, "order_id").select("order_id", status.alias("order_status"), "paid_amount"))

    return (paid.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def settlement_state(spark: SparkSession, sales_order: DataFrame, state: str) -> DataFrame:
    """One row per order: status after the settled batches and paid amount (null if never paid)."""
    settled = BatchStore(spark, state).upto("settled", _SETTLED_SCHEMA)
    current = latest(settled, ["order_id"]).select("order_id", F.col("order_status").alias("_s"), "paid_amount")
    return (sales_order.join(current, "order_id", "left")
            .select("order_id", F.coalesce("_s", "order_status").alias("order_status"), "paid_amount"))


_SETTLED_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()),
                               T.StructField("order_status", T.StringType()),
                               T.StructField("paid_amount", T.DecimalType(22, 2))])


def stream_payment_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Run settlement over the payments of ``folder`` as a stream until drained."""
    sales_order = read_table(spark, folder, "sales_order")
    state = new_state_folder(spark, "payment-settlement")
    run_until_drained(start_payment_settlement(spark, stream_table(spark, folder, "payment"), sales_order, state))
    return settlement_state(spark, sales_order, state)
