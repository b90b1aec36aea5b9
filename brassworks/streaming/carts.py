"""Streaming cart contents with late and repeated events.

Events may arrive days late and more than once. Repeats are dropped by a
stateful ``dropDuplicates`` on (cart_id, seq). Each micro-batch stores its
events in hash buckets of cart_id, then replays only the carts it touched,
reading only their buckets, from all their stored events in seq order, so a
late event is placed where it belongs. A cart's content is
the replay of the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.carts import replay_carts
from ..sources.schema import SCHEMAS
from ..sources.tables import read_table
from .common import BatchStore, dropped_duplicates, latest, new_state_folder, prefer_rocksdb_state, run_until_drained, stream_table

_LINES = T.StructType([T.StructField("cart_id", T.LongType()), T.StructField("product_code", T.StringType()),
                       T.StructField("quantity", T.IntegerType()),
                       T.StructField("unit_price", T.DecimalType(14, 4))])
_TOUCHED = T.StructType([T.StructField("cart_id", T.LongType())])


def start_cart_contents(spark: SparkSession, source: DataFrame, product: DataFrame, state: str,
                        trigger: dict | None = None):
    prefer_rocksdb_state(spark)
    store = BatchStore(spark, state)
    schema = SCHEMAS["cart_event"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.put("events", batch_id, batch.select(*schema.fieldNames()), bucket_by="cart_id")
        touched = batch.select("cart_id").distinct()
        buckets = store.touched(touched, "cart_id")
        events = (store.upto("events", schema, below=batch_id + 1, buckets=buckets).drop("batch", "bucket")
                  .join(touched, "cart_id", "left_semi"))
        store.put("touched", batch_id, touched)
        store.put("lines", batch_id, replay_carts(events, product))

    return (source.dropDuplicates(["cart_id", "seq"]).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def cart_contents(spark: SparkSession, state: str) -> DataFrame:
    """Current content of every cart: the lines written by the latest batch that touched it."""
    store = BatchStore(spark, state)
    last_touch = latest(store.upto("touched", _TOUCHED), ["cart_id"])
    lines = store.upto("lines", _LINES)
    return lines.join(last_touch, ["cart_id", "batch"]).drop("batch")


def stream_cart_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Run cart replay over the cart events of ``folder`` as a stream until drained, and count the repeats dropped."""
    product = read_table(spark, folder, "product")
    state = new_state_folder(spark, "cart-contents")
    query = start_cart_contents(spark, stream_table(spark, folder, "cart_event"), product, state)
    run_until_drained(query)
    repeats = spark.createDataFrame([(dropped_duplicates(query),)], "repeats_dropped long")
    repeats.write.parquet(f"{state}/repeats.parquet")
    return cart_contents(spark, state)
