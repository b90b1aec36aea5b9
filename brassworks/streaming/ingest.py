"""Streaming ingest of the request log.

Retries (the same request_id) may arrive in different micro-batches; a
stateful ``dropDuplicates`` on request_id keeps each id once across batches and
restarts, its state committed with each batch in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.requests import ingest_requests, is_json_object
from ..sources.schema import SCHEMAS
from .common import BatchStore, new_state_folder, prefer_rocksdb_state, run_until_drained, stream_table

QUARANTINE_SCHEMA = "request_id long, route string, body string, reason string"


def start_request_ingest(spark: SparkSession, source: DataFrame, state: str, trigger: dict | None = None):
    """Start the ingest stream from ``source`` (a streaming api_request DataFrame).

    Rows go to ``<state>/rows/batch=<id>``, unreadable bodies to
    ``<state>/quarantine/batch=<id>``; progress and seen ids live in
    ``<state>/checkpoint``.
    """
    prefer_rocksdb_state(spark)
    store = BatchStore(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, quarantine, _ = ingest_requests(batch)
        store.put("rows", batch_id, rows)
        store.put("quarantine", batch_id, quarantine)

    return (source.dropDuplicates(["request_id"]).writeStream
            .foreachBatch(handle)
            .option("checkpointLocation", f"{state}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def ingested_rows(spark: SparkSession, state: str) -> DataFrame:
    """Everything the ingest stream has written so far."""
    rows = spark.read.parquet(f"{state}/rows").drop("batch")
    return rows


def stream_request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stream over the request log of ``folder`` until drained."""
    state = new_state_folder(spark, "request-ingest")
    run_until_drained(start_request_ingest(spark, stream_table(spark, folder, "api_request"), state))
    return ingested_rows(spark, state)
