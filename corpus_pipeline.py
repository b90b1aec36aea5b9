"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as a written table, so that a failed stage can
start again from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brassworks.llm.exact_dedup import drop_copies
from brassworks.llm.mixing import mix_documents
from brassworks.llm.near_dedup import drop_near_copies
from brassworks.llm.packing import pack_documents
from brassworks.llm.quality import keep_good, train_quality
from brassworks.session import checkpoint_dir

#: Share of common word runs from which two documents of the corpus count as near-duplicates.
SIMILAR_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of equal texts."""
    return drop_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return drop_near_copies(docs, percent=SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take as much of each source as its weight asks for."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep good texts", keep_good_texts),
    ("drop exact copies", drop_exact_copies),
    ("drop near-duplicates", drop_similar_texts),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Send the documents of ``folder`` through all stages and return the packing.

    The stages' tables are written to a new folder beside the session's checkpoints.
    """
    out = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
