"""Labelled documents for training, and the split that keeps some of them out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_column: str, parts: int) -> Column:
    """A fixed part number for each id: the CRC-32 of its text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts, F.lit(-1))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, parts: int = 3, held_out: int = 1) -> DataFrame:
    """Up to ``most`` labelled documents outside the held-out part: ``text, label``.

    The sample takes the ids with the smallest hashes, so that reruns agree. Labels other than
    0 and 1 are left out, and so are ids with contradicting labels.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & (remainder("doc_id", parts) != held_out))
    known = known.groupBy("doc_id").agg(F.min(label).alias("_label"), F.max(label).alias("_other"))
    picked = known.filter("_label = _other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    picked = picked.select("doc_id", F.col("_label").cast("int").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
