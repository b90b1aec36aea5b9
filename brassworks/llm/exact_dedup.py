"""Exact deduplication of texts, safe when one text makes up a large share of all rows.

Rows with the same text are combined in three steps, each of which groups by the text
itself and not only by its digest: within every input partition (the partial aggregate),
across partitions under a few salts, and over the salts. A text copied a billion times
therefore reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm.text import lower_ascii, rows_with_ids, rows_without_ids
from brassworks.session import cut_lineage

SALTS = 8


def _content(text_column: str) -> Column:
    return lower_ascii(F.coalesce(F.col(text_column), F.lit("")))


def _digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``_id`` and ``_digest`` of every row, computed once and kept in the shared checkpoint folder."""
    digest = F.unhex(F.sha2(_content(text_column), 256))
    return cut_lineage(docs.select(F.col(id_column).alias("_id"), digest.alias("_digest")))


def _repeated_texts(docs: DataFrame, digests: DataFrame, id_column: str, text_column: str, salts: int) -> DataFrame:
    """One row per text that occurs more than once: ``_digest``, ``_keep`` (largest id), ``_copies``.

    A text whose digest occurs once has no copy, so only the texts of repeated digests are
    read again and compared.
    """
    repeated = digests.groupBy("_digest").count().filter("count > 1").select("_digest")
    suspects = digests.join(repeated, "_digest", "left_semi").select(F.col("_id").alias(id_column))
    named = rows_with_ids(docs, suspects.filter(F.col(id_column).isNotNull()), id_column)
    texts = named.unionByName(docs.filter(F.col(id_column).isNull())).select(
        F.col(id_column).alias("_id"), _content(text_column).alias("_content")
    )
    salted = (
        texts.groupBy(
            F.unhex(F.sha2("_content", 256)).alias("_digest"),
            "_content",
            F.pmod(F.xxhash64("_id"), F.lit(salts)).alias("_salt"),
        )
        .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_copies"))
    )
    merged = salted.groupBy("_digest", "_content").agg(F.max("_keep").alias("_keep"), F.sum("_copies").alias("_copies"))
    return merged.filter("_copies > 1").select("_digest", "_keep", "_copies")


def _marked(docs: DataFrame, id_column: str, text_column: str, salts: int) -> DataFrame:
    rows = _digests(docs, id_column, text_column)
    groups = _repeated_texts(docs, rows, id_column, text_column, salts)
    keep = F.when(F.col("_copies").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return rows.join(groups, "_digest", "left").withColumn("_keep", keep)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS) -> DataFrame:
    """Every row's id with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal when they are
    identical after lower-casing A to Z; a null text counts as the empty text. The row with
    the largest id stays; a group whose ids are all null has a null ``keep_id`` and stays.
    Rows that repeat both id and text are all marked as kept; ``drop_copies`` leaves one.
    An empty table gives an empty result; other columns play no part.
    """
    return _marked(docs, id_column, text_column, salts).select(
        F.col("_id").alias("doc_id"),
        F.col("_keep").alias("keep_id"),
        F.coalesce("_copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of equal texts, columns unchanged.

    The row with the largest id stays; of rows that repeat this id and text, any one.
    Ids that occur once are dropped by id alone. Rows whose id is null or repeats can't be
    told apart by it, so these few are compared by id and digest.
    """
    marks = cut_lineage(_marked(docs, id_column, text_column, salts))
    goes = ~F.col("_id").eqNullSafe(F.col("_keep"))
    repeated_ids = marks.filter("_id is not null").groupBy("_id").count().filter("count > 1")
    repeated_ids = cut_lineage(repeated_ids.select(F.col("_id").alias(id_column)))
    dropped = marks.filter(goes & F.col("_id").isNotNull()).select(F.col("_id").alias(id_column)).union(repeated_ids)
    plain = rows_without_ids(docs.filter(F.col(id_column).isNotNull()), dropped, id_column)

    nameless = docs.filter(F.col(id_column).isNull())
    unclear = rows_with_ids(docs, repeated_ids, id_column).unionByName(nameless)
    keys = {"_key": F.struct(F.col(id_column)), "_digest": F.unhex(F.sha2(_content(text_column), 256))}
    stay = marks.filter(~goes).select(F.struct(F.col("_id").alias(id_column)).alias("_key"), "_digest")
    unclear = unclear.withColumns(keys).join(stay, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"])
    return plain.unionByName(unclear.select(*docs.columns))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents, one row per document."""
    return mark_copies(spark.read.parquet(f"{folder}/documents.parquet"))
