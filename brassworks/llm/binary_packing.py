"""Training sequences without padding or foreign text, from pieces whose lengths are powers of two.

A document's tokens are cut as the binary digits of their number say: as many whole sequences as
it fills, then one piece for each power of two that makes up the rest, longest first. Every piece
is a sequence of its own, so no sequence holds text of two documents. Pieces of equal length form
a bucket, from which training takes its batches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.llm.tokens import WordEncoder, tokenizer_json

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def binary_pieces(tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How to cut documents of so many tokens: for each piece its document's index, start and length.

    ``size`` is the longest length, a power of two.
    """
    powers = size >> np.arange(size.bit_length())
    counts = np.where(powers == size, tokens[:, None] // size, tokens[:, None] // powers % 2)
    lengths = np.repeat(np.tile(powers, len(tokens)), counts.ravel())
    docs = np.repeat(np.arange(len(tokens)), counts.sum(axis=1))
    before = np.cumsum(lengths) - lengths
    return docs, before - (np.cumsum(tokens) - tokens)[docs], lengths


def _split(batches: Iterator[pa.RecordBatch], json: str, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder.shared(json)
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for low, high, ids, offsets in encoder.encode(batch.column(1)):
            ids = np.insert(ids, offsets[1:], END_OF_TEXT).astype("<u4")
            tokens = np.diff(offsets) + 1
            docs, starts, lengths = binary_pieces(tokens, size)
            ends = np.cumsum(lengths)
            checks = np.fromiter((zlib.crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist())), np.int64, len(ends))
            columns = [starts, lengths, checks, tokens[docs], number + np.arange(len(docs)), np.zeros(len(docs), np.int64)]
            number += len(docs)
            if with_ids:
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.view("<i4"))
            else:
                lists = pa.nulls(len(docs), pa.list_(pa.int32()))
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(low + docs)), *map(pa.array, columns), lists], names)


def split_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_TOKENS,
                    tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every document as sequences whose lengths are powers of two up to ``size``: one row per sequence.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (always 0) and ``ids``, the tokens
    themselves, null unless ``with_ids``. A document is its token ids followed by the end id 2; a
    null or empty text is the end id alone. Texts of any length are encoded whole, rows that repeat
    are split as often as they occur, and an empty table gives no sequences. ``tokenizer`` is the
    path of the tokenizer file. Each text is cut where it lies, so no row moves between tasks.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("size must be a power of two")
    plain = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return plain.mapInArrow(partial(_split, json=tokenizer_json(tokenizer), size=size, with_ids=with_ids), PIECES)


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new ``folder``, with one folder ``length=...`` below it for each length.

    A reader of one bucket gets sequences that stack into a batch without padding.
    """
    sequences.write.mode("errorifexists").partitionBy("length").parquet(folder)


def split_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences of 1 to 4096 tokens, one row per sequence."""
    return split_documents(spark.read.parquet(f"{folder}/documents.parquet"), with_ids=False).drop("ids")
