"""Packing documents into fixed-length token sequences, by best fit and a local search.

Tasks tokenize the texts, cut only documents longer than a sequence, and deal the pieces out
by hash. Each task packs its pieces: best fit gives a first packing, then a local search moves
documents between underfull sequences, or exchanges one for one and two for one. A step must
raise the sum of squared fills, which drains the emptiest sequences until they vanish.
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

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0

#: Pieces that are packed together; a task with more packs them group by group.
GROUP_PIECES = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterator[pa.RecordBatch], json: str, size: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder.shared(json)
    for batch in batches:
        for low, high, ids, offsets in encoder.encode(batch.column(1)):
            rows: list[tuple[int, int, int, int, int]] = []
            for row in range(high - low):
                tokens = np.append(ids[offsets[row] : offsets[row + 1]], END_OF_TEXT).astype("<u4")
                for piece, start in enumerate(range(0, len(tokens), size)):
                    part = tokens[start : start + size]
                    rows.append((low + row, piece, start, len(part), zlib.crc32(part)))
            row, *columns = np.array(rows, dtype=np.int64).T
            columns[0] = columns[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *map(pa.array, columns)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Put items, longest first, into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin with room r exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(item)
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins


def drain(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that raise the sum of squared fills.

    A bin is worked on while the others have room for all it holds; when none has, no bin can
    vanish and the search ends.
    """
    fill = np.array([lengths[b].sum() for b in bins], dtype=np.int64)
    under = [b for b in np.argsort(fill, kind="stable").tolist() if fill[b] < size]
    items = np.array([i for b in under for i in bins[b]], dtype=np.int64)
    home = np.array([b for b in under for _ in bins[b]], dtype=np.int64)
    long = lengths[items] if len(items) else items
    room = size - fill

    def put(item: int, to: int) -> None:
        room[home[item]] += long[item]
        room[to] -= long[item]
        home[item] = to

    def step(target: int) -> bool:
        own = np.flatnonzero(home == target)
        own = own[np.argsort(-long[own], kind="stable")]
        others = np.flatnonzero(home != target)
        open_bins = np.array([b for b in under if b != target and 0 < room[b] < size], dtype=np.int64)
        if not len(open_bins):
            return False
        for x in own:  # move
            fits = open_bins[room[open_bins] >= long[x]]
            if len(fits):
                put(x, fits[np.argmin(room[fits])])
                return True
        fuller = others[size - room[home[others]] >= size - room[target]]
        singles = [(x, long[x], (x,)) for x in own]
        doubles = [(None, long[x] + long[y], (x, y)) for k, x in enumerate(own[:64]) for y in own[k + 1 : 64]]
        for _, total, given in singles + doubles:  # one or two of these for a shorter one
            gain = total - long[fuller]
            good = np.flatnonzero((gain > 0) & (gain <= room[home[fuller]]))
            if len(good):
                taken = fuller[good[np.argmax(gain[good])]]
                to = home[taken]
                put(taken, target)
                for x in given:
                    put(x, to)
                return True
        for x in own:  # one of these for two shorter ones of a bin
            for to in open_bins[size - room[open_bins] >= size - room[target]]:
                there = np.flatnonzero(home == to)
                pair = long[there][:, None] + long[there][None, :]
                gain = long[x] - pair
                good = (gain > 0) & (gain <= room[to]) & ~np.eye(len(there), dtype=bool)
                if good.any():
                    i, j = np.unravel_index(np.argmax(np.where(good, gain, 0)), gain.shape)
                    put(there[i], target)
                    put(there[j], target)
                    put(x, to)
                    return True
        return False

    for target in under:
        free = room[under].sum() - room[target]
        if free < size - room[target]:
            break
        while room[target] < size and step(target):
            pass
    result = [b for k, b in enumerate(bins) if fill[k] == size]
    return result + [items[home == b].tolist() for b in under if room[b] < size]


def _pack(batches: Iterator[pa.RecordBatch], size: int, group: int) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.RecordBatch] = []
    number = TaskContext.get().partitionId() << 40

    def packed() -> pa.RecordBatch:
        nonlocal number
        table = pa.Table.from_batches(waiting).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = table["length"].to_numpy()
        bins = drain(best_fit(lengths, size), lengths, size)
        order = np.concatenate([np.array(b, dtype=np.int64) for b in bins])
        counts = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.cumsum(counts) - counts
        table = table.take(pa.array(order))
        table = table.append_column("sequence_id", pa.array(number + np.repeat(np.arange(len(bins)), counts)))
        table = table.append_column("offset", pa.array(before - np.repeat(before[first], counts)))
        number += len(bins)
        waiting.clear()
        return table.combine_chunks().to_batches()[0]

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= group:
            yield packed()
    if waiting:
        yield packed()


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = SEQUENCE_TOKENS,
                   tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document goes: one row per piece.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A document is its
    token ids followed by the end id 0; a null or empty text is the end id alone. Documents
    longer than ``size`` are cut into pieces of ``size`` tokens, of which the last may be
    shorter. ``tokenizer`` is the path of the tokenizer file. Rows that repeat are packed as
    often as they occur; an empty table packs into nothing.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    pieces = plain.mapInArrow(partial(_pieces, json=tokenizer_json(tokenizer), size=size), PIECES)
    dealt = pieces.repartition("doc_id", "piece")
    return dealt.mapInArrow(partial(_pack, size=size, group=GROUP_PIECES), f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
