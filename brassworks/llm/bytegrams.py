"""Runs of bytes as 64-bit codes, and their counts over a whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 10  # ends a text and stands before it


def text_stream(part: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as their words, each followed by one space, and an end sign.

    ``before`` end signs stand before each text, as its first context. Returns the bytes and
    the offset at which each text's part begins, these signs included.
    """
    lengths = ends - starts + 1
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    to = np.cumsum(lengths) - lengths + (row + 1) * before + row
    total = np.concatenate([[0], np.cumsum(lengths)])
    offsets = total[rows] + np.arange(len(rows)) * (before + 1)
    stream = np.full(offsets[-1], END, dtype=np.uint8)
    source = np.repeat(starts - to, lengths)
    place = np.repeat(to - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    stream[place] = part[np.minimum(place + source, len(part) - 1)] if len(part) else 0
    stream[to + lengths - 1] = 32
    return stream, offsets


def codes(stream: np.ndarray, length: int) -> np.ndarray:
    """For each byte, itself in the lowest 8 bits and the ``length - 1`` bytes before it above."""
    wide = stream.astype(np.uint64)
    out = wide.copy()
    for k in range(1, length):
        out[k:] |= wide[:-k] << np.uint64(8 * k)
    return out


class Counter:
    """Sums of counts by kind and 64-bit key, given out whenever many have gathered."""

    def __init__(self, most: int = 2_000_000):
        self._most, self._held = most, {}

    def add(self, kind: int, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        keys, which = np.unique(keys, return_inverse=True) if counts is not None else np.unique(keys, return_counts=True)
        counts = np.bincount(which, counts, len(keys)).astype(np.int64) if counts is not None else which
        self._held.setdefault(kind, []).append((keys, counts))

    def batches(self, last: bool = False) -> list[pa.RecordBatch]:
        out = []
        for kind, parts in self._held.items():
            if not last and sum(len(keys) for keys, _ in parts) < self._most:
                continue
            keys, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)
            parts.clear()
            if not last and len(keys) < self._most / 2:
                parts.append((keys, counts))
                continue
            for at in range(0, len(keys), 200_000):
                part = slice(at, at + 200_000)
                size = len(keys[part])
                columns = [pa.array(np.full(size, kind, np.int32)), pa.array(keys[part].view(np.int64)), pa.array(counts[part])]
                out.append(pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"]))
        return out


def most_frequent(counts: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The rows of ``counts`` whose ``n`` is at least a power of two, the smallest that leaves ``most`` entries.

    A row stands for as many entries as its ``entries`` say.
    """
    least = 1
    while (counts.filter(F.col("n") >= least).agg(F.sum("entries")).first()[0] or 0) > most:
        least *= 2
    return counts.filter(F.col("n") >= least), least
