"""Words and byte sequences of whole Arrow columns as numpy arrays.

A batch's texts lie in one buffer, so words are found and hashed for thousands of texts
at a time instead of one by one. Hashes depend on the bytes alone, not on the process.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; keeps the temporary arrays small.
BLOCK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: The C library's call that returns freed memory to the system; only some libraries have it.
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (one more at the end)."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        origin = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")))
        length = ends[high - 1] - origin
        if length > BLOCK_BYTES:  # one word that is longer than a block
            out[low] = _long_hash(data[origin : ends[low]])
            low += 1
            continue
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[origin : origin + length]] * _UP[:length], out=sums[1:])
        at, to = starts[low:high] - origin, ends[low:high] - origin
        out[low:high] = (sums[to] - sums[at]) * _DOWN[at]
        low = high
    return mix(out)


def _long_hash(word: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for at in range(0, len(word), BLOCK_BYTES):
        part = word[at : at + BLOCK_BYTES]
        total += scale * int(np.sum(_BYTE[part] * _UP[: len(part)], dtype=np.uint64))
        scale = scale * pow(_BASE, BLOCK_BYTES, 2**64) % 2**64
    return np.uint64(total % 2**64)


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``size`` bytes each; a longer row is a run of its own.

    After the last one, memory that Arrow and the C library keep for later is given back, as idle
    workers would hold it.
    """
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, min(high, rows)
        low = high
    pa.default_memory_pool().release_unused()
    if _TRIM:
        _TRIM(0)


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of which row i holds the bytes of ``values[ends[i]:ends[i + 1]]``."""
    offsets = np.ascontiguousarray(ends * values.itemsize, dtype=np.int64)
    column = pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
    return column.cast(pa.binary())
