"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The vectors, centred, are the rows of a matrix X that stays where its rows lie. A step multiplies
it with a few right vectors V and its transpose with the resulting left vectors U, in one pass:
every task computes its rows of XV and adds up what they give to the other product. Both kinds of
vectors are kept orthogonal to all earlier ones. A left vector is as long as the table, but it is
X times a short vector, and only this one is kept. Between the bases, X becomes a small matrix of
bidiagonal blocks, whose singular values and vectors give deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brassworks.session import cut_lineage

COMPONENTS = 4
SCALE = 256  # embeddings are rounded down to multiples of 1 / SCALE

#: Right vectors multiplied in one pass; eigenvalues that repeat up to this often are all found.
BLOCK = 16

#: Residual, relative to the largest singular value, at which a component counts as found.
CONVERGED = 1e-13

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per dimension the sums of the upper and the lower half of every integer, which can't overflow."""
    for batch in batches:
        x = _matrix(batch.column(0))
        if len(x):
            upper, lower = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(upper), pa.array(lower)], ["cell", "upper", "lower"])


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The task's share of X'(XV), cell by cell, and of the sum of squares of X as the last cell."""
    total, squares = np.zeros(right.shape), 0.0
    for batch in batches:
        x = _matrix(batch.column(0)) - mean
        total += x.T @ (x @ right)
        squares += np.einsum("ij,ij->", x, x)
    values = np.append(total.ravel(), squares)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])


def singular_triplets(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors, as columns; fewer if X has fewer.

    ``product(c)`` gives X'(Xc). ``short`` holds vectors w for which Xw are the left vectors, and
    ``back`` what X' makes of these.
    """
    right = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(BLOCK, size))))[0]
    basis, short, back = right[:, :0], right[:, :0], right[:, :0]
    longest = 0.0  # squared length of the longest Xc so far
    while True:
        basis, c = np.hstack([basis, right]), right
        for again in (False, True):
            c = c - short @ (back.T @ c)  # takes the earlier left vectors out of Xc
            m = product(c)
            square, turn = np.linalg.eigh(c.T @ m)
            if again:  # all were scaled to length 1, so what is still short was rounding only
                turn, square = turn[:, square > 1e-8], square[square > 1e-8]
            else:
                longest = max(longest, square[-1])
                if longest <= 0:
                    return np.zeros(0), right[:, :0]
                exact = square[0] > 1e-4 * longest
                square = np.maximum(square, 1e-16 * longest)
            c, m = c @ turn / np.sqrt(square), m @ turn / np.sqrt(square)
            if exact:
                break
        short, back = np.hstack([short, c]), np.hstack([back, m])
        left, values, turned = np.linalg.svd(back.T @ basis, full_matrices=False)
        found = basis @ turned.T
        rest = m - basis @ (basis.T @ m)
        rest -= basis @ (basis.T @ rest)
        directions, lengths, _ = np.linalg.svd(rest, full_matrices=False)
        right = directions[:, lengths > CONVERGED * values[0]][:, : size - basis.shape[1]]
        residual = np.linalg.norm(rest @ left[len(left) - rest.shape[1] :, :wanted], axis=0)
        if not right.shape[1] or (len(values) >= wanted and residual.max() <= CONVERGED * values[0]):
            real = values[:wanted] > 1e-10 * values[0]
            return values[:wanted][real], found[:, :wanted][:, real]
        right -= basis @ (basis.T @ right)
        right = np.linalg.qr(right)[0]


@dataclass
class Whitening:
    """Mean and components of ``n`` different vectors, and how well they whiten these."""

    n: int
    sums: list[int]
    components: np.ndarray  # as columns
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the column ``x`` of integer vectors of one length, each different vector counting once."""
    vectors = cut_lineage(vectors.select("x").distinct())
    n = vectors.count()
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("upper", "lower")]
    rows = vectors.mapInArrow(_sums, "cell long, upper long, lower long").groupBy("cell").agg(*exact).orderBy("cell").collect()
    sums = [(int(r.upper) << 32) + int(r.lower) for r in rows]
    if not sums:
        return Whitening(n, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean = np.array([s / n for s in sums])
    squares = 0.0

    def product(right: np.ndarray) -> np.ndarray:
        nonlocal squares
        parts = vectors.mapInArrow(partial(_products, mean=mean, right=right), "cell long, value double")
        cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")["value"].to_numpy()
        squares = cells[-1]
        return cells[:-1].reshape(right.shape)

    values, found = singular_triplets(product, len(sums), components)
    scaled = found / values * np.sqrt(n)
    error = np.abs(scaled.T @ product(scaled) / n - np.eye(len(values))).max(initial=0.0) if len(values) else 0.0
    return Whitening(n, sums, found, values**2 / n, values**2 / squares, float(error))


def _whiten(batches: Iterator[pa.RecordBatch], fit: Whitening) -> Iterator[pa.RecordBatch]:
    count = len(fit.variances)
    wrapped = np.array([s % 2**64 for s in fit.sums], np.uint64).view(np.int64)
    mean = np.array([s / fit.n for s in fit.sums])
    for batch in batches:
        x = _matrix(batch.column(1))
        centred = x - mean
        # Integers that leave 64 bits on the way come back in the sum, if this fits.
        deviation = ((x * np.int64(fit.n) - wrapped) ** 2).sum(axis=1)
        fits = np.einsum("ij,ij->i", centred, centred) * float(fit.n) ** 2 < 2.0**63
        whitened = centred @ (fit.components / np.sqrt(fit.variances))
        rows = np.repeat(np.arange(len(x)), count)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(rows), fit.n)), pa.array(deviation[rows], mask=~fits[rows]), pa.array(whitened.ravel()),
            pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(rows), fit.identity_error)),
        ], [field.split()[0] for field in WHITENED.split(", ")])


def integer_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, x`` of all rows whose vector is finite: every entry times ``SCALE``, rounded down.

    Shorter vectors are filled up with zeros.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector, lambda c: F.floor(c * SCALE).cast("long"))
    rows = table.filter(vector.isNotNull() & finite).select(F.col(id_column).cast("long").alias("vec_id"), x.alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), size - F.size("x"))))


def whiten_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector's value on each of the first ``components`` principal components, scaled to variance 1.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1, largest variance
    first), ``n`` (different vectors fitted on), ``deviation`` (squared distance from the mean,
    times n squared; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (largest entry by which the covariance of the whitened values
    differs from the identity). Vectors that are null or hold a null, infinite or NaN entry are left
    out. Rows that repeat are all returned, but fitted on once. Without any variance, as with an
    empty table, there are no components and no rows.
    """
    rows = integer_vectors(table, id_column, vector_column)
    return rows.mapInArrow(partial(_whiten, fit=fit_whitening(rows, components)), WHITENED)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first four whitened components."""
    return whiten_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
