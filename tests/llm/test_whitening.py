"""Whitening against the covariance matrix computed plainly; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from brassworks.llm.whitening import BLOCK, singular_triplets, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, n string, cell string"


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 0, "clash", "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain(vectors):
    """Distinct integer vectors, their sums, and the covariance's eigenvalues and vectors."""
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(distinct))
    return x, distinct, values[::-1], found[:, ::-1]


@pytest.mark.parametrize("size", [3, 40])
def test_components_equal_the_covariance_matrix(spark, size):
    draw = np.random.default_rng(size)
    vectors = (draw.standard_normal((500, size)) @ np.diag(np.linspace(2, 0.5, size)) + 3).tolist()
    vectors += vectors[:50] * 3 + [vectors[0]] * 200
    odd = [None, [None] * size, [float("nan")] * size, [float("inf")] * size]
    rows = whiten_vectors(frame(spark, vectors + odd)).collect()
    x, distinct, values, found = plain(vectors)
    count = min(4, size)
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, k + 1) for i in range(len(vectors)) for k in range(count)]
    n, sums = len(distinct), distinct.sum(axis=0)
    got = np.zeros((len(vectors), count))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    wanted = (x - sums / n) @ found[:, :count] / np.sqrt(values[:count])
    np.testing.assert_allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-8)


def test_repeated_eigenvalues_and_wide_spectra():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.standard_normal((120, 120)))[0]
    for deviations in (np.append(np.full(6, 5.0), np.linspace(1, 0.1, 114)), 10.0 ** -np.linspace(0, 9, 120), np.append([3, 2], np.zeros(118))):
        x = np.linalg.qr(draw.standard_normal((400, 120)))[0] * deviations @ turn
        passes = []
        values, found = singular_triplets(lambda c: passes.append(0) or x.T @ (x @ c), 120, 4)
        real = deviations[:4] > 0
        np.testing.assert_allclose(values, deviations[:4][real], rtol=1e-10)
        np.testing.assert_allclose(np.linalg.norm(x @ found, axis=0), values, rtol=1e-10)
        assert len(passes) <= 2 * (120 // BLOCK + 1)


def test_tables_without_variance(spark):
    assert whiten_vectors(frame(spark, [[1, 2]]).limit(0)).count() == 0
    assert whiten_vectors(frame(spark, [[1, 2]] * 5)).count() == 0
    assert whiten_vectors(frame(spark, [[]] * 5)).count() == 0
    few = whiten_vectors(frame(spark, [[1], [2, 0], [3, 0]])).collect()
    assert {(r.component, r.n) for r in few} == {(1, 3)}
