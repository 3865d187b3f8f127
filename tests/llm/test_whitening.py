"""Whitened vectors against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from gridstats.llm.whitening import bidiagonal_svd, whitened_components

SCHEMA = "component string, vec_id bigint, embedding array<double>, n int"


def table(spark, rows):
    return spark.createDataFrame([("x", i, v, 1) for i, v in rows], SCHEMA).repartition(3)


def test_components_deviations_and_distances(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(400, 8)) * [9, 5, 5, 3, 2, 1, 1, 0.5] @ np.linalg.qr(rng.normal(size=(8, 8)))[0]
    v[7] = v[8]  # repeated rows count
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [1.0, None] * 4), (904, [float("-inf")] * 8), (905, [1.0] * 3)]
    got = sorted(whitened_components(table(spark, [*enumerate(v.tolist()), *odd]), components=5).collect())
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in range(400) for c in range(1, 6)]
    x = np.floor(64 * v).astype(np.int64) + 1_000_000
    n, apart = len(x), x - x.sum(axis=0) / len(x)
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = apart @ vectors[:, :5] / np.sqrt(values[:5])
    found = np.array([r.whitened for r in got]).reshape(n, 5)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-7
    assert np.allclose([r.explained for r in got[:5]], values[:5] / values.sum(), rtol=1e-9)
    assert [r.deviation for r in got[::5]] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9


def test_fewer_directions_than_components_and_nothing_to_whiten(spark):
    flat = [(i, [float(i), 2.0 * i, 5.0]) for i in range(20)]
    assert {r.component for r in whitened_components(table(spark, flat)).collect()} == {1}
    for rows in ([], [(1, None)], [(1, [3.0, 4.0])], [(1, [3.1, 4.0]), (2, [3.1, 4.0])]):
        assert whitened_components(table(spark, rows) if rows else spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("strengths", [[5, 5, 5, 1, 1, 0, 0, 0], [1e4, 1, 1e-1, 1e-2, 0, 0, 0, 0], [3] * 8, list(range(60, 0, -1))])
def test_equal_and_missing_singular_values(strengths):
    rng, d = np.random.default_rng(3), len(strengths)
    x = np.linalg.qr(rng.normal(size=(100, d)))[0] * strengths @ np.linalg.qr(rng.normal(size=(d, d)))[0]
    values, vectors = bidiagonal_svd(lambda p: (x.T @ (x @ p), float((x @ p) @ (x @ p))), d, float((x * x).sum()), wanted=4)
    assert np.allclose(values, sorted(strengths, reverse=True)[:4], rtol=1e-8, atol=1e-9 * max(strengths))
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
    assert np.allclose(np.linalg.norm(x @ vectors, axis=0), values, rtol=1e-8, atol=1e-9 * max(strengths))
