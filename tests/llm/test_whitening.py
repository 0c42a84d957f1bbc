"""Whitened embeddings against numpy's eigenvectors, and the exact polynomial on small matrices."""

from __future__ import annotations

import numpy as np
import pytest

from queuelens.llm.characteristic import PLACES, characteristic_coefficients, null_vectors, positive_roots
from queuelens.llm.whitening import whitened

_SCHEMA = "vec_id long, embedding array<float>, n string, component double"


def _rows(vectors) -> list[tuple]:
    return [(i, v, "x", 0.5) for i, v in enumerate(vectors)]


def _vectors(n: int = 300, size: int = 40) -> list:
    draw = np.random.default_rng(3)
    return (draw.normal(size=(n, size)) * np.linspace(0.5, 2, size) + draw.normal(size=(n, 1))).astype(np.float32).tolist()


def test_whitened_equals_numpy(spark):
    good = _vectors()
    bad = [None, [None] * 40, [float("nan")] * 40, [float("inf"), *[0.0] * 39]]
    rows = whitened(spark.createDataFrame(_rows([*good, *bad]), _SCHEMA)).collect()

    x = np.floor(64 * np.array(good)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    expected = centred @ axes / np.sqrt(values)
    got = np.zeros((len(good), 32))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((got * expected).sum(axis=0))
    assert len(rows) == 32 * len(good) and np.allclose(got, expected * signs, atol=1e-8)
    assert {r.n for r in rows} == {len(good)} and max(r.identity_error for r in rows) < 1e-12
    away = (len(x) * x - x.sum(axis=0)).astype(np.int64)
    assert {r.vec_id: r.deviation for r in rows} == dict(enumerate((away**2).sum(axis=1).tolist()))
    total = (centred**2).sum() / len(x)
    assert np.allclose([r.explained for r in rows if r.vec_id == 0], np.sort(values)[::-1] / total)


def test_repeated_short_and_huge_vectors(spark):
    vectors = [[1.0, 2.0], [1.0, 2.0], [3.0], [], [0.5, 1e30], [0.25, -1e30]]
    rows = whitened(spark.createDataFrame(_rows(vectors), _SCHEMA)).collect()
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(6) for c in (1, 2)}
    assert all(np.isfinite(r.whitened) for r in rows) and {r.vec_id for r in rows if r.deviation is None} == {4, 5}


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_no_variance_gives_no_rows(spark, vectors):
    assert whitened(spark.createDataFrame(_rows(vectors), _SCHEMA)).count() == 0


@pytest.mark.parametrize("diagonal", [[5, 2, 2, 0], [4, 4, 4, 4], [7], [10**30, 3, 3, 1]])
def test_roots_and_axes_of_known_matrices(diagonal):
    size = len(diagonal)
    mixed = np.arange(size * size).reshape(size, size) % 3 + np.eye(size, dtype=int) * 2
    turn = mixed.astype(object)
    matrix = np.diag(diagonal).astype(object) if size == 1 else turn.T @ np.diag(np.array(diagonal, object)) @ turn
    polynomial = characteristic_coefficients(matrix)
    roots = positive_roots(polynomial, size)
    axes = null_vectors(matrix, roots)
    assert len(roots) == sum(d > 0 for d in diagonal)
    assert np.allclose(axes @ axes.T, np.eye(len(roots)), atol=1e-12)
    values = np.array([r / 2**PLACES for r in roots])
    rebuilt = (axes.T * values) @ axes
    assert np.allclose(rebuilt, matrix.astype(float), atol=1e-12 * max(values))
