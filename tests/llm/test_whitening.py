"""Whitening against an eigenvalue decomposition of the covariance."""

import math

import numpy as np
import pytest

from txlens.llm import singular, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def whole(vectors):
    return np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000


def test_whitened_rows_equal_the_covariances_own(spark):
    drawn = np.random.default_rng(5)
    mixed = drawn.normal(size=(400, 20)) @ drawn.normal(size=(20, 20))
    vectors = [*mixed.tolist(), *mixed[:50].tolist()]
    odd = [None, [], [1.0] * 3, [None] * 20, [math.nan] * 20, [math.inf] * 20, [1e30] * 20]
    rows = [(i, vector, "", 0) for i, vector in enumerate([*vectors, *odd])] + [(0, vectors[0], "", 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=6).collect()
    assert len(found) == 6 * (len(vectors) + 1)
    fitted = np.unique(whole(vectors), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (fitted * n - sums) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    own = {(row.vec_id, row.component): row for row in found}
    turned = np.array([[own[i, c].whitened for c in range(1, 7)] for i in range(len(vectors))])
    expected = (whole(vectors) * n - sums) / n @ directions[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.abs(turned * np.sign((turned * expected).sum(axis=0)) - expected).max() < 1e-9
    deviations = ((whole(vectors) * n - sums) ** 2).sum(axis=1)
    for (vec_id, component), row in own.items():
        assert (row.n, row.deviation) == (n, deviations[vec_id])
        assert row.explained == pytest.approx(values[-component] / values.sum())
        assert row.identity_error < 1e-9


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i), float(2 * i), 1.0], "", 0) for i in range(5)]
    found = whitening.whiten(spark.createDataFrame(flat, SCHEMA)).collect()
    assert sorted((row.vec_id, row.component) for row in found) == [(i, 1) for i in range(5)]
    equal = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(5)], SCHEMA)
    assert whitening.whiten(equal).collect() == []
    assert whitening.whiten(equal.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_singular_directions_of_awkward_matrices(seed):
    drawn = np.random.default_rng(seed)
    turn = np.linalg.qr(drawn.normal(size=(24, 24)))[0]
    matrices = [
        drawn.normal(size=(24, 24)),
        turn @ np.diag([5.0] * 12 + [1.0] * 12) @ turn.T,
        np.diag([3.0, 3, 2, 2, 1]),
        np.diag([3.0, 0, 2, 0, 1]),
        np.ones((6, 6)),
        drawn.integers(-2, 3, size=(7, 7)).astype(float),
        np.zeros((4, 4)),
    ]
    for matrix in matrices:
        values, directions = singular.leading_directions(matrix, len(matrix))
        expected = np.linalg.svd(matrix, compute_uv=False)
        assert len(values) == (expected > 1e-12 * max(expected[0], 1)).sum()
        assert np.allclose(values, expected[: len(values)], atol=1e-10)
        assert np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-10)
        assert np.allclose(matrix.T @ (matrix @ directions), directions * values**2, atol=1e-9)
