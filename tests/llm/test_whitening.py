"""Whitening against the covariance's own eigenvectors, also where it is nearly singular."""

import numpy as np
import pytest

from ledgermatch.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string, line int"


def frame(spark, matrix, odd=()):
    rows = [(i, [float(x) for x in v], "x", i) for i, v in enumerate(matrix)]
    return spark.createDataFrame(rows + [(10**6 + i, v, None, None) for i, v in enumerate(odd)], SCHEMA)


def test_components_equal_the_covariance_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    matrix = np.floor(rng.normal(size=(900, 12)) * np.geomspace(3000, 40, 12)) + 100_000
    matrix[600:] = matrix[0]  # many repeated rows
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    vectors = frame(spark, matrix, odd)
    model = whitening.fit(vectors, 5)
    centred = matrix - matrix.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(matrix))
    assert model.count == len(matrix) and model.sums.tolist() == matrix.sum(0).tolist()
    assert np.allclose(model.variances, values[::-1][:5], rtol=1e-10)
    assert np.isclose(model.total_variance, values.sum())
    found = {r.vec_id: r.whitened for r in whitening.whiten(vectors, model).collect()}
    expected = centred @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert sorted(found) == list(range(900))
    assert np.allclose(np.abs([found[i] for i in range(900)]), np.abs(expected), atol=1e-8)
    assert whitening.identity_error(vectors, model) < 1e-9


def test_tiny_variances_keep_their_precision(spark):
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    spread = np.geomspace(1, 1e-8, 6)  # variances down to 1e-16 of the largest
    white, _ = np.linalg.qr(rng.normal(size=(400, 6)))
    white -= white.mean(0)
    vectors = frame(spark, white * spread @ turn.T)
    model = whitening.fit(vectors)
    assert len(model.variances) == 6 and whitening.identity_error(vectors, model) < 1e-4


@pytest.mark.parametrize("matrix, found", [
    (np.zeros((0, 3)), 0), (np.ones((1, 3)), 0), (np.full((50, 3), 0.1), 0),
    (np.outer(np.arange(20), [1, 2, 0]) + 5, 1), (np.eye(3), 2),
])
def test_directions_without_variance_are_left_out(spark, matrix, found):
    vectors = frame(spark, matrix)
    model = whitening.fit(vectors)
    assert len(model.variances) == found
    assert whitening.identity_error(vectors, model) < 1e-6
    assert all(len(r.whitened) == found for r in whitening.whiten(vectors, model).collect())
