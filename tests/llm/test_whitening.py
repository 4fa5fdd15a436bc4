"""Eigenvectors of matrices made from known ones, and whitened vectors against a plain computation."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from aerolog.llm import whitening
from aerolog.llm.eigen import eigen


def known_vectors(size: int) -> np.ndarray:
    """Orthonormal vectors whose entries are exact."""
    signs = np.ones((1, 1))
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs.astype(np.longdouble) / np.sqrt(np.longdouble(size))


@pytest.mark.parametrize("size", [4, 16, 64])
def test_known_eigenvectors(size):
    values = np.arange(size, 0, -1).astype(np.longdouble) * 3
    vectors = known_vectors(size)
    found, directions = eigen((vectors * values) @ vectors.T)
    assert np.abs(found - values).max() < 1e-14 * size
    assert np.abs(np.abs(vectors.T @ directions) - np.eye(size)).max() < 1e-16 * size


def test_eigenvalues_too_close_for_double_precision():
    """Four that differ by a part in 10^13, and three equal ones."""
    values = np.arange(16, 0, -1).astype(np.longdouble) * 100
    values[:4] = 2000 + np.array([3e-10, 2e-10, 1e-10, 0])
    values[8:11] = values[8]
    vectors = known_vectors(16)
    _, directions = eigen((vectors * values) @ vectors.T)
    off = np.abs(np.abs(vectors.T @ directions) - np.eye(16))
    off[8:11, 8:11] = 0
    assert off.max() < 1e-5 and off[4:, 4:].max() < 1e-15
    assert np.abs(directions.T @ directions - np.eye(16)).max() < 1e-10
    assert np.abs(vectors[:, 8:11] @ vectors[:, 8:11].T - directions[:, 8:11] @ directions[:, 8:11].T).max() < 1e-15


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 5).astype(np.float32).tolist()
    good += [good[0]] * 40
    odd = [None, [], [1.0] * 5, [1.0] * 7, [None] + [1.0] * 5, [float("nan")] + [1.0] * 5, [1.0] * 5 + [float("-inf")], [1e30] * 6]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(good + odd)], "vec_id long, v array<float>, COMPONENT string").repartition(5)
    found = whitening.whiten(rows, "vec_id", "v", 4).collect()
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in range(len(good)) for c in range(1, 5)} and len(found) == 4 * len(good)

    x = np.floor(64 * np.array(good, float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, ddof=0))
    want = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    got = np.zeros((n, 4))
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-10
        assert int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert abs(r["explained"] - values[-r["component"]] / values.sum()) < 1e-12
    signs = np.sign((got * want[:, :4]).sum(axis=0))
    assert np.abs(got * signs - want[:, :4]).max() < 1e-9


def test_vectors_that_do_not_differ(spark):
    def whitened(vectors):
        return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>"), "id", "v").collect()

    assert whitened([]) == []
    assert [(r["whitened"], r["explained"]) for r in whitened([[1.0, 2.0]])] == [(None, 0.0)] * 2
    flat = whitened([[0.0, 1.0], [1.0, 1.0]])
    assert [(r["component"], r["whitened"] and abs(r["whitened"])) for r in flat] == [(1, 1.0), (2, None)] * 2


def test_deviation_beyond_a_long():
    x = np.array([[10 ** 11, 0]])
    assert whitening.deviations(x, whitening.Centre(10 ** 9, [7, -5])) == [(10 ** 20 - 7) ** 2 + 25]
    assert Fraction(10 ** 20 - 7) ** 2 + 25 > 2 ** 63
