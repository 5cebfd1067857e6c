"""Whitening against numpy's eigenvalues, and on tables with odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakecart.llm.whitening import eigenvalues_above, leading_components, whiten
from lakecart.session import Workspace

SCHEMA = "vec_id long, embedding array<float>, x int"


def test_pivots_count_eigenvalues():
    rng = np.random.default_rng(0)
    for _ in range(300):
        size = rng.integers(1, 12)
        matrix = rng.integers(-2, 3, (size, size)).astype(float)
        matrix += matrix.T
        shift = rng.uniform(-3, 3)
        assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_components_are_the_leading_eigenvectors(size):
    rows = np.random.default_rng(size).standard_normal((3 * size + 2, size)) * np.linspace(1, 9, size)
    covariance = np.cov(rows.T, bias=True).reshape(size, size)
    values, vectors = leading_components(covariance)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:8], rtol=1e-12)
    assert np.allclose(covariance @ vectors.T, vectors.T * values, atol=1e-12 * values[0])


def test_equal_eigenvalues_get_separate_vectors():
    values, vectors = leading_components(np.diag([3.0, 3, 3, 1, 0, 0]))
    assert np.allclose(values, [3, 3, 3, 1])
    assert np.allclose(vectors @ vectors.T, np.eye(4))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((500, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(good)]
    rows += [(0, rows[0][1], 0), (None, rows[1][1], 0)]
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11]
    embeddings = spark.createDataFrame(rows + [(1000 + k, v, 0) for k, v in enumerate(odd)], SCHEMA).repartition(6)
    got = whiten(embeddings, Workspace(spark, "whitening")).collect()

    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(((n * x - sums) ** 2).sum(1).tolist())
    for k in range(8):
        own = [r for r in got if r.component == k + 1]
        assert own[0].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert np.var([r.whitened for r in own]) == pytest.approx(1, abs=1e-9)
    assert got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)], [(1, None, 0)], [(1, [], 0)], [(1, [1.0], 0), (2, [1.0], 0)]])
def test_vectors_that_do_not_vary_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA), Workspace(spark, "whitening")).count() == 0
