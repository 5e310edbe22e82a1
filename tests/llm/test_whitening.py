"""Whitening against a dense eigensolver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import whitening


@pytest.mark.parametrize(("size", "count"), [(1, 4), (6, 6), (120, 10), (300, 8)])
def test_leading_eigenpairs_reach_double_precision(size, count):
    rows = np.random.default_rng(size).standard_normal((1000, size)) * np.linspace(1, 1.5, size)
    matrix = rows.T @ rows
    values, vectors = whitening.leading_eigenpairs(lambda directions: matrix @ directions, size, min(count, size))
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, expected, rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.integers(-500, 500, (700, 9)) * np.arange(1, 10)
    vectors[:, 3] = 2 * vectors[:, 0]  # a dependent dimension leaves eight directions
    odd = [None, [], [1, 2], [None] * 9]  # missing, too short, with missing entries
    schema = "k int, v array<long>, found string"
    rows = spark.createDataFrame([(k, v, "mine") for k, v in enumerate(vectors.tolist() + odd)], schema).repartition(3)
    model = whitening.fit(rows, "v", 20)
    offsets = (700 * vectors - vectors.sum(axis=0)).astype(object)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.n == 700 and len(model.variances) == 8 and model.identity_error < 1e-10
    assert np.allclose(model.explained(), values[::-1][:8] / values.sum(), rtol=1e-12)
    got = {row.k: row.w for row in rows.select("k", model.apply(F.col("v")).alias("w")).collect()}
    assert all(got[k] is None for k in range(700, 704))
    assert [int(got[k].deviation) for k in range(700)] == (offsets**2).sum(axis=1).tolist()
    expected = (vectors - vectors.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[k].whitened for k in range(700)])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)


def test_without_vectors_or_with_equal_ones(spark):
    for vectors in ([], [None], [[]], [[5, 6]], [[5, 6], [5, 6]]):
        rows = spark.createDataFrame([(vector,) for vector in vectors], "v array<long>")
        model = whitening.fit(rows, "v", 3)
        assert len(model.variances) == 0
        found = [row.w for row in rows.select(model.apply(F.col("v")).alias("w")).collect()]
        assert [row.whitened for row in found if row] in ([], [[]] * len(vectors))
