"""Whitened vectors against a plain calculation in long numbers."""

import math

import numpy as np
import pytest

from salesmart.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, component string"


def rows_of(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(vectors)]


def expected(vectors, steps=64):
    """Covariance, eigenvalues and deviations by definition, over the distinct vectors."""
    grid = np.array([[math.floor(steps * float(np.float32(c))) for c in v] for v in vectors], dtype=object)
    fit = np.array(sorted({tuple(v) for v in grid}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    away = (fit * n - sums).astype(float) / n
    covariance = away.T @ away / n
    return n, covariance, [int(((n * v - sums) ** 2).sum()) for v in grid], (grid * n - sums).astype(float) / n


@pytest.mark.parametrize("width, shift", [(20, 0), (20, 1_000_000), (3, 5)])
def test_against_plain_calculation(spark, width, shift):
    random = np.random.default_rng(width)
    vectors = list(random.normal(size=(120, width)) * np.linspace(1, 3, width))
    vectors += vectors[:30] + [vectors[0]] * 50
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [1.0], []]
    table = spark.createDataFrame(rows_of(vectors + odd), SCHEMA).repartition(5)
    found = W.whiten(W.grid_vectors(table, 64, shift)).toPandas()
    n, covariance, deviations, away = expected(vectors)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    count = min(width, 16)
    assert sorted(found.vec_id.unique()) == list(range(len(vectors)))
    assert len(found) == len(vectors) * count and (found.n == n).all()
    assert (found.identity_error < 1e-9).all()
    for k, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        assert part.deviation.tolist() == deviations
        assert np.allclose(part.explained, values[k - 1] / values.sum(), rtol=1e-9)
        plain = away @ directions[:, k - 1] / np.sqrt(values[k - 1])
        sign = np.sign(plain @ part.whitened.to_numpy())
        assert np.allclose(part.whitened, sign * plain, atol=1e-7)


def test_equal_eigenvalues_and_flat_directions(spark):
    """The corners of a cross spread alike in three directions and not at all in two."""
    corners = [[s * (k == j) for j in range(5)] for k in range(3) for s in (1, -1)]
    found = W.whiten(W.grid_vectors(spark.createDataFrame(rows_of(corners), SCHEMA), 64)).toPandas()
    assert sorted(found.component.unique()) == [1, 2, 3]
    assert np.allclose(found.explained, 1 / 3) and (found.identity_error < 1e-9).all()


def test_nothing_varies(spark):
    for rows in ([], rows_of([[1.0, 2.0]] * 3), rows_of([None, []])):
        found = W.whiten(W.grid_vectors(spark.createDataFrame(rows, SCHEMA), 64))
        assert found.count() == 0 and found.columns[:3] == ["vec_id", "component", "n"]


def test_polynomial_and_roots(spark):
    roots = [0, 0, 3, 3, 3, 8, 1_000_000]
    polynomial = [1]
    for root in roots:
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    turned = np.diag(np.array(roots, dtype=object))
    assert W.characteristic_polynomial(spark, turned) == polynomial
    assert W.largest_roots(polynomial, 10) == [1_000_000, 8, 3, 3, 3]
    assert [W.roots_above(polynomial, b) for b in (0, 2, 3, 7, 8, 2_000_000)] == [5, 5, 2, 2, 1, 0]


def test_long_components_stay_exact(spark):
    """Sums beyond a double's whole numbers; a deviation beyond a long is null."""
    vectors = [[2.0 ** 40, 0.0], [2.0 ** 40 + 2 ** 18, 1.0], [2.0 ** 40, 3.0], [-2.0 ** 40, 3.0]]
    found = W.whiten(W.grid_vectors(spark.createDataFrame(rows_of(vectors), SCHEMA), 1)).toPandas()
    assert found.deviation.isna().all() and (found.identity_error < 1e-6).all()
    far = W.whiten(W.grid_vectors(spark.createDataFrame(rows_of(vectors[:3]), SCHEMA), 1)).toPandas()
    _, _, deviations, _ = expected(vectors[:3], 1)
    assert far.sort_values(["component", "vec_id"]).deviation.tolist()[:3] == deviations
