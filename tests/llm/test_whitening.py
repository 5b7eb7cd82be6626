"""The singular value solver and whitening against numpy's own."""

import numpy as np
import pytest

from tipoff.llm import bidiagonal, whitening


def matrices():
    rng = np.random.default_rng(5)
    turned = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    yield "square", rng.normal(size=(30, 30))
    yield "one", np.array([[3.0]])
    yield "two", np.array([[1.0, 2.0], [0.0, 1e-9]])
    yield "identity", np.eye(12)
    yield "repeated values", turned(20) @ np.diag([5.0] * 6 + [2.0] * 6 + [1e-3] * 8) @ turned(20)
    yield "close values", turned(20) @ np.diag(3 + 1e-9 * np.arange(20)) @ turned(20)
    yield "wide range", turned(15) @ np.diag(10.0 ** -np.arange(15)) @ turned(15)
    yield "few directions", rng.normal(size=(25, 3)) @ rng.normal(size=(3, 25))
    yield "triangle", np.triu(rng.normal(size=(64, 64))) * 1e6


@pytest.mark.parametrize("matrix", [pytest.param(m, id=name) for name, m in matrices()])
def test_singular_values_and_vectors(matrix):
    n = len(matrix)
    values, vectors = bidiagonal.principal(matrix, n)
    size = np.linalg.norm(matrix, 2)
    assert np.allclose(np.sqrt(values), np.linalg.svd(matrix, compute_uv=False), rtol=0, atol=1e-14 * n * size)
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values, rtol=0, atol=1e-13 * n * size**2)


def test_small_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(12.0), 0.5 * 10.0 ** -np.arange(11.0)
    found = np.sqrt(bidiagonal.squared_values(diagonal, above))
    # The product of all singular values is the diagonal's.
    assert np.isclose(np.log(found).sum(), np.log(diagonal).sum(), rtol=1e-14)


def test_zero_matrix():
    values, vectors = bidiagonal.principal(np.zeros((5, 5)), 3)
    assert not values.any() and np.allclose(vectors.T @ vectors, np.eye(3))


def check(spark, rows, components=4):
    """Compare with eigenvectors of the covariance, and return the rows by key."""
    table = spark.createDataFrame(rows, "id long, v array<double>, x int").repartition(5)
    found = whitening.whiten(spark, table, "id", "v", components).toPandas()
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows if v and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.unique(np.stack(list(usable.values())), axis=0)
    n, mean = len(fit), fit.mean(0)
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(fit.T, bias=True)))
    assert len(found) == len(usable) * min(components, len(mean)) and (found["n"] == n).all()
    signs = {}
    for row in found.itertuples():
        x, value = usable[row.id], values[-row.component]
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(0)))
        assert np.isclose(row.explained, value / values.sum(), rtol=1e-9, atol=1e-15)
        if value > 1e-9 * values.sum():
            right = (x - mean) @ vectors[:, -row.component] / np.sqrt(value)
            sign = signs.setdefault(row.component, np.sign(right * row.whitened) or None)
            assert np.isclose(row.whitened, right * (sign or 1), atol=1e-8)
            assert row.identity_error < 1e-9
        else:
            assert np.isnan(row.whitened)


def test_whitened_rows_equal_projections_on_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED", 2)
    rng = np.random.default_rng(8)
    rows = [(i, (rng.normal(size=8) * np.arange(1, 9)).tolist(), 1) for i in range(500)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(300)]
    check(spark, rows + [(2001, None, 1), (2002, [None] * 8, 1), (2003, [float("inf")] + [0.0] * 7, 1), (2004, [], 1)])


def test_fewer_directions_than_components(spark):
    check(spark, [(i, [float(i), 2.0 * i, 1.0], 1) for i in range(10)])
    check(spark, [(i, [0.5 * i], 1) for i in range(3)])


def test_vectors_without_variance_of_odd_length_or_size(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0])] + [(None, [1.0, 2.0])], "id long, v array<float>")
    found = whitening.whiten(spark, table, "id", "v").collect()
    assert sorted((r.id or 0, r.component) for r in found) in ([(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2)], [(2, 1)])
    assert all(r.deviation == 0 and r.whitened is r.explained is r.identity_error is None for r in found)
    large = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 5.0])], "id long, v array<double>")
    found = {(r.id, r.component): r for r in whitening.whiten(spark, large, "id", "v").collect()}
    assert found[1, 1].deviation is None and np.isclose(abs(found[1, 1].whitened), np.sqrt(1.5))
    assert whitening.whiten(spark, table.where("false"), "id", "v").count() == 0
