"""Whitening against plain sums and numpy's covariance."""

from __future__ import annotations

import numpy as np
import pytest

from crossrate.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [3, 100, 2**40])
def test_cross_products_are_exact(size):
    numbers = np.random.default_rng(1).integers(-size, size, (131, 5))
    exact = numbers.astype(object)
    assert (whitening.cross_products(numbers) == exact.T @ exact).all()


def test_components_equal_a_plain_covariance(spark):
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(200, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    unusable = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"),
                (903, [float("inf")] * 6, "x"), (904, [], "x"), (905, [1.0], "x")]
    repeated = [(500 + i, vectors[7].tolist(), "x") for i in range(60)]
    found = whitening.whiten(spark.createDataFrame(rows + unusable + repeated, SCHEMA), components=4).collect()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1]
    deviations = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(found) == 260 * 4 and {r.n for r in found} == {200}
    signs = {r.component: np.sign(r.whitened * white[0, r.component - 1]) for r in found if r.vec_id == 0}
    for row in found:
        own = row.vec_id if row.vec_id < 500 else 7
        assert row.whitened * signs[row.component] == pytest.approx(white[own, row.component - 1], abs=1e-9)
        assert row.deviation == int(deviations[own])
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9


def test_exact_deviations_of_large_entries():
    x = np.array([[2**45, 5], [3, 2**44]])
    model = whitening.Whitening(7, np.array([11, -4], object), np.eye(2), np.ones(2), np.ones(2))
    assert model.deviations(x) == [sum((7 * int(v) - s) ** 2 for v, s in zip(row, (11, -4))) for row in x]


def test_no_variance_and_no_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert {(r.n, r.whitened, r.explained, r.identity_error) for r in whitening.whiten(same).collect()} == {(1, None, 0.0, 0.0)}
    assert whitening.whiten(same.limit(0)).collect() == []
