"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from remitledger.llm.whitening import eigenvalues_above, leading_components, whitened


def covariance_with(values) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    return (turn * np.array(values, "f8")) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), [1e6, 1e3, 10, 1, 1e-2, 1e-3, 0, 0], [5.0] * 12, [9, 5, 5, 5, 5, 5, 5, 5, 5, 5, 5, 1], [3.0], [0.0, 0.0, 2.0],
    1.001 ** np.arange(60),
])
def test_components_are_those_of_the_covariance(values):
    matrix = covariance_with(values)
    found, axes = leading_components(matrix, 8)
    exact = np.linalg.eigvalsh(matrix)[::-1][:8]
    exact = exact[exact > 1e-12 * max(values)]
    np.testing.assert_allclose(found, exact, rtol=1e-9, atol=1e-13 * max(values))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ axes, axes * found, atol=1e-12 * max(values))
    assert eigenvalues_above(matrix, 2.5) == np.count_nonzero(np.array(values) > 2.5)


def test_whitened_vectors(spark):
    dice = np.random.default_rng(2)
    usable = (dice.standard_normal((300, 12)) * np.arange(1, 13) / 20).astype("f4")
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(usable)] + [(0, usable[0].tolist(), 2.0)]
    odd = [(900, None, 1.0), (901, [], 1.0), (902, [1.0] * 11 + [None], 1.0), (903, [float("nan")] * 12, 1.0), (904, [1.0, 2.0], 1.0)]
    found = whitened(spark.createDataFrame(rows + odd, "vec_id int, embedding array<float>, whitened double")).collect()
    x = np.floor(1024 * np.vstack([usable, usable[:1]]).astype("f8")).astype(object) + 100000
    away = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.astype("f8").T, bias=True))
    assert len(found) == 8 * len(x)
    for r in found:
        k = len(values) - r.component
        own = (x[r.vec_id].astype("f8") - x.astype("f8").mean(axis=0)) @ axes[:, k] / values[k] ** 0.5
        assert abs(r.whitened) == pytest.approx(abs(own), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert (r.n, r.deviation) == (len(x), sum(away[r.vec_id] ** 2))
        assert r.identity_error < 1e-9


def test_few_vectors(spark):
    schema = "vec_id int, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    two = whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted(abs(r.whitened) for r in two) == pytest.approx([1, 1]) and {r.component for r in two} == {1}
