"""Principal axes and whitened vectors against a direct computation; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from seriesmill.llm import spectral, whitening

DRAW = np.random.default_rng(3)
TURN = np.linalg.qr(DRAW.standard_normal((40, 40)))[0]


@pytest.mark.parametrize("variances", [
    np.geomspace(1e6, 1, 40), np.repeat([9.0, 4.0, 1.0, 0.0], 10), np.ones(40), np.zeros(40), np.r_[1e9, np.ones(39)]])
def test_axes_have_the_largest_eigenvalues_and_part_the_matrix(variances):
    matrix = TURN @ np.diag(variances) @ TURN.T
    values, axes = spectral.principal_axes((matrix + matrix.T) / 2, 12)
    scale = max(variances.max(), 1e-300)
    assert np.abs(values - np.sort(variances)[::-1][:12]).max() <= 1e-13 * scale
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * values).max() <= 1e-12 * scale


def test_whitened_vectors_are_uncorrelated(spark):
    """Whole numbers far from zero, with a repeated row and a column named like an added one."""
    rows = np.floor(DRAW.standard_normal((600, 5)) @ np.diag([900, 300, 90, 30, 9]) + 1e5).astype(int)
    rows = np.vstack([rows, rows[:1]])
    vectors = spark.createDataFrame([(i, r.tolist(), "clash") for i, r in enumerate(rows)],
                                    "id long, vector array<long>, i string").repartition(5)
    fit = whitening.fit_whitening(vectors, components=3)
    assert fit.n == 601 and fit.sums.tolist() == rows.sum(axis=0).tolist()
    spread = np.cov(rows.T, bias=True)
    values, axes = np.linalg.eigh(spread)
    assert np.allclose(fit.variances, values[::-1][:3], rtol=1e-12)
    white = {r.id: r.whitened for r in whitening.whiten(vectors, fit).collect()}
    white = np.array([white[i] for i in range(601)])
    direct = (rows - rows.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.abs(np.abs(white) - np.abs(direct)).max() < 1e-9
    assert np.abs(whitening.covariance(whitening.whiten(vectors, fit), "whitened")[2] - np.eye(3)).max() < 1e-12


@pytest.mark.parametrize("rows, components", [([], 0), ([[]], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0], [2.0, 2.0]], 1)])
def test_directions_without_variance_are_left_out(spark, rows, components):
    vectors = spark.createDataFrame([(r,) for r in rows], "vector array<double>")
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
    assert [len(r.whitened) for r in found] == [components] * len(rows)
