"""Correlations by matrix products equal those of each pair on its own."""

from __future__ import annotations

import numpy as np

from seriesmill.operators import screening


def test_correlations_of_blocks_equal_those_of_pairs():
    rng = np.random.default_rng(4)
    ys, xs = (rng.normal(size=(lines, 80)) for lines in (4, 7))
    xs[1] = 1e6 + 1e-3 * ys[0]  # a small part moves
    xs[2], xs[3, 10:] = 0.1, 0.3  # constant, and nearly so
    xs[4, :60], ys[1, 60:] = np.nan, np.nan  # no week in common
    xs[rng.random(xs.shape) < 0.1] = np.nan
    found = screening.correlations(ys, xs, least=5)
    for i, y in enumerate(ys):
        for j, x in enumerate(xs):
            both = ~np.isnan(y) & ~np.isnan(x)
            constant = both.sum() < 5 or np.ptp(x[both]) == 0 or np.ptp(y[both]) == 0
            expected = np.nan if constant else np.corrcoef(y[both], x[both])[0, 1]
            np.testing.assert_allclose(found[i, j], expected, atol=1e-9)
