"""Gradient-boosted regression trees on squared error, for the small per-panel fits.

A panel's training table is a few hundred to a few thousand rows, so one fit
is a fraction of a second in numpy; Spark runs thousands of such fits side by
side, one group of rows per task (see :mod:`seriesmill.operators.boosting`).

The learner follows the usual second-order boosting recipe: each tree is
grown greedily on gradients ``g = prediction - label`` with unit hessians;
a split's gain is ``G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)``
(halved, minus ``gamma``), a leaf's weight is ``-T_alpha(G)/(H+lambda)`` with
the L1 soft threshold ``T_alpha``, scaled by the learning rate. Rows are
sampled per tree, columns per tree and again per level.

A tree is stored in heap order (children of node ``i`` are ``2i+1`` and
``2i+2``) as parallel arrays: ``feature`` (-1 for a leaf), ``threshold``
(go left when ``x < threshold``), ``value`` and ``gain``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class BoostParams:
    max_depth: int = 2
    learning_rate: float = 0.1
    n_estimators: int = 100
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    colsample_bylevel: float = 1.0
    min_child_weight: float = 1.0
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0
    gamma: float = 0.0
    seed: int = 7


# Settings of the deployed daily model: depth 2, 100 trees, learning rate 0.1,
# row sampling 0.7, column sampling 0.9 per tree and per level, minimum child
# weight 1, L1 penalty 0.1 and L2 penalty 0.5.
DEPLOYED = BoostParams(max_depth=2, learning_rate=0.1, n_estimators=100, subsample=0.7,
                       colsample_bytree=0.9, colsample_bylevel=0.9, min_child_weight=1.0,
                       reg_alpha=0.1, reg_lambda=0.5, gamma=0.0)


def _shrunk(g: np.ndarray | float, alpha: float):
    """Distance of gradient sums from zero after the L1 penalty."""
    return np.maximum(np.abs(g) - alpha, 0.0) if alpha else g


def _best_split(xs: np.ndarray, gs: np.ndarray, total: float, p: BoostParams):
    """Best split of one node: ``(gain, threshold, column)``, with a gain of 0 where none is possible.

    ``xs`` and ``gs`` have a line per candidate column with the node's values in
    rising order and the gradients beside them; cumulative gradient sums give
    every split position's gain in one array, so a node costs a handful of
    numpy calls however many columns it considers. Positions that leave a side
    too light are never looked at. Ties go to the first column and the lowest threshold.
    """
    n, least = xs.shape[1], max(1, math.ceil(p.min_child_weight))
    if n < 2 * least:
        return 0.0, np.nan, -1
    left = np.arange(least, n - least + 1, dtype=float)
    gl = gs.cumsum(axis=1)[:, least - 1:n - least]
    gr = _shrunk(total - gl, p.reg_alpha)
    gl = _shrunk(gl, p.reg_alpha)
    scores = gl * gl
    scores /= left + p.reg_lambda
    gr *= gr
    gr /= n - left + p.reg_lambda
    scores += gr
    scores *= xs[:, least:n - least + 1] > xs[:, least - 1:n - least]
    scores -= _shrunk(total, p.reg_alpha) ** 2 / (n + p.reg_lambda)
    scores *= 0.5
    if p.gamma:
        scores -= p.gamma
    col, k = divmod(int(scores.argmax()), len(left))
    at = k + least
    return float(scores[col, k]), float((xs[col, at - 1] + xs[col, at]) / 2.0), col


def _n_cols(rate: float, n: int) -> int:
    return max(1, int(round(rate * n)))


def _part(lines: tuple, chosen: np.ndarray, size: int) -> tuple:
    """The ``chosen`` entries of arrays with a line per column, ``size`` of them in each line."""
    at = np.flatnonzero(chosen)
    return tuple(a.take(at).reshape(len(a), size) for a in lines)


def fit(x: np.ndarray, y: np.ndarray, p: BoostParams) -> dict:
    """Fit the ensemble; returns ``base``, and per tree the heap arrays stacked by tree.

    Columns are sorted once. A node holds its rows, values and gradients in the
    order of each column and hands them on to its children in that order.
    """
    n, f = x.shape
    columns = np.ascontiguousarray(x.T)
    order = np.argsort(columns, axis=1, kind="stable")
    ranked = np.take_along_axis(columns, order, axis=1)
    rng = np.random.default_rng(p.seed)
    whole = min(p.subsample, p.colsample_bytree, p.colsample_bylevel) >= 1.0  # nothing is drawn
    size = 2 ** (p.max_depth + 1) - 1
    feature = np.full((p.n_estimators, size), -1, dtype=np.int64)
    threshold = np.full((p.n_estimators, size), np.nan)
    value = np.zeros((p.n_estimators, size))
    gain = np.zeros((p.n_estimators, size))
    base = float(y.mean()) if n else 0.0
    pred = np.full(n, base)
    for t in range(p.n_estimators):
        g_all = pred - y
        rows, cols, lines = np.arange(n), np.arange(f), (order, ranked)
        if not whole:
            sampled = rng.random(n) < p.subsample if p.subsample < 1.0 else None
            cols = np.sort(rng.choice(f, _n_cols(p.colsample_bytree, f), replace=False))
            lines = order.take(cols, 0), ranked.take(cols, 0)
            if sampled is not None:
                rows = np.flatnonzero(sampled)
                lines = _part(lines, sampled.take(lines[0]), len(rows))
        members = [(0, rows, (*lines, g_all.take(lines[0])))]
        for depth in range(p.max_depth + 1):
            level = None
            if depth < p.max_depth and not whole:
                level = np.sort(rng.choice(len(cols), _n_cols(p.colsample_bylevel, len(cols)), replace=False))
            nxt = []
            for node, idx, lines in members:
                total = float(g_all.take(idx).sum())
                value[t, node] = (-p.learning_rate * math.copysign(max(abs(total) - p.reg_alpha, 0.0), total)
                                  / (len(idx) + p.reg_lambda))
                if depth == p.max_depth:
                    continue
                near, xs, gs = lines
                gn, thr, pos = (_best_split(xs, gs, total, p) if level is None
                                else _best_split(xs.take(level, 0), gs.take(level, 0), total, p))
                if not gn > 0.0:
                    continue
                col = int(cols[pos if level is None else level[pos]])
                feature[t, node], threshold[t, node], gain[t, node] = col, thr, gn
                goes_left = columns[col] < thr
                here = goes_left.take(idx)
                left, right = idx[here], idx[~here]
                below = None, None
                if depth + 1 < p.max_depth:
                    there = goes_left.take(near)
                    below = _part(lines, there, len(left)), _part(lines, ~there, len(right))
                nxt += [(2 * node + 1, left, below[0]), (2 * node + 2, right, below[1])]
            members = nxt
            if not members:
                break
        pred = pred + _tree_predict(columns, feature[t], threshold[t], value[t], p.max_depth)
    return {"base": base, "feature": feature, "threshold": threshold, "value": value, "gain": gain,
            "max_depth": p.max_depth}


def _tree_predict(columns, feature, threshold, value, max_depth) -> np.ndarray:
    """Scores of one tree for rows given as a line per column."""
    n = columns.shape[1]
    start, first_child = np.maximum(feature, 0) * n, 2 * np.arange(len(feature)) + 2
    leaf = feature < 0
    first_child[leaf] = np.flatnonzero(leaf)  # rows stay in a leaf, as no value lies below its missing threshold
    node, rows = np.zeros(n, dtype=np.int64), np.arange(n)
    for _ in range(max_depth):
        goes_left = columns.take(start.take(node) + rows) < threshold.take(node)
        node = first_child.take(node) - goes_left
    return value.take(node)


def fit_all(x: np.ndarray, y: np.ndarray, settings: list[BoostParams]) -> list[dict]:
    """The models of :func:`fit` for each of ``settings``.

    Boosting adds trees one by one, so settings that differ only in the number of trees share one fit: the smaller
    model is the beginning of the larger one.
    """
    longest = {}
    for p in settings:
        rest = replace(p, n_estimators=0)
        longest[rest] = max(p.n_estimators, longest.get(rest, 0))
    models = {rest: fit(x, y, replace(rest, n_estimators=trees)) for rest, trees in longest.items()}
    return [{name: part[:p.n_estimators] if isinstance(part, np.ndarray) else part
             for name, part in models[replace(p, n_estimators=0)].items()} for p in settings]


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    """Scores of the rows of ``x``, which go down all trees at once."""
    tree = np.arange(len(model["feature"]))[:, None]
    node, rows = np.zeros((len(tree), len(x)), dtype=np.int64), np.arange(len(x))
    for _ in range(model["max_depth"]):
        f = model["feature"][tree, node]
        go_left = x[rows, np.maximum(f, 0)] < model["threshold"][tree, node]
        node = np.where(f >= 0, 2 * node + 2 - go_left, node)
    out = np.full(len(x), model["base"])
    for values in model["value"][tree, node]:
        out += values
    return out
