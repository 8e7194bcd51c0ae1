"""Exact Shapley values of boosted trees, against the rows they were trained on.

A leaf is reached when every feature on its path meets its conditions. With some
features taken from the row to explain and the others from a training row, each
feature on the path is met by both rows (it doesn't matter), by neither (the
leaf is out of reach), or by one of them. The value of "all of these from the
first row, all of those from the second" is known in closed form, so no subsets
of features have to be tried. Training rows only count by which features they meet.
"""

from __future__ import annotations

from math import factorial

import numpy as np


def leaf_paths(feature: np.ndarray, threshold: np.ndarray) -> list[tuple[int, list[tuple[int, float, bool]]]]:
    """Each leaf of a tree in heap order, with the conditions (feature, threshold, is less) on its path."""
    leaves, waiting = [], [(0, [])]
    while waiting:
        node, path = waiting.pop()
        if feature[node] < 0:
            leaves.append((node, path))
        else:
            for child, less in ((2 * node + 1, True), (2 * node + 2, False)):
                waiting.append((child, [*path, (int(feature[node]), threshold[node], less)]))
    return leaves


def met(x: np.ndarray, path: list[tuple[int, float, bool]], features: list[int]) -> np.ndarray:
    """Per row of ``x``, a bit for each of ``features`` that meets all its conditions on the path."""
    bits = np.full(len(x), (1 << len(features)) - 1)
    for column, limit, less in path:
        bits[(x[:, column] < limit) != less] &= ~(1 << features.index(column))
    return bits


def contributions(model: dict, x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Shapley value of every entry of ``x``: the mean change in score when it replaces that of a row of ``known``."""
    out = np.zeros(x.shape)
    for feature, threshold, value in zip(model["feature"], model["threshold"], model["value"]):
        for leaf, path in leaf_paths(feature, threshold):
            features = sorted({column for column, _, _ in path})
            own, every = met(x, path, features), (1 << len(features)) - 1
            patterns, counts = np.unique(met(known, path, features), return_counts=True)
            for mine in np.unique(own).tolist():
                pull = np.zeros(len(features))
                for theirs, count in zip(patterns.tolist(), counts.tolist()):
                    only_mine, only_theirs = mine & ~theirs, theirs & ~mine
                    if mine | theirs != every or not only_mine | only_theirs:
                        continue
                    a, b = only_mine.bit_count(), only_theirs.bit_count()
                    for i in range(len(features)):
                        if only_mine >> i & 1:
                            pull[i] += count * factorial(a - 1) * factorial(b) / factorial(a + b)
                        elif only_theirs >> i & 1:
                            pull[i] -= count * factorial(a) * factorial(b - 1) / factorial(a + b)
                out[np.ix_(own == mine, features)] += pull * value[leaf] / len(known)
    return out
