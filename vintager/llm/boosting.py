"""Gradient-boosted regression trees for small tables of whole-number features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: a feature and a limit for each inner node, a value for each leaf."""

    bias: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray


def _leaf(x: np.ndarray, features: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The leaf of one tree that each row reaches."""
    node = np.zeros(len(x), dtype=np.int64)
    while len(x) and node[0] < len(features):
        node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
    return node - len(features)


def chances(x: np.ndarray, trees: Trees) -> np.ndarray:
    """The chance of each row to be positive."""
    odds = np.full(len(x), trees.bias)
    for features, limits, leaves in zip(trees.features, trees.limits, trees.leaves, strict=True):
        odds += leaves[_leaf(x, features, limits)]
    return 1 / (1 + np.exp(-odds))


def _best_split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
    """The feature and limit that lower the loss most; a limit above all values if none does."""
    best, total = (0.0, 0, np.inf), slope.sum() ** 2 / (curve.sum() + 1)
    for feature in range(x.shape[1]):
        values, at = np.unique(x[:, feature], return_inverse=True)
        left_slope, left_curve = np.cumsum(np.bincount(at, slope))[:-1], np.cumsum(np.bincount(at, curve))[:-1]
        if len(left_slope):
            gain = left_slope**2 / (left_curve + 1) - total
            gain += (slope.sum() - left_slope) ** 2 / (curve.sum() - left_curve + 1)
            top = int(gain.argmax())
            best = max(best, (float(gain[top]), feature, float(values[top])))
    return best[1], best[2]


def boost(x: np.ndarray, positive: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> Trees:
    """Fit trees to the gradient of the logistic loss, each split chosen over all limits."""
    y = positive.astype(float)
    share = np.clip(y.mean(), 0.01, 0.99)
    grown = Trees(float(np.log(share / (1 - share))), *(np.zeros((0, n)) for n in (2**depth - 1, 2**depth - 1, 2**depth)))
    odds, parts = np.full(len(x), grown.bias), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = y - p, p * (1 - p)
        features, limits = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(depth):
            for k in np.unique(node):
                rows = np.flatnonzero(node == k)
                features[k], limits[k] = _best_split(x[rows], slope[rows], curve[rows])
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
        leaf = node - len(features)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + 1)
        odds += leaves[leaf]
        for kept, new in zip(parts, (features, limits, leaves), strict=True):
            kept.append(new)
    return Trees(grown.bias, *(np.array(p) for p in parts))
