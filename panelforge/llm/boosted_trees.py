"""Gradient-boosted decision trees for small tables of features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: logistic loss, full trees of fixed depth, splits between quantiles.

    A tree is two arrays over its inner nodes (feature, cut) and one over its leaves; node i has the
    children 2i + 1 and 2i + 2.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32):
        x, y = x.astype(np.float64), y.astype(np.float64)
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.depth, self.base, self.trees = depth, float(np.log(share / (1 - share))), []
        score = np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            feature, cut = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
            for inner in range(2**depth - 1):
                rows = np.flatnonzero(node == inner)
                best = 1e-6
                for f in range(x.shape[1] if len(rows) else 0):
                    g, h = (np.cumsum(np.bincount(binned[rows, f], w[rows], len(cuts[f]) + 1)) for w in (slope, bend))
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    at = int(gain[:-1].argmax()) if len(gain) > 1 else -1
                    if at >= 0 and gain[at] > best:
                        best, feature[inner], cut[inner] = gain[at], f, cuts[f][at]
                node[rows] = 2 * inner + 1 + (x[rows, feature[inner]] > cut[inner])
            leaf = node - (2**depth - 1)
            values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
            score += values[leaf]
            self.trees.append((feature, cut, values))

    def probability(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, values in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            score += values[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-score))
