"""Gradient-boosted trees for two classes, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

from cohortlake.llm.labelled import sigmoid

BINS = 32


class BoostedTrees:
    """Small trees over binned features; each one corrects the log odds so far."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, penalty: float = 1.0):
        self.trees, self.depth, self.rate, self.penalty = trees, depth, rate, penalty
        self.cuts: list[np.ndarray] = []
        # Of each tree: feature and bin of every inner node, value of every leaf.
        self.model: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cuts, x[:, j], "left") for j, cuts in enumerate(self.cuts)]).astype(np.int64)

    def fit(self, x: np.ndarray, y: np.ndarray, base: np.ndarray) -> BoostedTrees:
        """Fit labels ``y`` (0 or 1), starting from the log odds ``base``."""
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
        bins, odds = self._binned(x), base.astype(float).copy()
        for _ in range(self.trees):
            p = sigmoid(odds)
            tree = self._tree(bins, p - y, p * (1 - p))
            self.model.append(tree)
            odds += self._walk(bins, tree)
        return self

    def _tree(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, BINS, np.int64)
        at = np.zeros(len(bins), np.int64)
        for level in range(self.depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for j in range(bins.shape[1]):
                cell = (at - first) * BINS + bins[:, j]
                g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, curve))
                value = lambda a, b: a**2 / (b + self.penalty)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                top = gain.argmax(1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[np.arange(width), top][better]
                feature[first : first + width][better], cut[first : first + width][better] = j, top[better]
            at = 2 * at + 1 + (bins[np.arange(len(bins)), feature[at]] > cut[at])
        leaf = at - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, curve))
        return feature, cut, -self.rate * g / (h + self.penalty)

    def _walk(self, bins: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        feature, cut, values = tree
        at, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        for _ in range(self.depth):
            at = 2 * at + 1 + (bins[rows, feature[at]] > cut[at])
        return values[at - len(feature)]

    def log_odds(self, x: np.ndarray, base: np.ndarray) -> np.ndarray:
        bins = self._binned(x) if self.model else None
        return base + sum((self._walk(bins, tree) for tree in self.model), np.zeros(len(x)))
