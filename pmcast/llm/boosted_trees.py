"""Small gradient-boosted trees for two classes, fitted in numpy on a bounded sample and sent to tasks."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic loss, second-order leaf values, splits between quantiles; every tree is complete to ``depth``.

    A tree is one array of features, one of bounds (children of node i are 2i+1 and 2i+2) and one of leaves.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 4, rate: float = 0.2, least: float = 2.0):
        self.depth = depth
        self.start = float(np.log((y.sum() + 1) / ((1 - y).sum() + 1)))
        bounds = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(b, column, side="left") for b, column in zip(bounds, x.T, strict=True)], axis=1)
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.full(len(x), self.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            features, limits = np.zeros(2**depth - 1, dtype=int), np.full(2**depth - 1, np.inf)
            node = np.zeros(len(x), dtype=int)
            for level in range(depth):
                first = 2**level - 1
                for i in range(first, 2 * first + 1):
                    rows = np.flatnonzero(node == i)
                    split = self._split(binned[rows], slope[rows], bend[rows], least) if len(rows) else None
                    if split and split[1] < len(bounds[split[0]]):
                        features[i], limits[i] = split[0], bounds[split[0]][split[1]]
                node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > limits[node])
            leaf = node - (2**depth - 1)
            values = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1.0)
            self.trees.append((features, limits, values))
            score += values[leaf]

    @staticmethod
    def _split(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray, least: float) -> tuple[int, int] | None:
        """Feature and bin after which to cut, or None if no cut gains anything."""
        best, found = 1e-9, None
        whole = slope.sum() ** 2 / (bend.sum() + 1)
        for f in range(binned.shape[1]):
            g, h = (np.cumsum(np.bincount(binned[:, f], v, BINS))[:-1] for v in (slope, bend))
            gain = g**2 / (h + 1) + (slope.sum() - g) ** 2 / (bend.sum() - h + 1) - whole
            gain[(h < least / 4) | (bend.sum() - h < least / 4)] = 0
            if gain.max() > best:
                best, found = gain.max(), (f, int(gain.argmax()))
        return found

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, score = np.arange(len(x)), np.full(len(x), self.start)
        for features, limits, values in self.trees:
            node = np.zeros(len(x), dtype=int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            score += values[node - (2**self.depth - 1)]
        return 1 / (1 + np.exp(-score))
