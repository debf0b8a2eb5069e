"""Histogram-based decision trees in NumPy, kept as flat arrays.

A model is three arrays with a row per tree: the feature and the threshold of each inner
node in breadth-first order, and the value of each leaf.  All rows walk down a tree at the
same time, one vectorised step per level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Complete binary trees; a row goes right where its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def sum(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the leaf values that each row reaches."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


def _bins(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's bin edges (by quantile), and the bin of every value."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    return edges, np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])


def _grow(binned: np.ndarray, edges: np.ndarray, slope: np.ndarray, curve: np.ndarray,
          depth: int, features: np.ndarray, shrink: float) -> tuple[np.ndarray, ...]:
    """One tree that lowers a loss with first and second derivatives ``slope``, ``curve``.

    Also returns the leaf of each row."""
    node = np.zeros(binned.shape[1], np.int64)
    chosen, thresholds = [], []
    for level in range(depth):
        width = 2 ** level
        best = np.zeros(width)
        feature, cut = np.zeros(width, np.int64), np.full(width, BINS)
        for f in features:
            cell = node * BINS + binned[f]
            g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
            h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
            all_g, all_h = g[:, -1:], h[:, -1:]
            gain = (g ** 2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink)
                    - all_g ** 2 / (all_h + shrink))
            at = gain.argmax(1)
            top = gain[np.arange(width), at]
            better = top > best + 1e-9
            best, feature, cut = (np.where(better, x, y) for x, y in ((top, best), (f, feature), (at, cut)))
        chosen.append(feature)
        thresholds.append(np.where(cut < BINS - 1, edges[feature, np.minimum(cut, BINS - 2)], np.inf))
        node = 2 * node + (binned[feature[node], np.arange(len(node))] > cut[node])
    width = 2 ** depth
    leaf = -np.bincount(node, slope, width) / (np.bincount(node, curve, width) + shrink)
    return np.concatenate(chosen), np.concatenate(thresholds), leaf, node


def boost(rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4,
          rate: float = 0.1, shrink: float = 5.0) -> tuple[float, Trees]:
    """Gradient-boosted trees for 0/1 labels: the start value and trees of log-odds."""
    start = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges, binned = _bins(rows)
    margin, grown = np.full(len(rows), start), []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        feature, threshold, leaf, node = _grow(binned, edges, p - labels, p * (1 - p), depth,
                                               np.arange(rows.shape[1]), shrink)
        margin += rate * leaf[node]
        grown.append((feature, threshold, rate * leaf))
    return start, Trees(*map(np.array, zip(*grown)))


def forest(rows: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 6, seed: int = 7) -> Trees:
    """A random forest for 0/1 labels: each tree sees a bootstrap sample and a random part
    of the features; the leaf values add up to the share of label 1."""
    random = np.random.default_rng(seed)
    edges, binned = _bins(rows)
    n, width = rows.shape
    grown = []
    for _ in range(n_trees):
        weight = np.bincount(random.integers(0, n, n), minlength=n).astype(float)
        features = random.choice(width, max(1, round(width * 0.5)), replace=False)
        feature, threshold, leaf, _ = _grow(binned, edges, -labels * weight, weight, depth, features, 1e-3)
        grown.append((feature, threshold, leaf / n_trees))
    return Trees(*map(np.array, zip(*grown)))
