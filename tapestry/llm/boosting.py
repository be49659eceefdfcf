"""Gradient-boosted decision trees for two classes, on small feature matrices."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tapestry.llm.logistic import sigmoid

BINS = 32


@dataclass(frozen=True)
class Forest:
    """Full trees of equal depth: a row goes right where its feature exceeds the bound."""

    start: float
    features: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for features, bounds, leaves in zip(self.features, self.bounds, self.leaves):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > bounds[node])
            total += leaves[node - inner]
        return sigmoid(total)


def _split(codes: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, curve: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """The feature and bin that lower the loss most, for each node of a level."""
    width = codes.shape[1]
    cells = ((node[:, None] * width + np.arange(width)) * BINS + codes).ravel()
    sums = [np.bincount(cells, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2) for v in (slope, curve)]
    left, whole = [s[:, :, :-1] for s in sums], [s[:, :, -1:] for s in sums]
    gain = left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge)
    best = gain.reshape(nodes, -1).argmax(axis=1)
    return best // (BINS - 1), best % (BINS - 1)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0) -> Forest:
    """Boosted trees for labels 0 and 1; each tree fits the slope of the logistic loss."""
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(edges[:, k], x[:, k], "left") for k in range(x.shape[1])], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, rows, grown = np.full(len(x), start), np.arange(len(x)), []
    for _ in range(trees):
        p = sigmoid(total)
        slope, curve = y - p, p * (1 - p)
        node, features, bounds = np.zeros(len(x), int), [], []
        for level in range(depth):
            feature, cell = _split(codes, node, 2**level, slope, curve, ridge)
            features.append(feature)
            bounds.append(edges[cell, feature])
            node = 2 * node + (codes[rows, feature[node]] > cell[node])
        leaves = rate * np.bincount(node, slope, 2**depth) / (np.bincount(node, curve, 2**depth) + ridge)
        total += leaves[node]
        grown.append((np.concatenate(features), np.concatenate(bounds), leaves))
    return Forest(start, *map(np.array, zip(*grown)))
