"""Histogram gradient-boosted trees for a yes/no label, kept as flat arrays.

Trees are complete binary trees of one depth, stored level by level: the children of node i
are 2i+1 and 2i+2. A node that does not split sends every row left. Scoring a batch is then
``depth`` rounds of array lookups for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    depth: int
    feature: np.ndarray     # (trees, 2**depth - 1): column that a node looks at
    threshold: np.ndarray   # (trees, 2**depth - 1): rows above it go right
    value: np.ndarray       # (trees, 2**depth): what a leaf adds to the log-odds

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of ``x``."""
        odds = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            odds += value[node - len(feature)]
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -40, 40)))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
                      bins: int = 64, l2: float = 1.0, least_weight: float = 1.0) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss, choosing splits on per-feature histograms.

    Without rows, or with one label only, the model answers the smoothed share of label 1.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1.0)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if n == 0 or y.min() == y.max():
        return BoostedTrees(base, depth, feature[:0], threshold[:0], value[:0])

    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    slots = bins * width
    flat = binned + np.arange(width) * bins
    odds = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, hessian = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * slots + flat).ravel()
            g = np.bincount(at, np.repeat(gradient, width), count * slots).reshape(count, width, bins).cumsum(2)
            h = np.bincount(at, np.repeat(hessian, width), count * slots).reshape(count, width, bins).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (g_all - g)**2 / (h_all - h + l2) - g_all**2 / (h_all + l2)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in range(count):
                j, b = divmod(int(best[k]), bins)
                if gain[k, j, b] > 1e-9 and b < len(edges[j]):
                    feature[t, first + k], threshold[t, first + k] = j, edges[j][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = -rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, hessian, leaves) + l2)
        odds += value[t, leaf]
    return BoostedTrees(base, depth, feature, threshold, value)
