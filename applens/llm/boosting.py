"""Gradient-boosted trees for a yes/no label, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete trees of one depth as arrays with a row for each tree and a column for each node.

    The children of node k are 2k + 1 (value at most the cut) and 2k + 2. A node that isn't split has an infinite cut.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of the label for every row of `x`, all rows walking each tree together."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - inner]
        return total


def fit(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 32, least: float = 5.0
) -> Forest:
    """Fit trees to labels `y` (0 or 1) by the logistic loss.

    `monotone` has +1 for a feature with which the score may only rise, -1 for one with which it may only fall, and 0
    for the others. A split against its direction is not taken, and the midpoint of a taken one bounds all leaves
    below it. `least` is the smallest sum of second derivatives on either side of a split, and also shrinks the leaves.
    """
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(x.shape[1])]
    binned = np.column_stack([np.searchsorted(c, x[:, k], side="left") for k, c in enumerate(cuts)])
    share = np.clip(y.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    total, inner = np.full(len(y), base), 2**depth - 1
    feature, cut = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = y - p, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            low, high = bounds[k]
            best = (1e-6, None)
            for f, c in enumerate(cuts):
                g = np.bincount(binned[rows, f], gradient[rows], len(c) + 1).cumsum()
                h = np.bincount(binned[rows, f], curve[rows], len(c) + 1).cumsum()
                gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
                left, right = (np.clip(a / (b + least), low, high) for a, b in ((gl, hl), (gr, hr)))
                gain = gl * left - (hl + least) * left**2 / 2 + gr * right - (hr + least) * right**2 / 2 - g[-1] ** 2 / (h[-1] + least) / 2
                gain[(hl < least) | (hr < least) | (monotone[f] * (right - left) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    best = (gain.max(), (f, int(gain.argmax()), left[gain.argmax()], right[gain.argmax()]))
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            goes_right = np.zeros(len(rows), bool)
            if best[1]:
                f, at, left, right = best[1]
                feature[tree, k], cut[tree, k] = f, cuts[f][at]
                goes_right = binned[rows, f] > at
                middle = (left + right) / 2
                if monotone[f] > 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (low, middle), (middle, high)
                elif monotone[f] < 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (middle, high), (low, middle)
            node[rows] = 2 * k + 1 + goes_right
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, curve))
        limits = np.array([bounds[inner + k] for k in range(inner + 1)])
        leaf[tree] = rate * np.clip(g / (h + least), limits[:, 0], limits[:, 1])
        total += leaf[tree][node - inner]
    return Forest(feature, cut, leaf, base)
