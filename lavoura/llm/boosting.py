"""Gradient-boosted trees in numpy: complete trees in flat arrays, with monotonic features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees. Node i of a tree has the children 2i + 1 and 2i + 2; leaves hold values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 64, damping: float = 5.0) -> Trees:
    """Trees for the logistic loss of labels y (0 or 1).

    monotonic has +1 for a feature whose growth never lowers the score, -1 for one whose growth never raises it, else 0. A
    split on such a feature must order its children so, and the values below either child stay on their side of
    the middle between them. Without both labels the score is their mean.
    """
    mean = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    inner = 2**depth - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(mean / (1 - mean))))
    if not len(y) or y.min() == y.max():
        return out
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T, strict=True)], 1)
    total = np.full(len(y), out.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), np.int64), np.full(2 * inner + 1, -4.0), np.full(2 * inner + 1, 4.0)
        best_value = lambda g, h, k: np.clip(g / (h + damping), low[k], high[k])
        for k in range(inner):
            rows = np.flatnonzero(node == k)
            g, h = slope[rows].sum(), curve[rows].sum()
            gain_of = lambda g, h, v: 2 * g * v - (h + damping) * v * v
            best = (gain_of(g, h, best_value(g, h, k)) + 1e-6, None)
            for f, cut in enumerate(cuts):
                gl = np.cumsum(np.bincount(binned[rows, f], slope[rows], len(cut) + 1))[:-1]
                hl = np.cumsum(np.bincount(binned[rows, f], curve[rows], len(cut) + 1))[:-1]
                left, right = best_value(gl, hl, k), best_value(g - gl, h - hl, k)
                gain = np.where(monotonic[f] * (right - left) >= 0, gain_of(gl, hl, left) + gain_of(g - gl, h - hl, right), -np.inf)
                if len(gain) and gain.max() > best[0]:
                    j = int(gain.argmax())
                    best = (gain[j], (f, j, (left[j] + right[j]) / 2))
            a, b = 2 * k + 1, 2 * k + 2
            low[[a, b]], high[[a, b]] = low[k], high[k]
            if best[1] is None:
                node[rows] = a
                continue
            f, j, middle = best[1]
            out.feature[t, k], out.threshold[t, k] = f, cuts[f][j]
            if monotonic[f]:
                (high if monotonic[f] > 0 else low)[a] = middle
                (low if monotonic[f] > 0 else high)[b] = middle
            node[rows] = a + (x[rows, f] > cuts[f][j])
        for leaf in range(inner, 2 * inner + 1):
            rows = node == leaf
            out.value[t, leaf - inner] = rate * best_value(slope[rows].sum(), curve[rows].sum(), leaf)
        total += out.value[t][node - inner]
    return out
