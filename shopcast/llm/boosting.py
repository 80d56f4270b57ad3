"""Gradient-boosted trees for two classes, small enough to train in one task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: per tree, a feature and threshold for each inner node and a value for each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, depth = np.full(len(rows), self.start), int(np.log2(self.values.shape[1]))
        each = np.arange(len(rows))
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            out += values[node - len(features)]
        return out


def train_boosted_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.3,
                        bins: int = 32, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the logistic loss, each on the gradients that the earlier ones leave.

    Splits are searched over quantile bins of every feature.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    scores = np.full(len(rows), start)
    inner, each = (1 << depth) - 1, np.arange(len(rows))
    features = np.zeros((n_trees, inner), np.int64)
    thresholds, values = np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1))
    for tree in range(n_trees):
        p = 1 / (1 + np.exp(-scores))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            best = np.full(n, 1e-6)
            for f, own_cuts in enumerate(cuts):
                slot = (node - first) * (bins + 1) + binned[f]
                g = np.bincount(slot, gradient, n * (bins + 1)).reshape(n, -1)
                h = np.bincount(slot, weight, n * (bins + 1)).reshape(n, -1)
                left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g ** 2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty) \
                    - all_g ** 2 / (all_h + penalty)
                gain = gain[:, :len(own_cuts)]
                if not gain.size:
                    continue
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(n), at] > best)
                best[better] = gain[better, at[better]]
                features[tree, first + better], thresholds[tree, first + better] = f, own_cuts[at[better]]
            node = 2 * node + 1 + (rows[each, features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        scores += values[tree, leaf]
    return BoostedTrees(features, thresholds, values, start)
