"""Small gradient-boosted trees for a bounded table of features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth, each a heap of (feature, threshold) splits and leaves."""

    base: float
    features: np.ndarray  # trees x splits
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), int)
            for _ in range((len(leaves) - 1).bit_length()):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(thresholds)]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32
) -> BoostedTrees:
    """Second-order boosting of the logistic loss over quantile thresholds.

    A row counts as often as its weight says.
    """
    weights = np.ones(len(y)) if weights is None else weights
    cuts = [v if len(v := np.unique(column)) <= bins else np.unique(np.quantile(column, np.linspace(0, 1, bins))) for column in x.T]
    splits, share = 2**depth - 1, np.clip(np.average(y, weights=weights), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    total, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = weights * (y - p), weights * p * (1 - p)
        features, thresholds, leaves = np.zeros(splits, int), np.full(splits, np.inf), np.zeros(splits + 1)
        node = np.zeros(len(y), int)
        for at in range(splits):
            rows = np.flatnonzero(node == at)
            if len(rows):
                features[at], thresholds[at] = _best_split(x[rows], gradient[rows], hessian[rows], cuts)
                node[rows] = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
        for leaf in range(splits + 1):
            rows = node == splits + leaf
            leaves[leaf] = rate * gradient[rows].sum() / (hessian[rows].sum() + 1.0)
        total += leaves[node - splits]
        grown.append((features, thresholds, leaves))
    return BoostedTrees(base, *(np.array(part) for part in zip(*grown, strict=True)))


def _best_split(x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
    """Feature and threshold of highest gain; an infinite threshold splits nothing."""
    best, g_all, h_all = (1e-6, 0, np.inf), gradient.sum(), hessian.sum()
    for feature, thresholds in enumerate(cuts):
        bins = np.searchsorted(thresholds, x[:, feature], side="left")
        g = np.cumsum(np.bincount(bins, gradient, len(thresholds) + 1))[:-1]
        h = np.cumsum(np.bincount(bins, hessian, len(thresholds) + 1))[:-1]
        gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
        i = int(gain.argmax())
        if gain[i] > best[0]:
            best = (float(gain[i]), feature, float(thresholds[i]))
    return best[1], best[2]
