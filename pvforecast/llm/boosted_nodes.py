"""A small gradient-boosted tree classifier over binned features, for use inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: split feature and limit per inner node, value per leaf."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, features[at]] > limits[at])
            total += leaves[at - inner]
        return total


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
                      smoothing: float = 1.0) -> BoostedTrees:
    """Fit on labels 0 and 1 by second-order boosting of the logistic loss."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])])
    inner = 2**depth - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = (at - first) * BINS
            best = np.full((3, nodes), [[1e-6], [0], [BINS]])
            for f in range(x.shape[1]):
                g, h = (np.bincount(place + binned[f], v, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for v in (gradient, curvature))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing))[:, :-1]
                cut = gain.argmax(axis=1)
                most = gain[np.arange(nodes), cut]
                best = np.where(most > best[0], [most, np.full(nodes, f), cut], best)
            chosen, cut = best[1].astype(np.int64), best[2].astype(np.int64)
            split = cut < BINS
            features[t, first:first + nodes] = chosen
            limits[t, first:first + nodes] = np.where(split, cuts[np.minimum(cut, BINS - 2), chosen], np.inf)
            node = at - first
            at = 2 * at + 1 + (binned[chosen[node], np.arange(len(y))] > cut[node])
        g, h = (np.bincount(at - inner, v, inner + 1) for v in (gradient, curvature))
        leaves[t] = rate * g / (h + smoothing)
        score += leaves[t][at - inner]
    return BoostedTrees(features, limits, leaves, base)
