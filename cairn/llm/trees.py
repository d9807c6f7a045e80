"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Every tree is complete: node ``i`` has the children ``2i + 1`` and ``2i + 2``,
so a whole batch descends one level per array operation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    prior: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # a row goes right where its feature is greater
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, each = np.full(len(rows), self.prior), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: Sequence[int],
    *,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 1.0,
    least: float = 5.0,
) -> Trees:
    """Fit by logistic loss on binned features.

    ``monotone`` has 1 where the score may only rise with a feature, -1 where it
    may only fall and 0 where it is free. A split that breaks its constraint is
    not taken, and both sides keep to their half of the range from then on.
    ``least`` is the least sum of second derivatives on a side of a split.
    """
    n, width = rows.shape
    share = np.clip(labels.mean() if n else 0.5, 1e-4, 1 - 1e-4)
    prior = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if n else np.zeros(1) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], axis=1)
    inner, total = 2**depth - 1, np.full(n, prior)
    model = Trees(prior, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node, value = np.zeros(n, np.int64), np.zeros(2 * inner + 1)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        value[0] = slope.sum() / (curve.sum() + ridge)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            chosen: list[tuple | None] = [None] * count
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(cell, curve, count * bins).reshape(count, bins).cumsum(1)
                left, left_h = g[:, :-1], h[:, :-1]
                right, right_h = g[:, -1:] - left, h[:, -1:] - left_h
                bounds = low[first : first + count, None], high[first : first + count, None]
                a = np.clip(left / (left_h + ridge), *bounds)
                b = np.clip(right / (right_h + ridge), *bounds)
                whole = value[first : first + count, None]
                gain = sum(
                    2 * s * v - (c + ridge) * v * v
                    for s, c, v in ((left, left_h, a), (right, right_h, b), (-g[:, -1:], -h[:, -1:] - 2 * ridge, whole))
                )
                gain[(left_h < least) | (right_h < least) | (monotone[f] * (b - a) < 0)] = -np.inf
                cut = gain.argmax(1)
                for i in np.flatnonzero(gain[np.arange(count), cut] > best):
                    best[i] = gain[i, cut[i]]
                    chosen[i] = f, int(cut[i]), a[i, cut[i]], b[i, cut[i]]
            for i, split in enumerate(chosen, first):
                one, two = 2 * i + 1, 2 * i + 2
                low[[one, two]], high[[one, two]], value[[one, two]] = low[i], high[i], value[i]
                if split and split[1] < len(edges[split[0]]):
                    f, cut, value[one], value[two] = split
                    model.feature[t, i], model.threshold[t, i] = f, edges[f][cut]
                    middle = (value[one] + value[two]) / 2
                    if monotone[f] > 0:
                        high[one] = low[two] = middle
                    elif monotone[f] < 0:
                        low[one] = high[two] = middle
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t][node]] > model.threshold[t][node])
        model.leaf[t] = rate * value[inner:]
        total += model.leaf[t][node - inner]
    return model
