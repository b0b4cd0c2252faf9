"""Gradient-boosted trees with monotonic constraints, scored as flat numpy arrays.

Trees are grown on a bounded sample of binned features. Fitted, all trees lie end to end in a few
arrays of nodes, so a batch of rows walks a tree with one array lookup per level.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Nodes of all trees. A leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray  # rows with a value up to this go left
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return total


@dataclass
class _Nodes:
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def leaf(self, value: float) -> int:
        at = len(self.value)
        for column, v in zip((self.feature, self.threshold, self.left, self.right, self.value),
                             (0, 0.0, at, at, value), strict=True):
            column.append(v)
        return at


def fit_forest(
    x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 4,
    rate: float = 0.2, smallest: float = 1.0, ridge: float = 1.0,
) -> Forest:
    """Fit 0/1 labels ``y`` with the logistic loss.

    ``signs`` has one number per feature: 1 if the score may only rise with the feature, -1 if it
    may only fall, 0 if it is free. ``smallest`` is the least curvature (about four rows of
    unsure score each) on either side of a split.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes, roots, margin = _Nodes(), [], np.full(len(y), base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else [] for c in x.T]
    binned = np.stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T, strict=True)], axis=1)
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-margin))
        g, h = y - p, p * (1 - p)
        step = np.zeros(len(y))

        def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
            value = float(np.clip(g[rows].sum() / (h[rows].sum() + ridge), low, high))
            at = nodes.leaf(rate * value)
            split = _best_split(binned[rows], g[rows], h[rows], signs, smallest, ridge, low, high) if level else None
            if split is None:
                step[rows] = rate * value
                return at
            f, cut, left_value, right_value = split
            # On a constrained feature neither side may ever cross the middle.
            middle = (left_value + right_value) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
            goes_left = binned[rows, f] <= cut
            nodes.feature[at], nodes.threshold[at] = f, float(cuts[f][cut])
            nodes.left[at] = grow(rows[goes_left], level - 1, *bounds[int(signs[f])][0])
            nodes.right[at] = grow(rows[~goes_left], level - 1, *bounds[int(signs[f])][1])
            return at

        roots.append(grow(np.arange(len(y)), depth, -np.inf, np.inf))
        margin += step
    to = lambda v, kind: np.array(v, kind)
    return Forest(to(nodes.feature, int), to(nodes.threshold, float), to(nodes.left, int),
                  to(nodes.right, int), to(nodes.value, float), to(roots, int), depth, base)


def _best_split(binned, g, h, signs, smallest, ridge, low, high):
    """The (feature, bin, left value, right value) with the largest gain that keeps the order
    the feature's sign asks for; None if nothing is gained."""
    best, found = 1e-6, None
    score = lambda gs, hs, v: 2 * gs * v - (hs + ridge) * v * v
    for f, sign in enumerate(signs):
        gl = np.cumsum(np.bincount(binned[:, f], g, BINS))[:-1]
        hl = np.cumsum(np.bincount(binned[:, f], h, BINS))[:-1]
        gr, hr = g.sum() - gl, h.sum() - hl
        left, right = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
        whole = np.clip(g.sum() / (h.sum() + ridge), low, high)
        gain = score(gl, hl, left) + score(gr, hr, right) - score(g.sum(), h.sum(), whole)
        gain[(hl < smallest) | (hr < smallest) | (sign * (right - left) < 0)] = 0
        if (cut := int(np.argmax(gain))) is not None and gain[cut] > best:
            best, found = gain[cut], (f, cut, float(left[cut]), float(right[cut]))
    return found
