"""Gradient-boosted trees for yes-or-no labels, on a bounded number of rows.

Features are cut into quantile bins.  Each tree is grown level by level to a fixed
depth on the slope and curvature of the logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from caskflow.llm.labelled import sigmoid

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: a feature and a threshold per inner node, a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def tree_values(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """What one tree adds to the log-odds of each row."""
        at, every, inner = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), self.feature.shape[1]
        for _ in range(inner.bit_length()):
            at = 2 * at + 1 + (rows[every, self.feature[tree][at]] > self.threshold[tree][at])
        return self.leaf[tree][at - inner]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.start + sum(self.tree_values(tree, rows) for tree in range(len(self.leaf)))


def fit_trees(rows: np.ndarray, label: np.ndarray, trees: int = 100, depth: int = 5,
              rate: float = 0.2, share: float = 0.4) -> BoostedTrees:
    """Learn from feature rows and labels 0 and 1.

    Each tree sees a ``share`` of the rows and half of the features, drawn alike in
    every run.  Ties between splits go to the first feature and bin."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(rows.shape[1])])
    chance = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees(np.zeros((trees, 2 ** depth - 1), dtype=np.int64), np.zeros((trees, 2 ** depth - 1)),
                         np.zeros((trees, 2 ** depth)), float(np.log(chance / (1 - chance))))
    total, draw = np.full(len(rows), model.start), np.random.default_rng(3)
    for tree in range(trees):
        seen = np.sort(draw.permutation(len(rows))[:max(1, int(share * len(rows)))])
        features = np.sort(draw.permutation(len(bins))[:max(1, len(bins) // 2)])
        own, every = bins[np.ix_(features, seen)], np.arange(len(seen))
        chance = sigmoid(total[seen])
        slope, curve = label[seen] - chance, chance * (1 - chance) + 1e-6
        at = np.zeros(len(seen), dtype=np.int64)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            gain = np.empty((len(own), nodes, BINS))
            for f, column in enumerate(own):
                key = (at - first) * BINS + column
                g, h = (np.bincount(key, w, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
                        for w in (slope, curve))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain[f] = np.where((h > 1) & (rest_h > 1), g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1), -1)
            feature, cut = np.divmod(gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1), BINS)
            model.feature[tree, first:first + nodes] = features[feature]
            model.threshold[tree, first:first + nodes] = np.where(
                cut < BINS - 1, edges[np.minimum(cut, BINS - 2), features[feature]], np.inf)
            node = at - first
            at = 2 * at + 1 + (own[feature[node], every] > cut[node])
        leaf = at - (2 ** depth - 1)
        g, h = (np.bincount(leaf, w, 2 ** depth) for w in (slope, curve))
        model.leaf[tree] = rate * g / (h + 1)
        total += model.tree_values(tree, rows)
    return model
