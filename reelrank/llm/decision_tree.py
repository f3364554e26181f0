"""A binary decision tree for small labelled datasets, stored as arrays for vectorized batch prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A split is pruned unless it reduces the error count by more than this.
_ERRORS_PER_SPLIT = 2


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimize Gini impurity, or None if no split reduces it."""
    n_rows, positives = len(labels), labels.sum()
    if n_rows < 2 * min_leaf or positives in (0, n_rows):
        return None
    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    left_positives = np.cumsum(labels[order], axis=0)[:-1]
    n_right = n_rows - n_left
    right_positives = positives - left_positives
    impurity = left_positives * (1 - left_positives / n_left) + right_positives * (
        1 - right_positives / n_right
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)] = (
        np.inf
    )
    feature, row = np.unravel_index(impurity.T.argmin(), impurity.T.shape)
    if impurity[row, feature] >= positives * (1 - positives / n_rows):
        return None
    return int(feature), float(values[row : row + 2, feature].mean())


@dataclass(frozen=True)
class DecisionTree:
    """Node ``i`` routes a row to ``left[i]``, or to ``left[i] + 1`` if its ``feature[i]`` exceeds ``threshold[i]``.

    Leaf nodes point to themselves.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    label: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
    ) -> DecisionTree:
        """Grow a tree greedily. Ties go to the lowest feature index, and a balanced leaf predicts positive."""
        nodes, queue = [], [(np.arange(len(labels)), 0)]
        for rows, depth in queue:
            label = 2 * labels[rows].sum() >= len(rows)
            if depth < max_depth and (
                split := _find_best_split(features[rows], labels[rows], min_leaf)
            ):
                nodes.append((*split, len(queue), label))
                is_right = features[rows, split[0]] > split[1]
                queue += [(rows[~is_right], depth + 1), (rows[is_right], depth + 1)]
            else:
                nodes.append((0, np.inf, len(nodes), label))
        return cls(*map(np.array, zip(*nodes)))

    def pruned(self, features: np.ndarray, labels: np.ndarray) -> DecisionTree:
        """Return the tree after reduced-error pruning on held-out rows (Quinlan, 1987)."""
        node_rows = {0: np.arange(len(labels))}
        internal_nodes = np.flatnonzero(np.isfinite(self.threshold))
        for node in internal_nodes:
            is_right = (
                features[node_rows[node], self.feature[node]] > self.threshold[node]
            )
            node_rows[self.left[node]], node_rows[self.left[node] + 1] = (
                node_rows[node][~is_right],
                node_rows[node][is_right],
            )
        errors = np.array(
            [
                (labels[node_rows[node]] != label).sum()
                for node, label in enumerate(self.label)
            ]
        )
        threshold = self.threshold.copy()
        left = self.left.copy()
        for node in internal_nodes[::-1]:
            if (
                subtree_cost := errors[left[node] : left[node] + 2].sum()
                + _ERRORS_PER_SPLIT
            ) < errors[node]:
                errors[node] = subtree_cost
            else:
                threshold[node], left[node] = np.inf, node
        return DecisionTree(self.feature, threshold, left, self.label)

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), np.int64)
        while (self.left[nodes] != nodes).any():
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.label[nodes]
