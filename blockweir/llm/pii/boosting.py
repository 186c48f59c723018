"""Gradient-boosted trees for binary classification, small enough to serialize with every task.

Scoring candidates in the task that found them avoids shuffling the corpus. Applying a model to a separate
candidate table would need a shuffle to join the predictions back to the texts.
"""

from dataclasses import dataclass

import numpy as np

from blockweir.llm.calibration import sigmoid

NUM_TREES = 80
TREE_DEPTH = 6
LEARNING_RATE = 0.3

_MAX_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree with a split feature and threshold per level and node. Values above the threshold go right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.zeros(len(features), int)
        for feature, threshold in self.levels:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


def log_odds(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's raw score for each row of ``features``."""
    return sum(tree.predict(features) for tree in trees)


def fit_trees(features: np.ndarray, labels: np.ndarray) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss, choosing each split from a gradient histogram."""
    bin_edges = np.array([_cuts(column) for column in features.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(NUM_TREES):
        probabilities = sigmoid(scores)
        trees.append(
            _fit_tree(
                bins,
                bin_edges,
                labels - probabilities,
                probabilities * (1 - probabilities),
            )
        )
        scores += trees[-1].predict(features)
    return trees


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return thresholds spaced evenly over the sorted distinct values, ending with the maximum."""
    distinct = np.unique(column)
    return distinct[np.linspace(0, len(distinct) - 1, _MAX_BINS).round().astype(int)]


def _fit_tree(
    bins: np.ndarray, bin_edges: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> Tree:
    rows, node, levels = np.arange(len(residuals)), np.zeros(len(residuals), int), []
    for depth in range(TREE_DEPTH):
        histogram_indices = node * _MAX_BINS + bins
        left_residual, left_hessian = (
            np.stack(
                [
                    np.bincount(indices, values, 2**depth * _MAX_BINS).reshape(
                        -1, _MAX_BINS
                    )
                    for indices in histogram_indices
                ],
                1,
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        right_residual = left_residual[..., -1:] - left_residual
        right_hessian = left_hessian[..., -1:] - left_hessian
        gains = left_residual**2 / (
            left_hessian + _L2_PENALTY
        ) + right_residual**2 / (right_hessian + _L2_PENALTY)
        feature, split_bin = np.divmod(gains.reshape(2**depth, -1).argmax(1), _MAX_BINS)
        levels.append((feature, bin_edges[feature, split_bin]))
        node = 2 * node + (bins[feature[node], rows] > split_bin[node])
    leaf_residual, leaf_hessian = (
        np.bincount(node, values, 2**TREE_DEPTH) for values in (residuals, hessians)
    )
    return Tree(levels, LEARNING_RATE * leaf_residual / (leaf_hessian + _L2_PENALTY))
