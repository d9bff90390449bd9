"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_GAIN = 0.05


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Split:
    """An internal tree node. Each child is another split or a leaf value in log odds."""

    feature: int
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float,
        subsample: float,
    ) -> "BoostedTrees":
        """Fit with Newton boosting on the logistic loss, subsampling rows and features per tree."""
        rng = np.random.default_rng(0)
        n_rows, n_features = features.shape
        margins, trees = np.zeros(n_rows), []
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            feature_indices = rng.permutation(n_features)[
                : max(1, round(subsample * n_features))
            ]
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            builder = _TreeBuilder(
                features, feature_indices, residuals, hessians, learning_rate
            )
            trees.append(
                builder.grow(np.flatnonzero(rng.random(n_rows) < subsample), depth)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )


@dataclass(frozen=True)
class _TreeBuilder:
    features: np.ndarray
    offered: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray
    learning_rate: float

    def grow(self, row_indices: np.ndarray, depth: int) -> Split | float:
        if depth and len(row_indices) > 1:
            gain, feature, threshold = max(
                self._best_cut(row_indices, candidate) for candidate in self.offered
            )
            if gain > _MIN_GAIN:
                is_above = self.features[row_indices, feature] > threshold
                children = (
                    self.grow(subset, depth - 1)
                    for subset in (row_indices[~is_above], row_indices[is_above])
                )
                return Split(feature, threshold, *children)
        newton_step = self.residuals[row_indices].sum() / (
            self.curvatures[row_indices].sum() + _L2_PENALTY
        )
        return float(self.learning_rate * newton_step)

    def _best_cut(
        self, row_indices: np.ndarray, feature: int
    ) -> tuple[float, int, float]:
        sorted_indices = row_indices[
            np.argsort(self.features[row_indices, feature], kind="stable")
        ]
        values = self.features[sorted_indices, feature]
        cum_residual = self.residuals[sorted_indices].cumsum()
        cum_hessian = self.curvatures[sorted_indices].cumsum()
        left_scores = cum_residual**2 / (cum_hessian + _L2_PENALTY)
        right_scores = (cum_residual[-1] - cum_residual) ** 2 / (
            cum_hessian[-1] - cum_hessian + _L2_PENALTY
        )
        gains = np.where(
            values[:-1] < values[1:],
            (left_scores + right_scores)[:-1] - left_scores[-1],
            0,
        )
        best_index = gains.argmax()
        return (
            float(gains[best_index]),
            int(feature),
            float(values[best_index : best_index + 2].mean()),
        )


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(node, float):
        return node
    is_above = features[:, node.feature] > node.threshold
    return np.where(
        is_above,
        _predict_tree(node.above, features),
        _predict_tree(node.at_most, features),
    )
