"""Gradient-boosted trees for binary classification, with isotonic calibration of their scores.

The trees take Newton steps on the logistic loss and use histogram-based split finding, following Friedman, "Greedy
Function Approximation" (2001) and Chen and Guestrin, "XGBoost" (2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_LEAF_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Tree:
    """A complete binary tree stored by level. A row goes right if its feature value exceeds the threshold."""

    levels: tuple[
        tuple[np.ndarray, np.ndarray], ...
    ]  # split feature and threshold for each node
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.zeros(len(features), np.int64)
        for feature, threshold in self.levels:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble. If either class is missing, no trees are grown and every margin is the prior log-odds."""
        prior = float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5)))
        trees = []
        if 0 < labels.sum() < len(labels):
            thresholds = np.array([_bin_thresholds(values) for values in features.T])
            binned = np.column_stack(
                [
                    np.searchsorted(*pair)
                    for pair in zip(thresholds, features.T, strict=True)
                ]
            )
            margins = np.full(len(labels), prior)
            for _ in range(n_trees):
                probs = sigmoid(margins)
                trees.append(
                    _grow_tree(
                        binned,
                        thresholds,
                        labels - probs,
                        probs * (1 - probs),
                        depth,
                        learning_rate,
                    )
                )
                margins += trees[-1].predict(features)
        return cls(prior, tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return sum(
            (tree.predict(features) for tree in self.trees),
            np.full(len(features), self.prior),
        )


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return thresholds midway between adjacent distinct values, padded with infinity (meaning no split)."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    thresholds = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1))
        .round()
        .astype(int)
    ]
    return np.pad(thresholds, (0, _NUM_BINS - len(thresholds)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray,
    thresholds: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    n_rows, n_features = binned.shape
    feature_bins = binned + np.arange(n_features) * _NUM_BINS
    weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    node, levels = np.zeros(n_rows, np.int64), []
    for level in range(depth):
        shape = (2**level, n_features, _NUM_BINS)
        hist_idx = (feature_bins + node[:, None] * n_features * _NUM_BINS).ravel()
        neg_grad, hess = (
            np.bincount(hist_idx, values, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for values in weights
        )
        scores = neg_grad**2 / (hess + _LEAF_L2_PENALTY) + (
            neg_grad[..., -1:] - neg_grad
        ) ** 2 / (hess[..., -1:] - hess + _LEAF_L2_PENALTY)
        feature, split_bin = np.divmod(
            scores.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        levels.append((feature, thresholds[feature, split_bin]))
        node = 2 * node + (binned[np.arange(n_rows), feature[node]] > split_bin[node])
    neg_grad, hess = (
        np.bincount(node, values, 2**depth) for values in (residuals, hessians)
    )
    return Tree(tuple(levels), learning_rate * neg_grad / (hess + _LEAF_L2_PENALTY))


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing map from margins to observed positive rates, linearly interpolated between block means."""

    margins: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibration:
        """Fit using the pool adjacent violators algorithm (PAVA). If the input is empty, every margin maps to 0."""
        distinct, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks: list[np.ndarray] = []
        for block in np.column_stack(
            [counts, np.bincount(inverse, labels), distinct * counts]
        ):
            while blocks and blocks[-1][1] / blocks[-1][0] >= block[1] / block[0]:
                block = block + blocks.pop()
            blocks.append(block)
        sizes, positives, margin_sums = np.array(blocks or [[1, 0, 0]]).T
        return cls(margin_sums / sizes, positives / sizes)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.rates)
