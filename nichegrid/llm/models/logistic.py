"""Logistic regression on sparse binary features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from nichegrid.llm.models.boosting import sigmoid

_NUM_ITERATIONS = 400


def fit_logistic(
    features: Sequence[Sequence[int]],
    labels: Sequence[bool],
    dimension: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the mean logistic loss with an L2 ``penalty`` on the weights.

    Each example is a list of distinct feature indices, treated as an L2-normalized binary vector. Class weights are
    balanced. Each feature is also scaled by its absolute log-count ratio between the classes (Wang and Manning,
    "Baselines and Bigrams", 2012), so that small training sets do not overfit to features common to both. The mean
    squared norm of the examples gives a Lipschitz bound on the gradient, which sets the step size for Nesterov's
    accelerated gradient descent.
    """
    row_nnz = np.array(list(map(len, features)), np.int64)
    is_positive = np.array(labels, bool)
    rows = np.repeat(np.arange(len(row_nnz)), row_nnz)
    columns = np.fromiter(chain.from_iterable(features), np.int64)
    pos_counts, neg_counts = (
        np.bincount(columns, mask[rows], dimension) + 1
        for mask in (is_positive, ~is_positive)
    )
    feature_scales = np.abs(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))
    )
    values = feature_scales[columns] / np.sqrt(row_nnz[rows])
    sample_weights = 0.5 / np.where(
        is_positive, is_positive.sum(), (~is_positive).sum()
    )
    lipschitz_bound = (sample_weights[rows] @ values**2 + 1) / 4 + penalty

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        margins = np.bincount(rows, params[columns] * values, len(row_nnz)) + params[-1]
        errors = sample_weights * (sigmoid(margins) - is_positive)
        return np.append(
            np.bincount(columns, errors[rows] * values, dimension)
            + penalty * params[:-1],
            errors.sum(),
        )

    current = previous = np.zeros(dimension + 1)
    for step in range(_NUM_ITERATIONS):
        lookahead = current + step / (step + 3) * (current - previous)
        previous = current
        current = lookahead - compute_gradient(lookahead) / lipschitz_bound
    return current[:-1] * feature_scales, float(current[-1])
