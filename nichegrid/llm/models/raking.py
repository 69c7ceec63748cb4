"""Iterative proportional fitting (raking) of sampling probabilities, capped at 1.

Based on Deming and Stephan, "On a Least Squares Adjustment of a Sampled Frequency Table" (1940), with the bound from
Deville and Särndal, "Calibration Estimators in Survey Sampling" (1992).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Maximum total deviation of all levels from their targets, as a fraction of the sample's tokens.
TOLERANCE = 1e-4

MAX_SWEEPS = 2_000
LOG_LIMIT = 50.0


def allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping levels at ``available`` and redistributing the rest."""
    targets = np.zeros(len(weights))
    is_active = (weights > 0) & (available > 0)
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        if not (exhausted := targets > available).any():
            break
        targets[exhausted], is_active = available[exhausted], is_active & ~exhausted
    return targets


def run_sweeps(
    scale_fn: Callable[[int], float], n_dimensions: int, max_error: float
) -> None:
    """Call ``scale_fn`` on each dimension until the total error, or its change per sweep, is at most ``max_error``.

    Then do the same for dimension ``n_dimensions`` alone. This index refers to the first dimension again, with separate
    factors applied on top of the fitted probabilities, so its targets are met even if other dimensions conflict.
    """
    for dimensions in (range(n_dimensions)[::-1], [n_dimensions]):
        prev_error = np.inf
        for _ in range(MAX_SWEEPS):
            error = sum(map(scale_fn, dimensions))
            if error <= max_error or abs(prev_error - error) <= max_error:
                break
            prev_error = error


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    budget: float,
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Return per-cell sampling probabilities whose expected token counts match the target marginals.

    ``levels`` gives each cell's level along each dimension, and ``weights`` the target weight of each level. A cell's
    probability is the product of its levels' factors, capped at 1. Each step scales the factors of one dimension
    towards their targets: any shortfall is spread over the cells still below the cap, and a level whose target requires
    all its tokens is saturated immediately. If targets conflict, the result is a compromise that meets those of the
    first dimension.
    """
    is_included = np.all(
        [weight[level] > 0 for level, weight in zip(levels, weights, strict=True)],
        axis=0,
    )
    tokens, n_dims = tokens * is_included, len(levels)
    available = [
        np.bincount(level, tokens, len(weight))
        for level, weight in zip(levels, weights, strict=True)
    ]
    targets = [
        allocate_budget(weight, sizes, budget)
        for weight, sizes in zip(weights, available, strict=True)
    ]
    log_factors = [np.zeros(len(weights[i % n_dims])) for i in range(n_dims + 1)]

    def compute_probabilities() -> np.ndarray:
        log_probs = sum(log_factors[i][levels[i]] for i in range(n_dims))
        return np.exp(
            np.minimum(np.minimum(log_probs, 0) + log_factors[n_dims][levels[0]], 0)
        )

    def scale_dimension(i: int) -> float:
        probs = compute_probabilities()
        target = targets[i % n_dims]
        expected, uncapped = (
            np.bincount(levels[i % n_dims], tokens * probs * mask, len(target))
            for mask in (1, probs < 1)
        )
        adjustable = np.where(target > expected, uncapped, expected)
        growth = np.divide(
            target - expected,
            adjustable,
            out=np.zeros(len(target)),
            where=(target > 0) & (adjustable > 0),
        )
        updated = np.clip(log_factors[i] + np.log1p(growth), -LOG_LIMIT, LOG_LIMIT)
        log_factors[i] = np.where(
            target >= available[i % n_dims], n_dims * LOG_LIMIT, updated
        )
        return np.abs(target - expected).sum()

    run_sweeps(scale_dimension, n_dims, tolerance * budget)
    return compute_probabilities() * is_included
