"""Column generation solver for the cutting-stock problem.

Based on Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). Runtime depends on
the number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

# The linear program is solved until its objective is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 2_000
_TOLERANCE = 1e-7

# A pattern's bin count is rounded up if its fractional part is at least this value.
_ROUND_UP_THRESHOLD = 0.25


@dataclass(frozen=True)
class Pattern:
    """A packing pattern for one bin, and the number of bins that use it."""

    slots: dict[int, int]  # item size -> number of items of that size per bin
    bins: int


def solve_cutting_stock(
    histogram: dict[int, int], capacity: int, spare_bins: float = 0
) -> list[Pattern]:
    """Return patterns that pack exactly the items in ``histogram`` (size -> count) into a near-minimal number of bins.

    The LP solution is rounded down, fractional patterns are rounded up where the remaining demand allows, and the
    residual problem is solved again. Leftover items are packed with first-fit decreasing. Each LP solve may stop up to
    ``spare_bins`` above the optimum, which saves most of the runtime when there are many distinct sizes.
    """
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes.tolist()], np.int64)
    plan: list[Pattern] = []

    def add_pattern(column: np.ndarray, max_bins: float) -> None:
        used = column > 0
        if bins := int(min(max_bins, (demand[used] // column[used]).min())):
            demand[used] -= bins * column[used]
            plan.append(
                Pattern(
                    dict(zip(sizes[used].tolist(), column[used].tolist(), strict=True)),
                    bins,
                )
            )

    prev_plan_size = -1
    while demand.any() and len(plan) > prev_plan_size:
        sizes, demand, prev_plan_size = sizes[demand > 0], demand[demand > 0], len(plan)
        columns, bin_counts = solve_relaxation(sizes, demand, capacity, spare_bins)
        for column, bin_count in zip(columns, bin_counts, strict=True):
            add_pattern(column, bin_count)
        for index in np.argsort(-(bin_counts % 1), kind="stable"):
            add_pattern(
                columns[index], int(bin_counts[index] % 1 >= _ROUND_UP_THRESHOLD)
            )
    for column in _first_fit_decreasing(sizes, demand, capacity):
        add_pattern(column, np.inf)
    return plan


def plan_gap_splits(
    plan: list[Pattern], capacity: int, max_gap_ratio: float
) -> dict[int, tuple[int, float]]:
    """Choose items to split into slices that fill a plan's unused capacity.

    Returns a mapping of item size to (slice size, fraction of items to split). It is empty if the unused capacity is at
    most one bin plus ``max_gap_ratio`` of the total capacity.
    """
    item_counts = Counter()
    split_counts = Counter()
    slice_sizes = {}
    gaps = [
        (capacity - sum(size * count for size, count in pattern.slots.items()), pattern)
        for pattern in plan
    ]
    if (
        sum((gap - max_gap_ratio * capacity) * pattern.bins for gap, pattern in gaps)
        <= capacity
    ):
        return {}
    for gap, pattern in sorted(gaps, key=lambda entry: -entry[0] * entry[1].bins):
        item_counts.update(
            {size: count * pattern.bins for size, count in pattern.slots.items()}
        )
        size, count = max(pattern.slots.items())
        if max_gap_ratio * capacity < gap < size:
            # Splitting the largest items of one bin fills the gap in one other bin per slice.
            split_counts[size] += pattern.bins * count / (1 + count * (size // gap))
            slice_sizes.setdefault(size, gap)
    return {
        size: (gap, split_counts[size] / item_counts[size])
        for size, gap in slice_sizes.items()
    }


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, spare_bins: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (one per row) and their fractional bin counts.

    Uses the revised simplex method to meet ``demand`` with the fewest bins. It starts from one pattern per size plus
    those of a greedy packing. A knapsack subproblem over the dual prices then generates new patterns for as long as
    they can improve the objective.
    """
    columns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1.0 / (capacity // sizes))
    # Perturb the demands slightly to avoid stalling at degenerate vertices.
    bin_counts = basis_inverse @ (
        demand + 1e-5 * np.random.default_rng(0).random(len(sizes))
    )
    volume_bound = sizes @ demand / capacity
    candidates = greedy_patterns = np.array(
        _first_fit_decreasing(sizes, demand, capacity), np.float64
    )
    for _ in range(_MAX_PRICING_ROUNDS):
        norms = np.linalg.norm(candidates, axis=1)
        for _ in range(4 * len(sizes)):
            gains = (candidates @ basis_inverse.sum(axis=0) - 1) / norms
            if gains.max() <= _TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            columns[_pivot(basis_inverse, bin_counts, entering)] = entering
        prices = basis_inverse.sum(axis=0)
        candidates = np.vstack(
            [find_best_patterns(sizes, prices, capacity), greedy_patterns]
        )
        if bin_counts.sum() - spare_bins <= (1 + _OPTIMALITY_GAP) * max(
            volume_bound, bin_counts.sum() / (candidates @ prices).max()
        ):
            break
    return columns, bin_counts


def _pivot(
    basis_inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot a pattern into the basis and return its index. Updates ``basis_inverse`` and ``bin_counts`` in place."""
    direction = basis_inverse @ entering
    ratios = np.divide(
        bin_counts,
        direction,
        out=np.full(len(bin_counts), np.inf),
        where=direction > _TOLERANCE,
    )
    leaving = int(ratios.argmin())
    pivot_row = basis_inverse[leaving] / direction[leaving]
    basis_inverse -= np.outer(direction, pivot_row)
    np.maximum(bin_counts - ratios[leaving] * direction, 0, out=bin_counts)
    basis_inverse[leaving], bin_counts[leaving] = pivot_row, ratios[leaving]
    return leaving


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size (unbounded knapsack). ``sizes`` must be ascending."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes[0], capacity + 1):
        n_fitting = np.searchsorted(sizes, limit, side="right")
        values = prices[:n_fitting] + best_value[limit - sizes[:n_fitting]]
        item = values.argmax()
        if values[item] > 0:
            best_value[limit], best_pattern[limit] = (
                values[item],
                best_pattern[limit - sizes[item]],
            )
            best_pattern[limit, item] += 1
    return best_pattern[capacity - sizes] + np.eye(len(sizes))


def _first_fit_decreasing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Return the patterns of a greedy packing, applying each as many times as the remaining demand allows."""
    columns, demand = [], demand.copy()
    while demand.any():
        column = np.zeros_like(demand)
        free_capacity = capacity
        for index in np.flatnonzero(demand)[::-1]:
            if sizes[index] <= free_capacity:
                column[index] = min(demand[index], free_capacity // sizes[index])
                free_capacity -= column[index] * sizes[index]
        demand -= (demand[column > 0] // column[column > 0]).min() * column
        columns.append(column)
    return columns
