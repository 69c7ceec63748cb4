"""Decision lists of threshold rules, learned by sequential covering.

Based on Cohen, "Fast Effective Rule Induction" (1995): each rule is grown on two thirds of the examples by information
gain and pruned on the remaining third. The examples it covers are then removed before the next rule is learned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def learn_rules(
    statistics: Statistics,
    labels: np.ndarray,
    min_precision: float,
    max_rules: int,
    max_conditions: int,
) -> list[Rule]:
    """Learn conjunctive rules that match the positive examples. The examples must be shuffled.

    Learning stops at the first rule whose precision is below ``min_precision``, or whose true positives number fewer
    than two or fewer than 0.1% of all examples.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    while len(rules) < max_rules:
        holdout = _holdout_mask(remaining & labels) | _holdout_mask(remaining & ~labels)
        unpruned_rule = _grow_rule(
            statistics, labels, remaining & ~holdout, max_conditions
        )
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, statistics, labels, holdout)
        covered = _coverage_mask(rule, statistics, remaining)
        if labels[covered].sum() < max(
            2, len(labels) / 1000, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _coverage_mask(rule: Rule, statistics: Statistics, mask: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(statistics) for condition in rule)]
    )


def _grow_rule(
    statistics: Statistics, labels: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no negative examples."""
    rule: Rule = ()
    while len(rule) < max_conditions and 0 < labels[mask].sum() < mask.sum():
        splits = [
            _find_best_split(name, values[mask], labels[mask], above)
            for name, values in statistics.items()
            if np.ptp(values[mask]) > 0
            for above in (True, False)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(statistics)
    return rule


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition]:
    """Return (gain, margin, condition) for the split with the highest FOIL gain.

    The margin is the normalized gap between the values on either side of the threshold, and is used to break ties.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    true_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    if above:
        true_positives = labels.sum() - true_positives
        n_covered = len(labels) - n_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / labels.mean()
    )
    best_idx = gains.argmax()
    low, high = distinct[best_idx : best_idx + 2]
    return (
        gains[best_idx],
        (high - low) / (values[~labels].std() + 1e-9),
        Condition(name, above, float(low + high) / 2),
    )


def _prune_rule(
    rule: Rule, statistics: Statistics, labels: np.ndarray, holdout: np.ndarray
) -> Rule:
    """Return the rule prefix that scores best on the holdout set, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = labels[_coverage_mask(prefix, statistics, holdout)]
        return (covered_labels.sum() - (~covered_labels).sum()) / (
            len(covered_labels) + 2
        )

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
