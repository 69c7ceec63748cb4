"""Align two segmentations of the same range by finding their shared boundaries and overlapping intervals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Intervals = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CoalescedIntervals:
    """Groups of overlapping intervals from two sequences, A and B.

    Group ``g`` contains the intervals of A in the slice ``a_bounds[g]:a_bounds[g + 1]``, and likewise for B. Link ``l``
    records that interval ``link_a[l]`` of A overlaps interval ``link_b[l]`` of B. Both link arrays are non-decreasing.
    """

    a_bounds: np.ndarray
    b_bounds: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def coalesce(a: Intervals, b: Intervals) -> CoalescedIntervals:
    """Group the overlapping intervals of two sequences, each given as (starts, ends).

    Both sequences must be sorted, contain only non-empty intervals and cover the same ranges.

    Sweeping in start order, an interval begins a new group if all earlier intervals have ended. Otherwise it starts
    inside the most recent interval of the other sequence, so each overlap is emitted exactly once. The cost of a group
    therefore depends on its number of intervals, not on the length it spans.
    """
    starts, ends = (np.concatenate(pair) for pair in zip(a, b, strict=True))
    is_b = np.arange(len(starts)) >= len(a[0])
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])

    b_running_count = np.cumsum(is_b[order])
    group_starts = np.flatnonzero(is_group_start)
    overlap_idx = np.flatnonzero(~is_group_start)
    b_offsets = b_running_count[group_starts]
    link_b = b_running_count[overlap_idx] - 1
    return CoalescedIntervals(
        np.append(group_starts - b_offsets, len(a[0])),
        np.append(b_offsets, len(b[0])),
        overlap_idx - link_b - 1,
        link_b,
    )
