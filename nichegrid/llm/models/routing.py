"""Spatial partitioning of unit vectors into shards, so that a query can prune shards outside its search radius.

The unit sphere is divided into Voronoi cells around centroids, and the cells are ordered so that similar ones are
adjacent. The ordered vectors are then split into equal-sized shards, so a dense cell spans several shards and sparse
cells share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nichegrid.llm.models.collision_index import EPSILON, l2_normalize

_ITERATIONS = 5


def fit_centroids(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run spherical k-means on shuffled unit vectors and return the centroids in greedy nearest-neighbour order."""
    centroids = np.unique(sample[:n_cells], axis=0)
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    similarity, order = centroids @ centroids.T, [0]
    while len(order) < len(centroids):
        similarity[:, order[-1]] = -np.inf
        order.append(similarity[order[-1]].argmax())
    return centroids[order]


def nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each unit vector's nearest centroid, and the angle to that centroid."""
    cosines = vectors @ centroids.T
    return cosines.argmax(axis=1), _cosines_to_angles(cosines.max(axis=1))


@dataclass(frozen=True)
class Router:
    """Routes queries to shards using per-cell statistics.

    ``sizes`` holds each cell's vector count over the full dataset, and ``spreads`` the maximum angle between any of
    those vectors and the cell's centroid.
    """

    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    shard_rows: int

    def shards_in_reach(
        self, queries: np.ndarray, min_cosines: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each unit query vector, yield the shards that may contain a match with at least its minimum similarity.

        A NaN in ``min_cosines`` selects all shards. By the triangle inequality no other shard can contain a match, so
        pruning them does not reduce recall.
        """
        min_angles = _cosines_to_angles(queries @ self.centres.T) - self.spreads
        end_offsets = np.cumsum(self.sizes)
        first_shards = (end_offsets - self.sizes) // self.shard_rows
        last_shards = (end_offsets - 1) // self.shard_rows
        for in_range in (
            min_angles
            <= _cosines_to_angles(np.fmax(min_cosines, -1))[:, None] + EPSILON
        ) & (self.sizes > 0):
            spans = (last_shards - first_shards + 1)[in_range]
            yield np.unique(
                np.repeat(last_shards[in_range] + 1 - np.cumsum(spans), spans)
                + np.arange(spans.sum())
            )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
