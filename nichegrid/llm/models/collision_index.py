"""Collision-counting LSH index for batched approximate nearest neighbour search over one shard of vectors.

Each hash function is a single random projection. Based on Gan et al., "Locality-Sensitive Hashing Scheme Based on
Dynamic Collision Counting" (2012) and Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest
Neighbor Search" (2015).
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Maximum Euclidean distance between two unit vectors.
_MAX_DISTANCE = 2.0

# Tolerance for floating-point error in distances derived from cosine similarity.
EPSILON = 1e-6

_NUM_SEGMENTS = 128
_WORDS_PER_BATCH = 16_384
_VALUES_PER_CHECK = 65_536


@dataclass(frozen=True)
class LshConfig:
    """Index and search parameters for a shard. Distances are measured between L2-normalized vectors.

    At search radius R, a vector collides with the query under a projection if their projected values are within R of
    each other. The collision threshold is set so that a vector at distance R reaches it with probability at least
    ``recall``; closer vectors are more likely to. R starts at ``first_radius`` and grows by a factor of at most
    ``growth`` per step.
    """

    projections: int = 128
    recall: float = 0.95
    first_radius: float = 0.3
    growth: float = 1.5
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = math.erf(1 / math.sqrt(2))
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return max(
            1,
            math.floor(
                self.projections * collision_prob
                - NormalDist().inv_cdf(self.recall) * stddev
            ),
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Return random projection directions, scaled so that a projected unit vector has unit variance.

        Directions are drawn as orthogonal bases to reduce the variance of the collision counts.
        """
        rng = np.random.default_rng(self.seed)
        per_basis = min(dimension, self.projections)
        samples = rng.standard_normal(
            (math.ceil(self.projections / per_basis), dimension, per_basis)
        )
        return np.concatenate(np.linalg.qr(samples).Q.transpose(0, 2, 1))[
            : self.projections
        ] * math.sqrt(dimension)


class Matches(NamedTuple):
    """Pairs of (query index, vector id) with their exact cosine similarities."""

    queries: np.ndarray
    ids: np.ndarray
    cosines: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Matches]) -> Matches:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, selector: np.ndarray) -> Matches:
        return Matches(*(values[selector] for values in self))

    def best(self, k: int) -> Matches:
        """Return the top ``k`` matches per query, in rank order.

        Each query's matches are deduplicated by id, keeping the highest similarity. Ties go to the smaller id.
        """
        ranked = self.take(np.lexsort((self.ids, -self.cosines, self.queries)))
        id_codes = np.unique(ranked.ids, return_inverse=True)[1]
        ranked = ranked.take(
            np.sort(
                np.unique(ranked.queries * len(id_codes) + id_codes, return_index=True)[
                    1
                ]
            )
        )
        return ranked.take(ranked.ranks() < k)

    def ranks(self) -> np.ndarray:
        return np.arange(len(self.queries)) - np.searchsorted(
            self.queries, self.queries
        )


class CollisionIndex:
    """An LSH index with one sorted array per projection. The arrays are offset into disjoint ranges and concatenated.

    Each array is split into segments, with a prefix bitmap of the vectors before each segment boundary. A query window,
    expanded to segment boundaries, is then the difference of two bitmaps, and collisions are counted for 64 vectors per
    machine word. ``verified`` counts the exact cosine similarities computed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig) -> None:
        self._ids = ids
        self._vectors = _rescale(vectors)
        self._hashing = config
        self.verified = 0
        self._norms = _norms(self._vectors)
        self._directions = config.directions(vectors.shape[1])
        # A window of this radius covers a whole array. The offsets keep it from overlapping the next array's range.
        self._widest = _MAX_DISTANCE * math.sqrt(vectors.shape[1]) + 1
        self._origins = np.arange(config.projections)[:, None] * 4 * self._widest

        segment_ids = np.arange(len(ids)) // math.ceil(len(ids) / _NUM_SEGMENTS)
        starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
        self._before = np.zeros(
            (config.projections, len(starts) + 1, math.ceil(len(ids) / 64)), "<u8"
        )
        segment_bounds = []
        for projected, bitmaps in zip(
            self._images_of(self._vectors), self._before, strict=True
        ):
            rows = np.argsort(projected)
            segment_bounds.append(
                [projected[rows[starts]], projected[rows[np.roll(starts, -1) - 1]]]
            )
            words = (segment_ids + 1) * bitmaps.shape[1] + (rows >> 6)
            bits = 1 << (rows & 63).astype(np.uint64)
            np.add.at(bitmaps.ravel(), words, bits)
            np.cumsum(bitmaps, axis=0, out=bitmaps)
        self._lowest, self._highest = np.concatenate(segment_bounds, axis=1)

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_cosines: np.ndarray | None = None,
    ) -> Matches:
        """Return the top ``k`` verified matches per query, excluding vectors with the query's own id.

        ``min_cosines`` holds each query's k-th best similarity from other shards, or NaN if unknown. A query with such
        a bound is searched only at the corresponding radius.
        """
        min_cosines = (
            np.full(len(queries), np.nan) if min_cosines is None else min_cosines
        )
        results = []
        batch_size = math.ceil(_WORDS_PER_BATCH / self._before.shape[2])
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            matches = self._search(
                query_ids[batch],
                _rescale(queries[batch]),
                k,
                np.fmax(min_cosines[batch], -np.inf),
            )
            results.append(matches._replace(queries=matches.queries + start))
        return Matches.joined(results)

    def _search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_cosines: np.ndarray,
    ) -> Matches:
        """Expand the query windows (virtual rehashing) until ``k`` matches lie within the search radius."""
        centres = self._images_of(queries)
        active = np.arange(len(queries))
        results = []
        radii = np.where(
            np.isfinite(min_cosines), distance(min_cosines), self._hashing.first_radius
        )
        seen = np.zeros((len(queries), self._before.shape[2]), self._before.dtype)
        while len(active):
            candidates = (
                self._frequent(centres[:, active], radii[active] + EPSILON)
                & ~seen[active]
            )
            seen[active] |= candidates
            set_bits = np.flatnonzero(
                np.unpackbits(candidates.view(np.uint8), bitorder="little").view(bool)
            )
            active_idx, rows = np.divmod(set_bits, 64 * candidates.shape[1])
            scored = Matches(
                active[active_idx],
                self._ids[rows],
                self._cosines(queries, active[active_idx], rows),
            )
            is_eligible = (scored.ids != query_ids[scored.queries]) & (
                scored.cosines >= min_cosines[scored.queries]
            )
            top_k = Matches.joined([*results, scored.take(is_eligible)]).best(k)
            kth = top_k.take(top_k.ranks() == k - 1)
            results = [top_k]
            min_cosines[kth.queries] = kth.cosines
            max_radii = np.minimum(distance(min_cosines), self._widest)
            active = np.flatnonzero(radii < max_radii)
            radii = np.minimum(radii * self._hashing.growth, max_radii)
        return Matches.joined(results)

    def _images_of(self, vectors: np.ndarray) -> np.ndarray:
        return self._directions @ l2_normalize(vectors).T + self._origins

    def _frequent(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmap per query of the vectors whose collision count reaches the threshold."""
        offsets = np.arange(len(centres))[:, None] * (self._before.shape[1] - 1)
        lows = np.searchsorted(self._highest, centres - radii) - offsets
        highs = np.searchsorted(self._lowest, centres + radii) - offsets
        windows = (
            prefix[high] ^ prefix[low]
            for prefix, low, high in zip(self._before, lows, highs, strict=True)
        )
        return bits_set_at_least(windows, len(centres), self._hashing.threshold)

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity of each (query, row) pair.

        Every pair is summed in the same order so that identical vectors tie exactly, which a matrix product does not
        guarantee.
        """
        dots = np.empty(len(rows))
        batch_size = math.ceil(_VALUES_PER_CHECK / queries.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            np.einsum(
                "ij,ij->i",
                self._vectors.take(rows[batch], 0),
                queries.take(query_idx[batch], 0),
                out=dots[batch],
            )
        self.verified += len(rows)
        return dots / (self._norms[rows] * _norms(queries)[query_idx])


def bits_set_at_least(
    bitmaps: Iterable[np.ndarray], count: int, threshold: int
) -> np.ndarray:
    """Return the bits set in at least ``threshold`` of ``count`` bitmaps, using bit-parallel carry-save addition."""

    def full_adder(
        a: np.ndarray, b: np.ndarray, c: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_sum = a ^ b
        return partial_sum ^ c, a & b | partial_sum & c

    bit_planes: list[list[np.ndarray]] = [[] for _ in range(count.bit_length())]
    for carry in bitmaps:
        for pending in bit_planes:
            pending.append(carry)
            if len(pending) < 3:
                break
            sum_bits, carry = full_adder(*pending)
            pending[:] = [sum_bits]
    zero = np.uint64(0)
    carry, meets_threshold = zero, ~zero
    for position, pending in enumerate(bit_planes):
        sum_bits, carry = full_adder(carry, *[*pending, zero, zero][:2])
        meets_threshold = (
            sum_bits & meets_threshold
            if threshold >> position & 1
            else sum_bits | meets_threshold
        )
    return meets_threshold


def distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, without overflow or underflow at extreme magnitudes."""
    vectors = _rescale(vectors)
    return vectors / _norms(vectors)[:, None]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and avoids overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))
