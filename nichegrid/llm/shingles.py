"""Word shingle sets and their min-max hash signatures.

Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Under a random permutation, the probability that two
sets share a maximum equals the probability that they share a minimum: their Jaccard similarity. Keeping both halves the
number of permutations needed, and since one element cannot be both, the estimate has slightly lower variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nichegrid.llm.words import TokenizedTexts

# Number of shingles permuted at once; with a few hundred permutations, a block still fits in the CPU cache.
_BLOCK_SIZE = 512


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word n-grams, after ASCII lower-casing, as sorted 64-bit hashes.

    A text with fewer than ``n`` words has one shingle, and a text with no words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes, counts = words.ngrams(words.hashes(), n)
    for shingles in np.split(hashes, np.cumsum(counts))[:-1]:
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes LSH signatures of ``bands * rows`` values using half as many permutations."""

    bands: int
    rows: int
    multipliers: (
        np.ndarray
    )  # odd, so that each multiplication is a permutation of the 32-bit integers
    band_weights: np.ndarray

    @classmethod
    def tuned(
        cls, similarity: float, miss_rate: float, max_bands: int = 48, seed: int = 0
    ) -> MinMaxHasher:
        """Create a hasher with the most rows per band that meets ``miss_rate`` within ``max_bands`` bands.

        ``miss_rate`` is the maximum false negative rate for a pair at exactly the ``similarity`` threshold.
        """

        def required_bands(rows: int) -> int:
            return 2 * math.ceil(
                math.log(miss_rate)
                / math.log1p(-min(similarity**rows, 1 - miss_rate))
                / 2
            )

        rows = max(
            (rows for rows in range(1, 33) if required_bands(rows) <= max_bands),
            default=1,
        )
        bands = required_bands(rows)
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(2**32, size=bands * rows // 2, dtype=np.uint32) | 1
        return cls(
            bands,
            rows,
            multipliers,
            rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of a non-empty shingle set under each permutation, followed by the maxima."""
        keys = (shingles >> 32).astype(np.uint32)
        minima = maxima = keys[0] * self.multipliers
        for start in range(0, len(keys), _BLOCK_SIZE):
            permuted = keys[start : start + _BLOCK_SIZE, None] * self.multipliers
            minima = np.minimum(minima, permuted.min(axis=0))
            maxima = np.maximum(maxima, permuted.max(axis=0))
        return np.concatenate([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per band, or no keys for an empty set.

        A permutation's minimum and maximum fall in different bands.
        """
        if not len(shingles):
            return np.empty(0, np.int64)
        return (
            (
                self.signature(shingles).reshape(self.bands, self.rows)
                * self.band_weights
            )
            .sum(axis=1)
            .view(np.int64)
        )
