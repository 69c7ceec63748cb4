"""Unsupervised topic discovery by spherical k-means clustering of hashed TF-IDF vectors.

Each document is a unit vector of log-scaled term frequencies times inverse document frequencies, and each topic is a
centroid (Dhillon and Modha, "Concept Decompositions for Large Sparse Text Data Using Clustering", 2001). Clustering
starts with more clusters than requested and merges similar ones, so a homogeneous corpus is not split arbitrarily.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.tables import bounded_sample, stored
from nichegrid.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    get_bytes_and_offsets,
    cut,
    hash_strings,
)

NUM_BUCKETS = 2**15
BAG_SCHEMA = "n_words bigint, family bigint, bag binary"

# Two clusters are merged if the ratio of their between-cluster to within-cluster similarity reaches this threshold.
TOPIC_MERGE_THRESHOLD = 0.75

# A bag of words is an array of these entries sorted by bucket. Frequencies are log-scaled by storing their bit length.
_BAG_ENTRY_DTYPE = np.dtype([("bucket", "<u2"), ("damped", "u1")])

_FAMILY_KEY_WORDS = 5
_CLUSTERS_PER_TOPIC = 4
_SEED_ITERATIONS = 6


def word_bags(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Compute the ``BAG_SCHEMA`` fields of each text. Words are ASCII-lowercased and trimmed of punctuation.

    ``family`` is the MinHash of the text's word n-grams, which near-duplicates usually share.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = hash_strings(pc.ascii_trim(words.distinct, string.punctuation))
    buckets, (ngrams, n_ngrams) = (hashes % NUM_BUCKETS).astype(np.int64), words.ngrams(
        hashes[words.codes], _FAMILY_KEY_WORDS
    )
    min_hashes = np.minimum.reduceat(
        np.append(ngrams, ~np.uint64(0)), np.cumsum(n_ngrams) - n_ngrams
    ).view(np.int64)
    keys, counts = np.unique(
        words.owners * NUM_BUCKETS + buckets[words.codes], return_counts=True
    )
    entries = np.rec.fromarrays(
        [keys % NUM_BUCKETS, np.frexp(counts)[1]], _BAG_ENTRY_DTYPE
    )
    end_offsets = (
        np.searchsorted(keys, np.arange(1, len(texts) + 1) * NUM_BUCKETS)
        * _BAG_ENTRY_DTYPE.itemsize
    )
    bags = cut(entries.tobytes(), end_offsets, pa.large_binary()).cast(pa.binary())
    return {"n_words": words.counts, "family": min_hashes, "bag": bags}


class _SparseVectors:
    """Sparse, L2-normalized TF-IDF vectors built from non-empty bags of words."""

    def __init__(self, bags: pa.Array, idf: np.ndarray) -> None:
        data, offsets = get_bytes_and_offsets(bags)
        entries = data.view(_BAG_ENTRY_DTYPE)
        offsets = offsets // _BAG_ENTRY_DTYPE.itemsize
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._buckets = entries["bucket"].astype(np.intp)
        weights = entries["damped"] * idf[self._buckets]
        self._weights = weights / np.repeat(
            np.sqrt(np.add.reduceat(weights * weights, self._starts)), self._sizes
        )

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        cosines = [
            np.add.reduceat(centroid[self._buckets] * self._weights, self._starts)
            for centroid in centroids
        ]
        return np.argmax(cosines, axis=0)

    def sums(self, cluster_ids: np.ndarray, n_clusters: int) -> np.ndarray:
        flat_indices = np.repeat(cluster_ids * NUM_BUCKETS, self._sizes) + self._buckets
        return np.bincount(
            flat_indices, self._weights, n_clusters * NUM_BUCKETS
        ).reshape(n_clusters, NUM_BUCKETS)


@dataclass(frozen=True)
class TopicModel:
    """The inverse document frequency of each bucket and the unit-length centroid of each topic."""

    rarities: np.ndarray
    centres: np.ndarray

    def assign(self, bags: pa.Array) -> pa.Array:
        """Return each bag's nearest topic (lowest id on ties), or null if the bag is empty or there are no topics."""
        has_topic = (pc.binary_length(bags).to_numpy() > 0) & bool(len(self.centres))
        topics = np.zeros(len(bags), np.int64)
        if has_topic.any():
            topics[has_topic] = _SparseVectors(
                bags.filter(has_topic), self.rarities
            ).nearest(self.centres)
        return pa.array(topics, mask=~has_topic)

    def topic(self, bag_col: str) -> Column:
        def assign_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self.assign(bags[chunk])
                for bags in batches
                for chunk in iter_chunk_slices(bags)
            )

        return F.arrow_udf(assign_topics, "bigint")(bag_col)

    def _member_sums(self, bags: pa.Array) -> np.ndarray:
        vectors = _SparseVectors(bags, self.rarities)
        return vectors.sums(vectors.nearest(self.centres), len(self.centres))


def learn_topics(
    bags: DataFrame, max_topics: int = 8, n_passes: int = 2, max_seed_docs: int = 2_000
) -> TopicModel:
    """Fit at most ``max_topics`` topics to a materialized table of ``word_bags``. A table without words yields none.

    Rows are deduplicated by ``family`` so that a heavily duplicated text cannot dominate a topic. Document frequencies
    and the ``n_passes`` k-means updates use the whole deduplicated table. Only centroid initialization runs on the
    driver, on a sample of at most ``max_seed_docs`` documents.
    """
    bags = stored(
        bags.filter("length(bag) > 0").groupBy("family").agg(F.min("bag").alias("bag")),
        "families",
    )
    seed_keys = bounded_sample(bags.select("family"), ["family"], max_seed_docs)
    sample = bags.join(F.broadcast(seed_keys), "family", "left_semi").toArrow()
    (doc_freqs,) = _aggregate_bags(bags, _document_frequencies, n_rows=1)
    idf = np.log((bags.count() + 2) / (doc_freqs + 1)).astype(np.float32)
    if not len(sample):
        return TopicModel(idf, np.empty((0, NUM_BUCKETS)))
    model = TopicModel(
        idf,
        _init_centroids(sample.sort_by("bag")["bag"].combine_chunks(), idf, max_topics),
    )
    for _ in range(n_passes):
        model = TopicModel(
            idf,
            _directions(_aggregate_bags(bags, model._member_sums, len(model.centres))),
        )
    return model


def _document_frequencies(bags: pa.Array) -> np.ndarray:
    return np.bincount(
        get_bytes_and_offsets(bags)[0].view(_BAG_ENTRY_DTYPE)["bucket"],
        minlength=NUM_BUCKETS,
    )


def _aggregate_bags(
    bags: DataFrame, agg_fn: Callable[[pa.Array], np.ndarray], n_rows: int
) -> np.ndarray:
    """Apply ``agg_fn`` to each chunk of bags and sum the results. It must return ``n_rows`` values per bucket."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            agg_fn(batch["bag"][chunk]).ravel()
            for batch in batches
            for chunk in iter_chunk_slices(batch["bag"])
        )
        sums = sum(partials, np.zeros(n_rows * NUM_BUCKETS))
        yield pa.record_batch({"slot": np.flatnonzero(sums), "part": sums[sums != 0]})

    slots, sums = (
        bags.mapInArrow(sum_partition, "slot bigint, part double")
        .groupBy("slot")
        .sum("part")
        .toArrow()
        .columns
    )
    return np.bincount(slots.to_numpy(), sums.to_numpy(), n_rows * NUM_BUCKETS).reshape(
        n_rows, NUM_BUCKETS
    )


def _directions(sums: np.ndarray) -> np.ndarray:
    sums = sums[sums.any(axis=1)]
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)


def _init_centroids(sample: pa.Array, idf: np.ndarray, max_topics: int) -> np.ndarray:
    seed_indices = np.random.default_rng(0).permutation(len(sample))[
        : max_topics * _CLUSTERS_PER_TOPIC
    ]
    sums = _SparseVectors(sample.take(seed_indices), idf).sums(
        np.arange(len(seed_indices)), len(seed_indices)
    )
    vectors = _SparseVectors(sample, idf)
    for _ in range(_SEED_ITERATIONS):
        _, cluster_ids, sizes = np.unique(
            vectors.nearest(_directions(sums)), return_inverse=True, return_counts=True
        )
        sums = vectors.sums(cluster_ids, len(sizes))
    while len(sums) > 1:
        similarity = _cluster_similarity(sums, sizes)
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        if len(sums) <= max_topics and similarity.max() < TOPIC_MERGE_THRESHOLD:
            break
        sums[target], sizes[target] = (
            sums[target] + sums[source],
            sizes[target] + sizes[source],
        )
        sums = np.delete(sums, source, axis=0)
        sizes = np.delete(sizes, source)
    return _directions(sums[np.argsort(-sizes, kind="stable")])


def _cluster_similarity(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each cluster pair, divide the mean between-cluster cosine similarity by the lower within-cluster mean.

    A tight subcluster, such as a group of near-duplicates or a single document, thus scores as similar to its parent.
    """
    dot_products = sums @ sums.T
    within = np.where(
        sizes > 1,
        (dot_products.diagonal() - sizes) / np.maximum(sizes * (sizes - 1), 1),
        1,
    )
    similarity = (
        dot_products
        / np.outer(sizes, sizes)
        / np.maximum(np.minimum.outer(within, within), 1e-9)
    )
    np.fill_diagonal(similarity, -1)
    return similarity
