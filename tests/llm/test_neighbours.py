"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from nichegrid.llm import neighbours
from nichegrid.llm.models.collision_index import (
    CollisionIndex,
    LshConfig,
    bits_set_at_least,
)
from nichegrid.llm.neighbours import nearest_neighbours
from tests.builders import frame, rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def cosines(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return normalized @ normalized.T - 9 * np.eye(len(normalized))


@pytest.mark.parametrize(
    ("dimension", "clusters"), [(64, 0), (64, 30), (3, 0), (300, 30)]
)
def test_index_reaches_90_percent_recall_while_scoring_a_fraction_of_vectors(
    dimension, clusters
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, dimension))
    if clusters:
        vectors += (
            2 * rng.standard_normal((clusters, dimension))[np.arange(3000) % clusters]
        )
    index = CollisionIndex(np.arange(3000), vectors, LshConfig())
    exact_scores = cosines(vectors)
    query_ids = np.arange(0, 3000, 50)
    neighbour_ids = index.nearest(query_ids, vectors[query_ids], 5).ids.reshape(-1, 5)
    assert (
        np.mean(
            [
                np.isin(ids, np.argsort(-exact_scores[query_id])[:5])
                for query_id, ids in zip(query_ids, neighbour_ids, strict=True)
            ]
        )
        >= 0.9
    )
    assert index.verified / len(query_ids) < 0.3 * len(vectors)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 8, 100, 128])
def test_bitmap_threshold_matches_per_bit_counts(count):
    bits = np.random.default_rng(count).random((count, 640)) < np.linspace(0, 1, 640)
    for threshold in {1, count // 2 + 1, count}:
        mask = bits_set_at_least(
            np.packbits(bits, axis=1).view(np.uint64), count, threshold
        )
        assert np.array_equal(
            np.unpackbits(mask.view(np.uint8)), bits.sum(axis=0) >= threshold
        )


@pytest.mark.parametrize(("clusters", "most_visits"), [(0, 24), (30, 6)])
def test_shard_pruning_skips_most_shards_on_clustered_data_and_preserves_recall(
    spark, monkeypatch, clusters, most_visits
):
    rng = np.random.default_rng(4)
    original_search = neighbours._search
    probe_counts = []
    vectors = rng.standard_normal((6000, 64))
    if clusters:
        vectors += (
            2 * rng.standard_normal((clusters, 64))[rng.integers(clusters, size=6000)]
        )
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_counts.append(args[0].count()) or original_search(*args),
    )
    vectors_df = frame(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    exact_scores = cosines(vectors)
    actual = rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5, shard_rows=250
        )
    )
    assert (
        len(actual) == 600
        and np.mean(
            [
                neighbour_id in np.argsort(-exact_scores[query_id])[:5]
                for query_id, _, neighbour_id, _ in actual
            ]
        )
        >= 0.9
    )
    assert sum(probe_counts) <= 120 * most_visits


def test_returns_exact_scores_in_rank_order_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(2).standard_normal((1000, 16))
    vectors_df = frame(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    exact_scores = cosines(vectors)
    actual = rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 25 = 0"),
            vectors_df,
            k=5,
            shard_rows=300,
            block_rows=15,
        )
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 1000, 25) for rank in range(1, 6)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [
            exact_scores[query_id, neighbour_id]
            for query_id, _, neighbour_id, _ in actual
        ],
        abs=1e-14,
    )
    assert (
        np.mean(
            [
                neighbour_id == np.argsort(-exact_scores[query_id])[rank - 1]
                for query_id, rank, neighbour_id, _ in actual
            ]
        )
        >= 0.9
    )


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(3).standard_normal((600, 8))
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id IN (3, 300)"), vectors_df, k=3, shard_rows=100
    )
    assert [neighbour_id for _, _, neighbour_id, _ in rows(result_df)] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e300, 0.0]),
        (3, [0.0, 1e-300]),
        (3, [-1.0, 0.0]),
        (4, [1.0]),
    ]
    records = [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 0.0])]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTOR_SCHEMA, records), "shard", "rank"
    )
    assert rows(nearest_neighbours(vectors_df, vectors_df, k=5)) == [
        (1, 1, 3, 0),
        (1, 2, 2, -1),
        (2, 1, 3, 1),
        (2, 2, 1, -1),
        (3, 1, 2, 1),
        (3, 2, 1, 0),
    ]
    assert nearest_neighbours(vectors_df, vectors_df.limit(0), k=5).isEmpty()
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, k=5).isEmpty()
