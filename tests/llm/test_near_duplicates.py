"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from nichegrid.llm import near_duplicates
from nichegrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from nichegrid.llm.shingles import MinMaxHasher
from nichegrid.operators import joins
from tests.builders import frame, rows, settings, force_many_partitions
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def brute_force(texts, config):
    n = config.shingle_words
    tokenized = [split_words(text.encode().lower().decode()) for text in texts]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= config.percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    rng, estimates = np.random.default_rng(0), []
    hasher = MinMaxHasher.tuned(0.85, 1e-6)
    for _ in range(1500):
        shingles = rng.integers(2**64, size=4, dtype=np.uint64)
        estimates.append(
            np.mean(hasher.signature(shingles[:3]) == hasher.signature(shingles[1:]))
        )
    signature_length = hasher.bands * hasher.rows
    assert (
        len(hasher.multipliers) == signature_length / 2
        and (1 - 0.85**hasher.rows) ** hasher.bands <= 1e-6
    )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) < 0.8 * 0.25 / signature_length


@pytest.mark.parametrize(
    "likeness",
    [TRIGRAM_SIMILARITY, SimilarityConfig()],
    ids=["three words", "five words"],
)
def test_groups_match_brute_force_near_threshold_and_for_transitive_chains(
    spark, monkeypatch, likeness
):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 2)
    chain_words = prose(1, 400).split()
    texts = [
        apply_random_edits(prose(2, 120), seed, 1 + seed % 4) for seed in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{prose(3, 60)} {prose(seed, seed % 30)}" for seed in range(100, 160)]
    texts += [
        "Two words",
        "two\nWORDS ",
        "É",
        "é",
        "",
        "",
        *map(prose, range(200, 220)),
    ]
    random.Random(0).shuffle(texts)
    assert rows(
        find_duplicate_groups(documents(spark, texts), likeness)
    ) == brute_force(texts, likeness)


def test_similarity_threshold_is_inclusive(spark):
    lengths = [("a", 102), ("a", 87), ("b", 102), ("b", 86)]
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n_words)) for prefix, n_words in lengths
    ]
    assert [
        row[2]
        for row in rows(
            find_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY)
        )
    ] == [0, 0, 2, 3]


def test_large_duplicate_groups_need_few_comparisons_per_document(spark, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", record_pair_count)
    texts = [prose(1, 150)] * 1000 + [
        apply_random_edits(prose(2, 150), seed, 1) for seed in range(1000)
    ]
    groups_df = find_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY)
    assert rows(groups_df.groupBy("component_id").count()) == [(0, 1000), (1000, 1000)]
    assert sum(pair_counts) < 15 * 1000


def test_skewed_candidate_pairs_are_verified_across_partitions(spark, monkeypatch):
    original_with_sets = near_duplicates._with_sets
    partition_sizes = []

    def record_partition_sizes(pairs_df, shingle_sets_df):
        joined_df = original_with_sets(pairs_df, shingle_sets_df)
        counts_df = (
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.append([size for _, size in rows(counts_df)])
        return joined_df

    monkeypatch.setattr(near_duplicates, "_with_sets", record_partition_sizes)
    # Each variant is one edit away from the original, so they share at least 145 of 151 shingles.
    texts = [
        original := prose(2, 150),
        *(apply_random_edits(original, seed, 1) for seed in range(19_999)),
    ]
    with force_many_partitions(spark), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    ):
        assert rows(
            find_duplicate_groups(documents(spark, texts), TRIGRAM_SIMILARITY)
            .groupBy("component_id")
            .count()
        ) == [(0, 20_000)]
    assert sum(partition_sizes[0]) >= 19_999 and max(partition_sizes[0]) < 0.25 * sum(
        partition_sizes[0]
    )


def test_returns_one_result_per_edge_case_row(spark):
    actual = rows(
        find_duplicate_groups(
            make_edge_case_documents(spark, "node", "kept", "text_hash"),
            TRIGRAM_SIMILARITY,
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        doc_id == component_id and kept for doc_id, _, component_id, kept in actual
    )
    assert find_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "max_broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_keeps_exactly_one_row_per_group(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    a, b, c, d = (prose(seed, 200) for seed in range(4))
    expected_rows = [(1, a), (4, b), (None, c), (1, d), (7, None), (8, None), (9, "")]
    duplicate_rows = [
        (1, a),
        (2, a),
        (3, apply_random_edits(a, 0, 1)),
        (None, b),
        (None, c),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, expected_rows + duplicate_rows),
        "kept",
        "text_hash",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = rows(drop_near_duplicates(docs_df))
    assert actual == rows(
        with_conflicting_columns(
            frame(spark, DOCUMENT_SCHEMA, expected_rows), "kept", "text_hash"
        )
    )
