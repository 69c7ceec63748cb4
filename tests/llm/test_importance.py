"""Tests for importance resampling: weights checked against brute force, and the sampling distribution."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from nichegrid.llm.importance import ImportanceModel, fit_importance_model, resample
from tests.builders import rows, force_many_partitions
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose


def ngrams(text):
    return [*text.split(), *pairwise(text.split())]


def test_weights_are_unigram_and_bigram_likelihood_ratios(spark):
    raw = ["a b a", "b c", "c c c d"]
    target = ["a b a"]
    buckets = 2**16
    model = fit_importance_model(
        documents(spark, raw), documents(spark, target), buckets, smoothing=2
    )
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] + 2 * buckets * raw_prob)
            / (target_counts.total() + 2 * buckets)
            / raw_prob
        )

    expected = [sum(map(log_ratio, ngrams(text))) for text in raw]
    assert model.weigh(pa.array(raw))["log_weight"] == pytest.approx(expected)


def test_samples_documents_similar_to_held_out_target(spark):
    # Every fourth document is deliberately corrupted.
    raw_df = documents(
        spark,
        [
            prose(doc_id).replace(" ", " | " if doc_id % 4 == 0 else " ")
            for doc_id in range(200)
        ],
    )
    model = fit_importance_model(
        raw_df, documents(spark, map(prose, range(1000, 1400)))
    )
    assert rows(resample(raw_df, model, 0.75).filter("kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(200) if doc_id % 4
    ]


def test_small_sample_is_proportional_to_weight_and_independent_of_partitioning(spark):
    # A three-word text has two more n-grams than a two-word text, so it has three times the weight.
    model = ImportanceModel(np.full(8, math.log(3) / 2))
    docs_df = documents(spark, ["a b", "a b c"] * 10_000)
    sampled = rows(
        resample(docs_df, model, 0.05).filter("kept").select("rank", "doc_id")
    )
    assert [rank for rank, _ in sampled] == list(range(1, 1001))
    assert np.mean([doc_id % 2 for _, doc_id in sampled]) == pytest.approx(
        0.75, abs=0.04
    )
    assert (
        rows(
            resample(docs_df.repartition(7), model, 0.05)
            .filter("kept")
            .select("rank", "doc_id")
        )
        == sampled
    )


def test_sample_matches_gumbel_top_k(spark):
    docs_df = documents(
        spark, [prose(doc_id % 150, 1 + doc_id % 7) for doc_id in range(300)]
    )
    scores = {
        doc_id: 0.1 * max(len(ngrams(text)), 2)
        - math.log(-math.log((row_hash % 2**64 // 2**12 + 0.5) / 2**52))
        for doc_id, text, row_hash in rows(
            docs_df.selectExpr("*", "xxhash64('gumbel 3', doc_id, text)")
        )
    }
    with force_many_partitions(spark):
        actual = rows(
            resample(docs_df, ImportanceModel(np.full(8, 0.1)), 0.3, seed=3).select(
                "rank", "doc_id", "kept"
            )
        )
    ranked_ids = sorted(scores, key=scores.get, reverse=True)
    assert actual == [
        (rank, doc_id, rank <= 90) for rank, doc_id in enumerate(ranked_ids, 1)
    ]


def test_edge_case_documents_are_ranked_and_empty_target_gives_uniform_weights(spark):
    docs_df = make_edge_case_documents(spark, "rank", "score", "kept")
    with force_many_partitions(spark):
        actual = resample(
            docs_df,
            fit_importance_model(docs_df, docs_df.limit(0)),
            6 / len(EDGE_CASE_ROWS),
        ).collect()
    assert sorted(row["rank"] for row in actual) == list(
        range(1, len(EDGE_CASE_ROWS) + 1)
    )
    assert sum(row.kept for row in actual) == 6 and all(
        abs(row.log_weight) < 1e-6 for row in actual
    )
    assert resample(
        docs_df.limit(0), fit_importance_model(docs_df.limit(0), docs_df), 0.5
    ).isEmpty()
