"""Tests for data mixing: raking on tables small enough to verify by hand, and the token shares of a sample."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nichegrid.llm import table_raking
from nichegrid.llm.mixing import (
    MixtureTarget,
    sample_mixture,
    fit_mixture,
    profile_documents,
    materialize_profiles,
    temperature_scaled_target,
)
from nichegrid.llm.models.raking import allocate_budget, rake
from nichegrid.llm.queries import MIXTURE_EXPONENTS, source_mixture
from nichegrid.llm.tables import read_documents
from tests.builders import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    split_words,
)

PROFILE_SCHEMA = (
    "doc_id bigint, source string, lang string, topic bigint, n_tokens bigint"
)
ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])
EVEN = np.ones(2)
TOLERANCE = 1e-9


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 100])
    probabilities = rake(
        tokens, [ROWS, COLUMNS], [EVEN, EVEN], budget=60, tolerance=TOLERANCE
    )
    assert tokens * probabilities == pytest.approx([20, 10, 10, 20])


def test_exhausted_cell_is_fully_sampled_and_shortfall_is_redistributed():
    tokens = np.array([900.0, 100, 100, 10])
    probabilities = rake(
        tokens, [ROWS, COLUMNS], [EVEN, EVEN], budget=100, tolerance=TOLERANCE
    )
    assert tokens * probabilities == pytest.approx([10, 40, 40, 10])
    assert allocate_budget(
        np.array([1.0, 1, 2, 0]), np.array([99.0, 4, 99, 99]), 40
    ).tolist() == [12, 4, 24, 0]


def test_first_target_takes_precedence_when_targets_conflict():
    levels = np.array([0, 1])
    probabilities = rake(
        np.array([100.0, 100]),
        [levels, levels],
        [np.array([3.0, 1]), np.array([1.0, 3])],
        budget=40,
    )
    assert probabilities == pytest.approx([0.3, 0.1])


def test_sample_matches_target_shares_for_every_column(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "cold", "banned", None], [10, 4, 1, 2], k=20_000)
    records = [
        (
            doc_id,
            source,
            rng.choice(["en", "de", "en" if source == "hot" else "de"]),
            doc_id % 3,
            rng.randrange(200),
        )
        for doc_id, source in enumerate(sources)
    ]
    docs_df = with_conflicting_columns(
        frame(spark, PROFILE_SCHEMA, records), "cell", "probability", "kept"
    )
    target_shares = {
        "source": {"hot": 0.4, "cold": 0.4, "banned": 0},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"0": 0.5},
    }
    targets = [
        MixtureTarget(column, weights, 1 - sum(weights.values()))
        for column, weights in target_shares.items()
    ]
    mixture = fit_mixture(docs_df, targets, token_share=0.25, tolerance=TOLERANCE)
    sampled = sample_mixture(docs_df, mixture).collect()
    budget = 0.25 * sum(row[-1] for row in records)
    for column, weights in target_shares.items():
        for value, share in weights.items():
            level_rows = [row for row in sampled if str(row[column]) == value]
            assert sum(
                row.n_tokens * row.probability for row in level_rows
            ) == pytest.approx(share * budget)
            assert sum(row.n_tokens * row.kept for row in level_rows) == pytest.approx(
                share * budget, rel=0.06
            )
    assert rows(sample_mixture(docs_df.repartition(5), mixture)) == rows(
        sample_mixture(docs_df, mixture)
    )


def test_temperature_scaling_flattens_level_shares(spark):
    token_counts = [
        ("a", 100),
        ("a", 300),
        ("b", 100),
        ("c", 9),
        (None, 16),
        ("d", None),
    ]
    docs_df = frame(spark, "source string, n_tokens bigint", token_counts)
    assert dict(
        temperature_scaled_target(docs_df, "source", 0.5).weights.collect()
    ) == {"a": 20, "b": 10, "c": 3, None: 4, "d": 1}


def test_small_sources_are_upweighted_at_high_cardinality(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "string(id) AS source", "if(id < 50, 400, 100) AS n_tokens"
    )
    sampled_df = sample_mixture(
        docs_df,
        fit_mixture(docs_df, [temperature_scaled_target(docs_df, "source", 0.5)], 0.5),
    )
    # The budget (half of 35,000 tokens) is split by weights of 20 and 10 that sum to 2,500: 140 of 400, and 70 of 100.
    assert [
        row.probability for row in sampled_df.orderBy("doc_id").collect()
    ] == pytest.approx([0.35] * 50 + [0.7] * 150)


def test_rakes_only_observed_combinations(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "id AS source", "id AS lang", "id AS topic", "50 AS n_tokens"
    )
    targets = [
        temperature_scaled_target(docs_df, column, 0.5)
        for column in ("source", "lang", "topic")
    ]
    sampled = sample_mixture(docs_df, fit_mixture(docs_df, targets, 0.5)).collect()
    assert [row.probability for row in sampled] == pytest.approx([0.5] * 200)


def test_distributed_raking_matches_driver_raking(spark):
    token_counts = {
        "a": (900, 800),
        None: (400, 380),
        "tiny": (2, 2),
        "empty": (0, None),
    }
    cells = [
        (source, lang, n)
        for source, pair in token_counts.items()
        for lang, n in zip(("en", None, "xx"), (*pair, 5))
    ]
    docs_df = frame(
        spark,
        PROFILE_SCHEMA,
        [
            (doc_id, source, lang, 0, n)
            for doc_id, (source, lang, n) in enumerate(cells)
        ],
    )
    targets = [
        temperature_scaled_target(docs_df, "source", 0),
        MixtureTarget("lang", {"xx": 0}, rest=1),
    ]
    docs_df = docs_df.withColumn(
        "topic",
        (docs_df.lang.isNull() | (docs_df.source == "tiny").eqNullSafe(True)).cast(
            "long"
        ),
    )
    targets.append(MixtureTarget("topic", {"0": 3, "1": 2}))
    driver_probs, distributed_probs = (
        dict(
            sample_mixture(docs_df, fit_mixture(docs_df, targets, 0.2, limit))
            .select("doc_id", "probability")
            .collect()
        )
        for limit in (100, 2)
    )
    assert distributed_probs == pytest.approx(driver_probs) and (
        distributed_probs[2],
        distributed_probs[6],
    ) == pytest.approx((0, 1))


def test_distributed_raking_converges_on_sample_corpus_within_100_steps(
    spark, sample_dir, monkeypatch
):
    profiles_df, _ = materialize_profiles(
        read_documents(spark, sample_dir), ["source", "lang"]
    )
    targets = [
        temperature_scaled_target(profiles_df, column, exponent)
        for column, exponent in MIXTURE_EXPONENTS.items()
    ]
    stored_labels = []
    original_stored = table_raking.stored
    monkeypatch.setattr(
        table_raking,
        "stored",
        lambda df, label: stored_labels.append(label) or original_stored(df, label),
    )
    driver_probs, distributed_probs = (
        {
            row[:3]: row[3]
            for row in rows(fit_mixture(profiles_df, targets, 0.5, limit).probabilities)
        }
        for limit in (9999, 0)
    )
    assert (
        distributed_probs == pytest.approx(driver_probs)
        and 3 < stored_labels.count("factors") <= 100
    )


def test_query_matches_iterative_proportional_fitting(spark, tmp_path):
    rng = random.Random(1)
    levels = {
        "source": ["a", "a", "b", None],
        "lang": ["en", "en", "de"],
        "topic": ["sea", "sea", "sky", "soil"],
    }
    docs = [
        {"doc_id": doc_id, "text": prose(doc_id, rng.randrange(40))}
        | {name: rng.choice(levels[name]) for name in levels}
        for doc_id in range(400)
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    sizes, probabilities = [len(doc["text"].split()) for doc in docs], [0.5] * len(docs)
    for name, exponent in [("source", 0.5), ("lang", 0.7), ("topic", 0.7)] * 30:
        corpus_tokens, expected_tokens = Counter(), Counter()
        for doc, size, probability in zip(docs, sizes, probabilities):
            corpus_tokens[doc[name]] += size
            expected_tokens[doc[name]] += size * probability
        scale = (
            sum(sizes) / 2 / sum(tokens**exponent for tokens in corpus_tokens.values())
        )
        probabilities = [
            p
            * scale
            * corpus_tokens[doc[name]] ** exponent
            / expected_tokens[doc[name]]
            for doc, p in zip(docs, probabilities)
        ]
    actual = rows(
        source_mixture(spark, str(tmp_path)).select("doc_id", "n_tokens", "probability")
    )
    assert actual == [
        (doc_id, size, pytest.approx(p, rel=1e-4))
        for doc_id, (size, p) in enumerate(zip(sizes, probabilities))
    ]


@pytest.mark.parametrize(
    ("size", "clash"),
    [
        (0, "bag"),
        (3, "bag"),
        (len(EDGE_CASE_ROWS), "bag"),
        (len(EDGE_CASE_ROWS), "topic"),
    ],
)
def test_edge_case_documents_have_valid_probabilities(spark, size, clash):
    docs_df = profile_documents(
        make_edge_case_documents(spark, clash, "n_tokens").limit(size)
    )
    sampled = sample_mixture(
        docs_df,
        fit_mixture(docs_df, [temperature_scaled_target(docs_df, "topic", 0.5)], 0.5),
    ).collect()
    assert len(sampled) == size
    assert all(
        0 < row.probability <= 1 and row.n_tokens == len(split_words(row.text))
        for row in sampled
    )
