"""Test topic clustering on synthetic corpora with and without known topics."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from nichegrid.llm.mixing import profile_documents, materialize_profiles
from nichegrid.llm.queries import source_mixture
from nichegrid.llm.topics import word_bags
from tests.builders import frame, rows
from tests.llm.corpus import documents, prose, with_conflicting_columns

TRUE_TOPICS = random.Random(0).choices(range(5), [50, 25, 12, 8, 5], k=600)


def make_topic_text(topic, seed):
    """Generate text for a topic, drawing two thirds of its words from a vocabulary shared by all topics."""
    rng = random.Random(seed)
    words = prose(seed, 120).split() + [
        f"term{topic}x{rng.randrange(150)}." for _ in range(60)
    ]
    return " ".join(rng.sample(words, len(words)))


def test_recovers_topics_despite_duplicates_and_assigns_partial_held_out_texts(spark):
    texts = [make_topic_text(topic, seed) for seed, topic in enumerate(TRUE_TOPICS)]
    profiles_df, topic_model = materialize_profiles(
        documents(spark, texts + texts[:1] * 300).repartition(5), ["doc_id"]
    )
    pair_counts = Counter(
        zip(
            TRUE_TOPICS + TRUE_TOPICS[:1] * 300,
            (topic for *_, topic in rows(profiles_df)),
            strict=True,
        )
    )
    assert len(pair_counts) == len({predicted for _, predicted in pair_counts}) == 5
    held_out = [make_topic_text(seed % 5, seed).split() for seed in range(1000, 1100)]
    for half in (slice(90), slice(90, None)):
        predicted = topic_model.assign(
            word_bags(pa.array([" ".join(words[half]) for words in held_out]))["bag"]
        )
        assert predicted.to_pylist() == [
            dict(pair_counts.keys())[seed % 5] for seed in range(1000, 1100)
        ]


def test_uniform_corpus_yields_single_topic(spark):
    profiles_df = profile_documents(
        documents(spark, [*map(prose, range(300)), None, " "])
    )
    assert rows(profiles_df.groupBy("topic").count()) == [(None, 2), (0, 300)]


def test_query_and_pipeline_use_existing_topic_and_token_count_columns(spark, tmp_path):
    records = [
        (doc_id, "the same text", "en", "web", "rare" if doc_id % 10 == 0 else None, 7)
        for doc_id in range(4_000)
    ]
    docs = frame(
        spark,
        "doc_id bigint, text string, lang string, source string, topic string, n_tokens int",
        records,
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    mixture_df = source_mixture(spark, str(tmp_path))
    rare_share = 0.1**0.7 / (0.1**0.7 + 0.9**0.7)
    probabilities = rows(
        mixture_df.select("topic", "n_tokens", "probability").distinct()
    )
    assert probabilities == [
        (None, 7, pytest.approx((1 - rare_share) / 1.8)),
        ("rare", 7, pytest.approx(5 * rare_share)),
    ]
    pipeline_df = corpus_pipeline.mix_sources(
        spark, with_conflicting_columns(docs, "given", "bag"), str(tmp_path)
    )
    assert rows(pipeline_df.select("doc_id", "topic")) == rows(
        mixture_df.filter("kept").select("doc_id", "topic")
    )
