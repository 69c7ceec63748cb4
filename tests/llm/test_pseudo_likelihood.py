"""Test pseudo-likelihood scoring: the network's numerics and a trained model's scores on held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from nichegrid.llm import pseudo_likelihood
from nichegrid.llm.models.window_network import (
    ForwardPass,
    NetworkConfig,
    init_weights,
    shared_symbols,
    context_windows,
)
from nichegrid.llm.pseudo_likelihood import (
    TrainingConfig,
    score_corpus,
    score_documents,
    train_masked_model,
)
from nichegrid.llm.queries import masked_likelihood
from nichegrid.llm.vocabulary import build_vocabulary
from nichegrid.session import scratch_scope
from nichegrid.storage import SharedFolder
from tests.builders import frame, rows, collect_stage_metrics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
    write_documents,
)

SMALL_MODEL_SHAPE = NetworkConfig(reach=2, embedding=8, hidden=16, classes=6)
SHARED_SYMBOLS = shared_symbols(SMALL_MODEL_SHAPE.symbols)

# All token IDs for a network with nine words per shared symbol.
TOKENS = np.append(
    np.arange(SMALL_MODEL_SHAPE.symbols),
    np.add.outer(SHARED_SYMBOLS, SMALL_MODEL_SHAPE.symbols * np.arange(1, 9)),
)


def counting(seed):
    """Generate a synthetic word sequence that counts upwards modulo 20."""
    start = random.Random(seed).randrange(20)
    return [f"w{(start + step) % 20}" for step in range(30)]


def signposted(seed, misplaced=False):
    """Generate synthetic text in which each of 20 frequent words is followed by one of its own 20 rare words."""
    rng = random.Random(seed)
    cue_ids = [rng.randrange(20) for _ in range(25)]
    return " ".join(
        f"post{cue_id} rare{(cue_id + 7 * misplaced) % 20}x{rng.randrange(20)}"
        for cue_id in cue_ids
    )


def compute_reference_score(model, word_counts, text):
    """Compute a text's pseudo-log-likelihood in double precision, one word and one softmax at a time."""
    config = model.shape
    weights = {name: values.astype(float) for name, values in model.weights.items()}
    grid_size = weights["tail"].shape[2]
    half = config.symbols // 2
    words = split_words(text.encode().lower().decode())
    by_rank = sorted(
        (-n, np.uint64(xxhash.xxh3_64_intdigest(word)).view(np.int64), word)
        for word, n in word_counts.items()
    )
    word_index = {
        word: (0, rank) for rank, (n, _, word) in enumerate(by_rank) if n < -1
    }
    word_index |= {
        word: np.add(divmod(rank - half, half - 1), (0, half))
        for word, (_, rank) in word_index.items()
        if rank >= half
    }
    padding = [config.symbols] * config.reach
    total = 0
    symbols = [
        *padding,
        *(word_index.get(word, (0, config.symbols - 1))[1] for word in words),
        *padding,
    ]

    def log_softmax(logits, target):
        return logits[target] - np.log(np.exp(logits).sum())

    for i, word in enumerate(words):
        window = symbols[i : i + 2 * config.reach + 1]
        class_id, member = divmod(symbol := window.pop(config.reach), config.classes)
        group, index_in_group = divmod(class_id, config.classes // config.groups)
        hidden = np.append(
            np.tanh(weights["embedding"][window].ravel() @ weights["hidden"]), 1
        )
        total += log_softmax(hidden @ weights["group"], group) + log_softmax(
            hidden @ weights["class"][group], index_in_group
        )
        total += log_softmax(hidden @ weights["member"][class_id], member)
        if word not in word_index:
            total += np.log(1 / (len(word_counts) - len(word_index) + 1))
        elif symbol >= half:
            row, col = divmod(word_index[word][0], grid_size)
            for node, target in ((grid_size, row), (row, col)):
                node += (symbol - half) * (grid_size + 1)
                logits = (
                    hidden[:-1] @ weights["narrow"] @ weights["tail"][node]
                    + weights["tail_bias"][node]
                )
                total += log_softmax(logits, target)
    return total


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = init_weights(
        SMALL_MODEL_SHAPE,
        np.ones(SMALL_MODEL_SHAPE.symbols),
        seed=0,
        shares=np.ones((len(SHARED_SYMBOLS), 9)),
    )
    return {
        name: (values + rng.normal(0, 0.3, values.shape)).astype(np.float32)
        for name, values in initial_weights.items()
    }


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [" ".join(counting(seed)) for seed in range(600)]
    ).repartition(3)
    return train_masked_model(
        docs, SMALL_MODEL_SHAPE, TrainingConfig(batch_size=64, unit_tokens=3_000)
    )


def test_context_window_covers_both_sides_and_excludes_target_and_other_documents():
    pad = SMALL_MODEL_SHAPE.symbols
    contexts = context_windows(
        np.array([1, 2, 3, 4]), np.array([3, 0, 1]), SMALL_MODEL_SHAPE
    )
    assert contexts.tolist() == [
        [pad, pad, 2, 3],
        [pad, 1, 3, pad],
        [1, 2, pad, pad],
        [pad] * 4,
    ]


def test_word_probabilities_sum_to_one(weights):
    forward_pass = ForwardPass(
        weights, np.tile([3, 1, 4, 1], (len(TOKENS), 1)), TOKENS[::-1]
    )
    assert np.exp(forward_pass.log_probabilities()).sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    batch = rng.integers(SMALL_MODEL_SHAPE.symbols + 1, size=(40, 4)), rng.choice(
        TOKENS, size=40
    )
    forward_pass = ForwardPass(weights, *batch)
    tail_gradient = np.zeros_like(weights["tail"])
    np.add.at(tail_gradient, forward_pass.nodes, forward_pass.gradients()["tail"])
    for name, gradient in (forward_pass.gradients() | {"tail": tail_gradient}).items():
        step = (1e-3 * rng.standard_normal(gradient.shape)).astype(np.float32)
        minus_pass, plus_pass = (
            ForwardPass(weights | {name: weights[name] + sign * step}, *batch)
            for sign in (-1, 1)
        )
        loss_delta = (
            minus_pass.log_probabilities() - plus_pass.log_probabilities()
        ).sum() / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=0.02, abs=2e-5)


def test_shared_symbol_probability_is_split_by_word_count(spark):
    vocabulary = build_vocabulary(
        documents(spark, ["a a a a a b b b b", "C c c d d rare"]),
        n_symbols=4,
        max_words=9,
    )
    _, tokens, log_shares = vocabulary.encode(pa.array(["a b c d rare zzzz"]))
    assert (tokens.tolist(), vocabulary.frequencies.tolist()) == (
        [0, 1, 2, 2 + 4, 3, 3],
        [6, 5, 6, 2],
    )
    assert (
        np.exp(log_shares[:4]) == pytest.approx([1, 1, 0.6, 0.4])
        and log_shares[5] < log_shares[4] < 0
    )


@pytest.mark.parametrize("max_words", [3, 10_000])
def test_unigram_probabilities_match_counts_for_any_vocabulary_size(spark, max_words):
    records = [(seed % 7 or None, prose(seed % 30)) for seed in range(40)] + [
        (1, prose(1)),
        (2, "echo " * 9),
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, records).repartition(3)
    unigram = train_masked_model(
        docs, SMALL_MODEL_SHAPE, TrainingConfig(epochs=0), max_words
    )
    counts = Counter(word for _, text in records for word in split_words(text))
    frequencies = unigram.vocabulary.frequencies
    symbols = (
        unigram.vocabulary.encode(pa.array([" ".join(counts)]))[1]
        % SMALL_MODEL_SHAPE.symbols
    )
    # Add-one smoothing gives each symbol an extra count; only the last symbol reserves it for unseen words.
    denominators = frequencies[symbols] - (symbols != SMALL_MODEL_SHAPE.symbols - 1)
    probabilities = (
        np.array([*counts.values()])
        / denominators
        * frequencies[symbols]
        / frequencies.sum()
    )
    expected = dict(zip(counts, np.log(probabilities), strict=True))
    scored = score_documents(docs, unigram).collect()
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(records)
    for row in scored:
        assert row.log_likelihood == pytest.approx(
            sum(expected[word] for word in split_words(row.text)), rel=1e-5
        )


def test_only_unseen_words_are_scored_by_spelling(spark):
    unigram = train_masked_model(
        documents(spark, ["a a a a xy xy xy yx"]),
        SMALL_MODEL_SHAPE,
        TrainingConfig(epochs=0),
        max_words=1,
    )
    scored_df = score_documents(
        documents(spark, ["XY", "yx", "xx", "xxqq"]), unigram, keep_text=False
    )
    assert scored_df.columns == [
        "doc_id",
        "n_tokens",
        "log_likelihood",
        "pseudo_perplexity",
    ]
    seen_thrice, seen_once, unseen_word, unseen_chars = (
        score for _, score in rows(scored_df.select("doc_id", "log_likelihood"))
    )
    assert (
        seen_thrice - seen_once == pytest.approx(np.log(3))
        and unseen_chars < unseen_word < seen_once
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = counting(1000)
    docs = documents(
        spark, [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    )
    (_, ordered), (_, shuffled) = rows(
        score_documents(docs, model).select("doc_id", "pseudo_perplexity")
    )
    assert ordered < 2 and shuffled > 20


def test_first_and_last_words_are_predicted_from_one_sided_context(model):
    _, symbols, _ = model.vocabulary.encode(pa.array(["w4 w5 w6 w7 w8"]))
    forward_pass = ForwardPass(
        model.weights,
        context_windows(symbols, np.array([5]), SMALL_MODEL_SHAPE),
        symbols,
    )
    assert np.exp(forward_pass.log_probabilities()[[0, -1]]).min() > 0.5
    (total,) = model.score(pa.array(["w4 w5 w6 w7 w8"]))["log_likelihood"]
    assert total == pytest.approx(forward_pass.log_probabilities().sum())


def test_query_matches_reference_implementation(spark, tmp_path, monkeypatch):
    models = []
    original_scored = pseudo_likelihood._scored
    monkeypatch.setattr(
        pseudo_likelihood,
        "_scored",
        lambda table, model: models.append(model) or original_scored(table, model),
    )
    texts = [
        f"{prose(seed, 60)} {prose(seed + 999, 60).title().replace(' ', 'É ')}"
        for seed in range(200)
    ]
    actual = rows(masked_likelihood(spark, write_documents(tmp_path, enumerate(texts))))
    (model,), counts = models, Counter(
        word for text in texts for word in split_words(text.encode().lower().decode())
    )
    assert model.shape.reach == 3 and model.weights["tail"].any()
    for doc_id, n_tokens, log_likelihood, perplexity in actual[::20]:
        assert log_likelihood == pytest.approx(
            compute_reference_score(model, counts, texts[doc_id]), rel=1e-5
        )
        assert (n_tokens, perplexity) == (
            120,
            pytest.approx(np.exp(-log_likelihood / 120)),
        )


def test_rare_words_are_predicted_from_context_regardless_of_partition_count(spark):
    docs = documents(spark, map(signposted, range(2_000)))
    gains = []
    matched, mismatched = (
        pa.array([signposted(seed, misplaced) for seed in range(5000, 5050)])
        for misplaced in (False, True)
    )
    unigram_scores = train_masked_model(
        docs, NetworkConfig(classes=7), TrainingConfig(epochs=0)
    ).score(matched)["log_likelihood"]
    for num_partitions in (4, 64):
        training_config = TrainingConfig(unit_tokens=15_000, batch_size=64)
        model = train_masked_model(
            docs.repartition(num_partitions), NetworkConfig(classes=7), training_config
        )
        gains.append(np.mean(model.score(matched)["log_likelihood"] - unigram_scores))
    assert gains[1] == pytest.approx(gains[0], rel=0.15) and gains[0] > 50
    assert (
        model.score(mismatched)["log_likelihood"].max()
        < model.score(matched)["log_likelihood"].min()
    )

    # This also holds for words that share a symbol, which only the tail softmax can distinguish.
    words, tokens, _ = model.vocabulary.encode(matched)
    shared_idx = np.flatnonzero(np.isin(tokens % 49, shared_symbols(49)))
    contexts = context_windows(tokens, words.counts, model.shape)[shared_idx]
    rare = tokens[shared_idx]
    cues = tokens[shared_idx - 1]
    negatives = np.array(
        [
            rare[(rare % 49 == token % 49) & (cues != cue)][0]
            for token, cue in zip(rare, cues)
        ]
    )
    true_scores, negative_scores = (
        ForwardPass(model.weights, contexts, targets).log_probabilities()
        for targets in (rare, negatives)
    )
    assert np.mean(true_scores > negative_scores) > 0.95


def test_weights_are_not_collected_or_broadcast_and_only_final_weights_are_kept(
    spark, monkeypatch
):
    broadcast_types = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_types.append(type(value)) or original_broadcast(value),
    )
    docs = documents(
        spark, [" ".join(counting(seed)) for seed in range(100)]
    ).repartition(3)
    with scratch_scope(spark) as scratch_dir:
        stages = collect_stage_metrics(
            spark,
            lambda: score_corpus(
                docs, training=TrainingConfig(unit_tokens=2_000)
            ).collect(),
        )
        assert (
            sum(
                name.endswith(".npz")
                for name in SharedFolder.at(spark, scratch_dir).file_names(
                    recursive=True
                )
            )
            == 1
        )
    # A single copy of this network's weights is over 1 MB.
    assert max(stage.resultSize() for stage in stages) < 500_000
    assert broadcast_types == []


def test_training_phases_double_in_size_and_respect_max_task_tokens():
    assert TrainingConfig(unit_tokens=100).copies(1_600) == [1, 1, 2, 2, 3]
    assert (
        TrainingConfig().copies(1e13)[-1] == 1e13 / 2 / TrainingConfig().max_task_tokens
    )


@pytest.mark.parametrize("rows_to_learn_from", [0, 3, len(EDGE_CASE_ROWS)])
def test_trains_on_and_scores_edge_case_documents(spark, rows_to_learn_from):
    docs = make_edge_case_documents(spark, "n_tokens", "pseudo_perplexity")
    model = train_masked_model(docs.limit(rows_to_learn_from))
    scored = score_documents(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        assert row.n_tokens == len(split_words(row.text))
        assert (row.log_likelihood < 0, row.pseudo_perplexity is not None) == (
            row.n_tokens > 0,
        ) * 2
        assert np.isfinite([row.log_likelihood, row.pseudo_perplexity or 0]).all()
