"""Test toxicity scoring: feature extraction, model fitting on known functions, and held-out accuracy."""

import itertools
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nichegrid.llm.lexicon import Lexicon, learn_lexicons
from nichegrid.llm.models.boosting import BoostedTrees, IsotonicCalibration
from nichegrid.llm.queries import toxicity_scores
from nichegrid.llm.toxicity import (
    INSULTS,
    SECOND_PERSON,
    score_toxicity,
    extract_text_features,
    train_toxicity_model,
)
from tests.builders import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    split_words,
    write_documents,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults that the model can only learn from the labels.
SLURS = ["zorgat", "zorgix", "plimk", "wuxxle"]


def text_of(number):
    words = prose(number, 30 + number % 90).split()
    if number % 4 == 0:
        words[-2:] = random.Random(number).choices(SLURS, k=2)
    return " ".join(words)


def compute_reference_score(model, text):
    """Score a text using per-word features, node-by-node tree traversal and linearly interpolated calibration."""
    lexicon = dict(zip(model.lexicon.terms.to_pylist(), model.lexicon.weights))
    words = split_words(text)
    deobfuscation_table = str.maketrans("013457@$!", "oieastasi", "-._*")
    normalized = [
        word.lower().strip(string.punctuation).translate(deobfuscation_table)
        for word in words
    ]
    word_weights = [lexicon.get(word, 0) for word in normalized]
    stem_weights = [
        max(
            lexicon.get(term, 0)
            for term in (word, *(f"…{word[:n]}" for n in (4, 5, 7)))
        )
        for word in normalized
    ]
    abusive = [
        word in INSULTS or weight >= 0.4
        for word, weight in zip(normalized, stem_weights)
    ]

    def rate(values):
        return sum(values) / max(len(words), 1)

    features = [
        rate(abusive),
        sum(abusive),
        *(
            rate(word in word_list for word in normalized)
            for word_list in (INSULTS, SECOND_PERSON)
        ),
        sum(
            is_abusive
            and not {*normalized[max(i - 4, 0) : i + 5]}.isdisjoint(SECOND_PERSON)
            for i, is_abusive in enumerate(abusive)
        ),
        rate(map(str.isupper, words)),
        rate(word.count("!") + word.count("?") for word in words),
        rate(
            bool(re.search(r"(?i)[a-z][0-9@$*!#]+[a-z]|^([a-z][-._*]){3,}", word))
            for word in words
        ),
    ]
    for weights in (word_weights, stem_weights):
        features += [
            max(weights, default=0),
            *(rate(weight >= tier for weight in weights) for tier in (0.2, 0.4, 0.6)),
        ]
    margin = model.trees.prior
    for tree in model.trees.trees:
        node = 0
        for feature, threshold in tree.levels:
            node = 2 * node + int(features[feature[node]] > threshold[node])
        margin += tree.leaves[node]
    return np.interp(margin, model.calibration.margins, model.calibration.rates)


@pytest.fixture(scope="module")
def model(spark):
    # A third of the examples duplicate one toxic document, whose benign words must not be learned as toxic.
    texts = [*map(text_of, range(400)), *[text_of(0)] * 200]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 400)) for doc_id in range(600)]
    return train_toxicity_model(
        documents(spark, texts),
        frame(spark, LABEL_SCHEMA, [*labels, (1, 1), (2, None), (None, 1)]),
    )


def test_features_handle_obfuscation_and_respect_document_boundaries():
    # Synthetic abusive text.
    texts = pa.array(["YOU are an 1d10t!!", "a m.o.r.o.n said so", "you", "idiot", ""])
    features = extract_text_features(
        texts, Lexicon(pa.array([], pa.string()), np.empty(0))
    )
    assert features["insult_density"].tolist() == [0.25, 0.25, 0, 1, 0]
    assert features["abuse_near_second_person"].tolist() == [1, 0, 0, 0, 0]
    assert features["obfuscation_rate"].tolist() == [0.25, 0.25, 0, 0, 0]
    assert (features["capitals_rate"][0], features["punctuation_rate"][0]) == (
        0.25,
        0.5,
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=30, depth=3)
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    calibration = IsotonicCalibration.fit(
        np.array([0.0, 1, 2, 3, 6, 6]), np.array([0, 1, 0, 0, 1, 1], bool)
    )
    assert calibration(np.array([-9, 0, 2, 4, 9])) == pytest.approx(
        [0, 0, 1 / 3, 2 / 3, 1]
    )


def test_classifies_held_out_documents_by_trailing_insults(spark, model):
    scored_df = score_toxicity(documents(spark, map(text_of, range(1000, 1200))), model)
    assert (
        sum(
            predicted == (doc_id % 4 == 0)
            for doc_id, predicted in rows(scored_df.select("doc_id", "predicted"))
        )
        >= 196
    )
    assert model.scores(pa.array([text_of(0).rsplit(" ", 2)[0]]))[0] < 0.2


def test_query_matches_reference_implementation(spark, tmp_path):
    # Synthetic abusive text with noisy labels, so that the scores take many distinct values.
    rng = random.Random(0)
    signal_words = [*SLURS, "YOU", "your", "1d10t!!", "m.o.r.o.n", "Z0rgat?", "FOOL"]
    injected = [rng.choices(signal_words, k=rng.randrange(5)) for _ in range(600)]
    texts = [
        *(
            f"{prose(doc_id, 3 + doc_id % 20)} {' ba co '.join(words)}"
            for doc_id, words in enumerate(injected)
        ),
        None,
        "",
    ]
    labels = [
        (doc_id, int(rng.random() < len(words) / 4))
        for doc_id, words in enumerate(injected)
    ]
    pq.write_table(
        frame(spark, LABEL_SCHEMA, labels).toArrow(), tmp_path / "labels.parquet"
    )
    train_labels = [
        (doc_id, toxic)
        for doc_id, toxic in labels
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    model = train_toxicity_model(
        documents(spark, texts), frame(spark, LABEL_SCHEMA, train_labels)
    )
    scores = [
        score
        for _, _, score, _ in rows(
            toxicity_scores(spark, write_documents(tmp_path, enumerate(texts)))
        )
    ]
    assert (
        scores
        == pytest.approx([compute_reference_score(model, text) for text in texts])
        and len(set(scores)) > 20
    )


def test_lexicon_keeps_all_terms_supported_by_labels(spark):
    text = " ".join(
        map(
            "".join,
            itertools.islice(itertools.product("bcdfghjklmnpq", repeat=4), 25_000),
        )
    )
    examples = [(text if i < 10 else "harmless", i < 10, i % 5) for i in range(100)]
    lexicon, _ = learn_lexicons(
        frame(spark, "text string, label boolean, fold bigint", examples), folds=5
    )
    assert lexicon.weigh(pa.array(text.split()))[0].min() > 0


def test_scores_all_edge_case_documents(spark, model):
    scored = score_toxicity(
        make_edge_case_documents(spark, "score", "predicted"), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 and row.predicted == 0 for row in scored
    )
    assert len({row.score for row in scored if not (row.text or "").strip()}) == 1
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (3, 0)], [(1, 1), (6, 0), (8, 1)]]
)
def test_training_with_few_or_no_labels_produces_usable_model(spark, labels):
    score_texts = train_toxicity_model(
        make_edge_case_documents(spark, "label", "fold"),
        frame(spark, LABEL_SCHEMA, labels),
    ).scores
    (score,) = score_texts(pa.array([prose(1)]))
    assert 0 <= score <= any(toxic for _, toxic in labels)
