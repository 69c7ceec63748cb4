"""Test secret scanning: patterns on handwritten cases, Markov models on held-out strings. All credentials are fake."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from nichegrid.llm.models import markov
from nichegrid.llm.secret_samples import bootstrap_samples
from nichegrid.llm.secret_scan import find_secrets, redact_secrets, train_secret_model
from tests.builders import frame, rows
from tests.llm.corpus import documents, make_edge_case_documents, prose

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName max_connection_pool_size DEFAULT_REQUEST_TIMEOUT
    internationalization src/main/java/org/example content-security-policy Donaudampfschifffahrt XMLHttpRequestUpload
    blog/2019/07/holiday-pictures ------------------------ NullPointerException test_user_can_log_in_2
    2021-03-04_report_final aaaaaaaaaaaaaaaaaaaaaaaax ________________________
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        bootstrap_samples(documents(spark, map(prose, range(200))))
    )


def detect_secret_kinds(model, texts):
    return [{span.kind for span in spans} for spans in model.spans(pa.array(texts))]


def test_markov_chain_is_normalized_and_favours_observed_transitions():
    transitions, text_indices = markov.encode_transitions(["abc", "", "abé"])
    assert text_indices.tolist() == [0, 0, 0, 2, 2]
    log_probs = markov.log_probabilities(
        np.bincount(transitions, minlength=markov.NUM_TRANSITIONS)
    )
    assert np.exp(log_probs).reshape(-1, markov.NUM_STATES).sum(
        axis=1
    ) == pytest.approx(1)
    assert (
        log_probs[markov.encode_transitions(["abc"])[0]].sum()
        > log_probs[markov.encode_transitions(["cba"])[0]].sum() + 5
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789abcdef",
        string.ascii_letters + string.digits + "-_",
        string.ascii_uppercase + "234567",
    ],
)
def test_detects_held_out_keys_without_patterns(model, alphabet):
    rng = random.Random(0)
    texts = [
        f"see {''.join(rng.choices(alphabet, k=rng.randint(24, 48)))} there"
        for _ in range(200)
    ]
    assert (
        np.mean(["random" in kinds for kinds in detect_secret_kinds(model, texts)])
        >= 0.95
    )


def test_held_out_identifiers_and_long_words_are_not_flagged(model):
    texts = [
        *IDENTIFIERS,
        *(prose(seed, 6).replace(" ", "") for seed in range(1000, 1100)),
    ]
    assert [
        text
        for text, kinds in zip(texts, detect_secret_kinds(model, texts))
        if "random" in kinds
    ] == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('\U0001f40b Api_Key\' = "wordwordword"', [("assign", 14, 26)]),
        ("passwd:wordwordwor", []),
        ("token=token: wordwordwordword", []),
        ("to\u212aen=wordwordword token\t=wordwordword", []),
        ("password=0123456789abcdef", [("assign", 9, 25), ("hex", 9, 25)]),
        ("0123456789abcde 0123456789ABCDEF", []),
        (f"AKIA{'Z' * 13} xAKIA{'Z' * 14}", [("access", 19, 37)]),
        (
            f"secret:AKIA{'1' * 16}",
            [("assign", 7, 27), ("access", 7, 27), ("hex", 11, 27)],
        ),
    ],
)
def test_patterns_enforce_min_length_and_report_code_point_offsets(
    model, text, expected
):
    (spans,) = model.spans(pa.array([text]))
    assert [span for span in spans if span.kind != "random"] == expected


def test_redaction_merges_overlapping_spans_and_covers_end_of_long_text(spark, model):
    long_text = prose(1, 30_000)
    docs = documents(
        spark,
        ["é password=0123456789abcdef, ok", f"{long_text} x9Qm2Zr7Lp4Vt8Kc1Wb6Hn3J"],
    )
    redacted_df = redact_secrets(docs, model)
    assert rows(redacted_df) == [
        (0, "é password=[REDACTED], ok"),
        (1, f"{long_text} [REDACTED]"),
    ]
    assert find_secrets(redacted_df, model).filter("size(secrets) > 0").isEmpty()


def test_edge_case_documents_are_scanned_and_left_unchanged(spark):
    docs = make_edge_case_documents(spark, "secrets", "redacted", "word")
    model = train_secret_model(bootstrap_samples(docs))
    assert rows(redact_secrets(docs, model)) == rows(docs)
    assert [row.secrets for row in find_secrets(docs, model).collect()] == [
        []
    ] * docs.count()
    assert find_secrets(docs.limit(0), model).isEmpty()


def test_falls_back_to_patterns_without_samples_of_both_classes(spark):
    samples_df = frame(
        spark,
        "text string, is_random boolean",
        [("word", False), (None, True), ("x", None), ("", False)],
    )
    assert detect_secret_kinds(
        train_secret_model(samples_df), ["0123456789abcdef"]
    ) == [{"hex"}]
