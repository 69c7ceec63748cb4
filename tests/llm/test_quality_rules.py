"""Test quality rules: text statistics against brute force, and learned decision lists on held-out examples."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from nichegrid.llm.models.decision_list import Condition, learn_rules
from nichegrid.llm.quality_rules import (
    DecisionList,
    evaluate_quality,
    keep_good_documents,
    learn_decision_list,
)
from tests.builders import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
    split_words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def text_of(number):
    """Generate prose that, depending on `number`, is clean, corrupted with symbols, or uppercased."""
    text = prose(number, 40 + number % 50)
    return {0: text.replace(" ", "## "), 1: text.upper()}.get(number % 7, text)


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b#", "\n"], [6, 2, 1], k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "a " * 8,
        "a " * 9,
        "go " * 30_000,
        " \n \nx\nx\r\nx\n",
    ]
    evaluated_df = evaluate_quality(documents(spark, texts), DecisionList())
    assert [
        row[1:] for row in rows(evaluated_df.select("doc_id", *COUNT_COLUMNS))
    ] == list(map(brute_force, texts))


def test_base_filter_word_count_and_repetition_thresholds_are_inclusive(spark):
    repeated_text = f"{prose(1, 15)} and {prose(1, 15)}"
    texts = [
        prose(2, 19),
        prose(2, 20),
        f"{repeated_text} {prose(3, 69)}",
        f"{repeated_text} {prose(3, 68)}",
    ]
    evaluated_df = evaluate_quality(documents(spark, texts), DecisionList())
    assert [kept for _, kept in rows(evaluated_df.select("doc_id", "kept"))] == [
        False,
        True,
        True,
        False,
    ]


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    x, y, z, noise = rng.random((4, 4000))
    labels = ((x > 0.6) & (y <= 0.5) | (z > 0.9)) ^ (rng.random(4000) < 0.01)
    rules = learn_rules(
        {"x": x, "y": y, "z": z, "noise": noise},
        labels,
        0.9,
        max_rules=9,
        max_conditions=4,
    )
    actual = {
        frozenset(
            (cond.statistic, cond.above, round(cond.threshold, 1)) for cond in rule
        )
        for rule in rules
    }
    assert actual == {
        frozenset({("x", True, 0.6), ("y", False, 0.5)}),
        frozenset({("z", True, 0.9)}),
    }
    assert (
        learn_rules({"noise": noise}, labels, 0.9, max_rules=9, max_conditions=4) == []
    )


def test_learned_rules_filter_held_out_documents_without_python_udf_or_shuffle(spark):
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 7 > 1)) for doc_id in range(140)]
    )
    rules = learn_decision_list(documents(spark, map(text_of, range(140))), labels_df)
    filtered_df = keep_good_documents(
        documents(spark, map(text_of, range(700, 840))), rules
    )
    assert [doc_id for doc_id, _ in rows(filtered_df)] == [
        doc_id for doc_id in range(140) if doc_id % 7 > 1
    ]
    assert "symbols_per_word >" in str(rules) and "capital_share >" in str(rules)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(filtered_df))
    assert get_physical_plan(filtered_df).count("Generate") == 1


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        ((Condition("words", True, 50),), (Condition("words", True, 30),))
    )
    evaluated_df = evaluate_quality(
        documents(spark, [prose(1, n_words) for n_words in (30, 31, 51)]), rules
    )
    assert rows(evaluated_df.select("doc_id", "rule")) == [
        (0, None),
        (1, "words > 30"),
        (2, "words > 50"),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(8, 1), (8, 0), (None, 0), (6, None), (1, 0)]],
    ids=["none", "unusable"],
)
def test_falls_back_to_base_filter_without_usable_labels_and_preserves_columns(
    spark, labels
):
    docs = make_edge_case_documents(spark, "kept", "n_words", "label", "rule")
    rules = learn_decision_list(docs, frame(spark, LABEL_SCHEMA, labels))
    assert rules == DecisionList()
    assert rows(keep_good_documents(docs, rules)) == [
        row for row in rows(docs) if len(split_words(row[1])) >= 20
    ]
    assert evaluate_quality(docs, rules).filter("kept").count() == 6
    assert keep_good_documents(docs.limit(0), rules).isEmpty()
