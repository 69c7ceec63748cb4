"""Tests for URL parsing, filter rules and model accuracy on held-out hosts. All URLs are synthetic."""

import re
import struct
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest

from nichegrid.llm.models.logistic import fit_logistic
from nichegrid.llm.queries import URL_RULES, url_verdicts
from nichegrid.llm.url_filter import (
    classify_urls,
    parse_urls,
    load_seed_labels,
    train_url_model,
)
from tests.builders import frame, rows
from tests.llm.corpus import column, get_physical_plan, prose, with_conflicting_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked boolean"


def make_url(index):
    name, page = prose(index, 2).split()
    spam_urls = {
        0: f"https://{name}casino{index}.example.org/{page}",
        1: f"https://{name}.example.org/buypills{page}",
    }
    return spam_urls.get(index % 5, f"https://{name}{index}.example.org/{page}")


def murmur3(state, text):
    """Compute Spark's Murmur3 ``hash`` of a string. Spark mixes in the bytes after the last 4-byte word one by one."""

    def rotate_left(value, bits):
        return (value % 2**32 * (2**32 + 1) >> 32 - bits) % 2**32

    data = text.encode()
    for word in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = state % 2**32 ^ len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % 2**32
    return state


@pytest.fixture(scope="module")
def model(spark):
    examples = [(make_url(i), i % 5 < 2) for i in range(300)]
    return train_url_model(
        frame(
            spark,
            LABELLED,
            [*examples, *[examples[0]] * 200, (None, True), ("x", None)],
        )
    )


def test_fit_logistic_converges_to_zero_gradient():
    features = [[0], [0], [0], [1], [1], [1]]
    labels = [True, True, False, True, False, False]
    weights, intercept = fit_logistic(features, labels, dimension=3, penalty=0)
    assert [*(weights[:2] + intercept), weights[2]] == pytest.approx(
        [np.log(2), -np.log(2), 0], abs=1e-4
    )


def test_classifies_held_out_hosts_without_python_udf_or_shuffle(spark, model):
    result_df = classify_urls(
        frame(spark, PAGES, [(i, make_url(i)) for i in range(1000, 1200)]), [], model
    )
    assert (
        sum(
            (row.verdict == "block") == (row.page_id % 5 < 2)
            for row in result_df.collect()
        )
        >= 196
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_longest_matching_rule_overrides_model(spark, model):
    cases = {
        "https://WWW.Example.com/en/buypills?x#y": (
            "www.example.com",
            "/en/buypills",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://casinoexample.com/en/": ("casinoexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/a://b.com/": ("net", "/es/a://b.com/", "net/es/", "block"),
        "https://a.example.com?next=/en/": ("a.example.com", "", None, "allow"),
        "https://Ä.example.net:80/fr/\n": ("Ä.example.net:80", "/fr/\n", None, "allow"),
        "https://bacasino7.example.org/ba": (
            "bacasino7.example.org",
            "/ba",
            None,
            "block",
        ),
        f"http://a.net/fr/{'é' * 50_000}": (
            "a.net",
            f"/fr/{'é' * 50_000}",
            "net/fr/",
            "block",
        ),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        frame(spark, PAGES, [*enumerate(cases), (None, None)]),
        "host",
        "verdict",
        "rule",
    )
    result_df = classify_urls(pages_df, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in rows(result_df)] == [cases[None], *cases.values()]


def test_seed_labels_meet_cross_validated_precision_and_recall(spark):
    labelled_df = parse_urls(load_seed_labels(spark)).selectExpr(
        "url", "blocked", "crc32(host) % 5 AS fold"
    )
    confusion = Counter(
        outcome
        for fold in range(5)
        for outcome in rows(
            classify_urls(
                labelled_df.filter(f"fold = {fold}"),
                [],
                train_url_model(labelled_df.filter(f"fold != {fold}")),
            ).select("blocked", "verdict")
        )
    )
    true_pos = confusion[True, "block"]
    false_neg = confusion[True, "allow"]
    false_pos = confusion[False, "block"]
    assert (
        true_pos / (true_pos + false_pos) >= 0.85
        and true_pos / (true_pos + false_neg) >= 0.75
    )


def test_query_blocks_unseen_spam_urls_unless_overridden_by_custom_labels(
    spark, tmp_path
):
    spam_urls = [
        "http://xxx.porn.io/adult",
        "http://warez.to/keygen/torrent",
        "http://best-slots.bet/jackpot",
    ]
    benign_urls = [
        "https://www.hedgerowlibrary.org/events/reading-group",
        "http://m.thistledown.example.net/en/204",
    ]
    pq.write_table(
        frame(spark, PAGES, [*enumerate(spam_urls + benign_urls)]).toArrow(),
        tmp_path / "pages.parquet",
    )
    assert not {url for url, _ in rows(load_seed_labels(spark))} & {
        *spam_urls,
        *benign_urls,
    }
    assert not re.search("Python|Arrow|RDD", get_physical_plan(load_seed_labels(spark)))
    assert [row[4] for row in rows(url_verdicts(spark, str(tmp_path)))] == [
        "block"
    ] * 3 + ["allow"] * 2
    inverted_labels_df = frame(
        spark, LABELLED, [(url, url in benign_urls) for url in spam_urls + benign_urls]
    )
    pq.write_table(inverted_labels_df.toArrow(), tmp_path / "url_labels.parquet")
    assert [row[4] for row in rows(url_verdicts(spark, str(tmp_path)))] == [
        "allow"
    ] * 3 + ["block"] * 2


def test_query_matches_python_reference(spark, sample_dir):
    model = train_url_model(load_seed_labels(spark))
    urls = column(sample_dir, "pages", "url")
    rules = dict.fromkeys(["example.com/en/", "net/es/", "net/fr/"], "block")
    rules |= dict.fromkeys(["com/", "www.example.com/en/"], "allow")
    expected = []
    for page_id, url in sorted(zip(column(sample_dir, "pages", "page_id"), urls)):
        host, slash, rest = (
            (url or "").partition("://")[2].split("#")[0].split("?")[0].partition("/")
        )
        host, path = host.encode().lower().decode(), slash + rest
        domains = [
            host.split(".", n_labels)[-1] for n_labels in range(host.count(".") + 1)
        ]
        matching_rules = [
            rule
            for rule in rules
            for domain in domains
            if (domain + path).startswith(rule)
        ]
        rule = max(matching_rules, key=len, default=None)
        buckets = {
            reduce(murmur3, padded[start : start + length], 42) % 2**15
            for padded in (f"^{host}$", f"^{path.lower()}$")
            for start in range(len(padded))
            for length in (3, 4, 5)
        }
        probability = 1 / (
            1
            + np.exp(
                -model.intercept - model.weights[[*buckets]].sum() / len(buckets) ** 0.5
            )
        )
        verdict = rules.get(rule, "block" if probability > 0.5 else "allow")
        expected.append(
            (page_id, host, path, rule, verdict, pytest.approx(probability, abs=1e-5))
        )
    assert rows(url_verdicts(spark, sample_dir)) == expected


def test_empty_training_set_blocks_nothing(spark):
    pages_df = frame(spark, PAGES, [(1, make_url(0))] * 2)
    untrained_model = train_url_model(frame(spark, LABELLED, []))
    assert (
        rows(
            classify_urls(pages_df, [], untrained_model).select(
                "verdict", "block_probability"
            )
        )
        == [("allow", 0.5)] * 2
    )
    assert classify_urls(pages_df.limit(0), URL_RULES, untrained_model).isEmpty()
