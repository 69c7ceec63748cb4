"""Tests for BM25 search, checked against brute-force scoring and the reference SQL."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nichegrid.llm.lexical_search import Bm25, group_identical_bags, rank_documents
from nichegrid.llm.queries import benchmark_search
from nichegrid.llm.statements import BENCHMARK_SEARCH_SQL
from tests.builders import frame, rows, force_many_partitions
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    run_reference_sql,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id string, text string"


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(items, docs, k, k1, b):
    bags = [(key, bag) for key, text in docs if (bag := Counter(extract_terms(text)))]
    n_docs = len(bags)
    total_length = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    expected = []
    for item_id in {item_id for item_id, _ in items}:
        terms, scored = [
            term
            for key, text in set(items)
            if key == item_id
            for term in extract_terms(text)
        ], []
        for doc_id, bag in bags:
            length_norm = 100 - b + b * bag.total() * n_docs // total_length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
                * (10**9 * tf // (1000 * tf + k1 * length_norm))
                for term in terms
                if (tf := bag[term])
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        expected += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_bytes"), [(20, 12, 25, 1 << 20), (3, 20, 100, 200)]
)
def test_ranking_matches_brute_force_on_synthetic_and_edge_case_documents(
    spark, k, k1, b, block_bytes
):
    # Two groups with tied scores and interleaved IDs. Within a group, documents differ only in terms no item contains.
    tied_docs = [(1000 - i, f"{['kelp', 'reef'][i % 2]} filler{i}") for i in range(120)]
    docs = [
        *((doc_id, prose(doc_id % 70, 20 + doc_id % 70)) for doc_id in range(100, 300)),
        *tied_docs,
        *EDGE_CASE_ROWS,
        (9, "KELP_kelp-ÜNÏ"),
    ]
    items = [
        ("passage", prose(33, 15)),
        ("passage", prose(33, 15)),
        ("tie", "kelp, Reef!"),
        ("twice", "kelp kelp reef"),
        ("two texts", prose(8, 9)),
        ("two texts", prose(10, 9)),
        (None, "Ünï\u00a0code \U0001f40b Ünï"),
        ("unknown", "zzz"),
        ("null", None),
        ("empty", ""),
        ("marks", "?!"),
    ]
    input_dfs = with_conflicting_columns(
        frame(spark, ITEM_SCHEMA, items), "rank"
    ), with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, docs), "bag", "m")
    with force_many_partitions(spark):
        actual = rows(rank_documents(*input_dfs, k, Bm25(k1, b), block_bytes))
    assert Counter(actual) == Counter(brute_force(items, docs, k, k1, b))


def test_query_matches_reference_sql(spark, sample_dir):
    assert rows(benchmark_search(spark, sample_dir)) == run_reference_sql(
        BENCHMARK_SEARCH_SQL, sample_dir, "documents", "benchmark"
    )


def test_groups_are_limited_before_shuffle_and_not_merged_on_hash_collision(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda bag, _: F.length(bag))
    bags_df = spark.range(900).selectExpr(
        "id AS doc_id", "binary(string(id % 2)) AS bag", "if(id = 7, 99L, 100L) AS m"
    )
    groups_df = group_identical_bags(bags_df, 3)
    assert rows(groups_df) == [
        (99, b"1", [7]),
        (100, b"0", [0, 2, 4]),
        (100, b"1", [1, 3, 5]),
    ]
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(groups_df))


@pytest.mark.parametrize(
    ("wanted", "texts"),
    [([], ["kelp"]), (["kelp"], []), (["kelp"], [None, "?"]), (["?"], ["a"])],
)
def test_returns_no_results_without_items_or_terms(spark, wanted, texts):
    items_df = frame(spark, ITEM_SCHEMA, [(text, text) for text in wanted])
    assert rank_documents(items_df, documents(spark, texts), 5).isEmpty()
