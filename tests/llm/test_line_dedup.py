"""Tests for line deduplication, checked against a pure Python implementation and the reference SQL."""

import random
import re
from collections import Counter, defaultdict

import pytest

from nichegrid.llm import line_dedup
from nichegrid.llm.line_dedup import (
    LineDedupConfig,
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from nichegrid.llm.queries import deduplicated_lines
from nichegrid.llm.statements import LINE_DEDUP_SQL
from tests.builders import frame, rows, force_many_partitions
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    run_reference_sql,
    with_conflicting_columns,
    write_documents,
)

BOILERPLATE_NOTICE = "All rights in this made-up page are reserved by nobody."


def brute_force(docs, config):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    occurrences = defaultdict(lambda: defaultdict(list))
    for doc_id, text in docs:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[normalize_line(line)][doc_id].append(position)

    def should_keep(doc_id, position, key):
        if len(key) < config.min_chars or len(occurrences[key]) < config.min_documents:
            return True
        canonical_id = (max if config.keeper == "largest" else min)(
            occurrences[key].keys() - {None}, default=None
        )
        return doc_id == canonical_id and (
            not config.once or position == min(occurrences[key][canonical_id])
        )

    expected = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep(doc_id, position, normalize_line(line))
        ]
        expected.append(
            (
                doc_id,
                text if kept_lines == lines else "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return expected


def make_corpus_with_duplicate_lines():
    """Build a corpus with boilerplate in most documents, lines near both thresholds, and normalization edge cases."""
    rng = random.Random(0)
    variants = [
        BOILERPLATE_NOTICE,
        f" \t{BOILERPLATE_NOTICE.upper()}\r",
        f"{BOILERPLATE_NOTICE} ",
        "É" * 40,
        "é" * 40,
        "é" * 39,
    ]
    variants.append(f"É {BOILERPLATE_NOTICE.upper()}")
    line_pool = [
        *variants,
        f"É {BOILERPLATE_NOTICE}",
        "\U0001f40b" * 39,
        "",
        " ",
        *(prose(seed, 12) for seed in range(400)),
    ]
    weights = [300, 50, *[3] * 9, *[1] * 400]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.choice([1, 3, 8, 8, 8, 8, 70])))
        for _ in range(240)
    ]
    sparse_text = "\n".join(
        BOILERPLATE_NOTICE if position in (0, 63, 64, 700, 4_999) else "short"
        for position in range(5_000)
    )
    return list(enumerate([sparse_text, *texts, None, "", "\n"], 100))


@pytest.mark.parametrize(
    "shared",
    [
        LineDedupConfig(),
        LineDedupConfig(0, 1, "smallest", once=True),
        LineDedupConfig(40, 200),
    ],
)
def test_dedup_matches_brute_force_on_synthetic_and_edge_case_documents(spark, shared):
    docs = [
        *make_corpus_with_duplicate_lines(),
        *EDGE_CASE_ROWS,
        (None, BOILERPLATE_NOTICE),
        (900, BOILERPLATE_NOTICE),
        (900, BOILERPLATE_NOTICE),
        (900, f"x\n{BOILERPLATE_NOTICE}\n{BOILERPLATE_NOTICE}"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, docs), "keep", "n_lines", "text_hash", "position"
    )
    with force_many_partitions(spark):
        deduped_df = drop_duplicate_lines(docs_df, shared)
        actual = rows(deduped_df.select("doc_id", "text", "n_lines", "n_dropped"))
    assert Counter(actual) == Counter(brute_force(docs, shared))
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_documents(tmp_path, make_corpus_with_duplicate_lines()),
    ):
        actual = rows(deduplicated_lines(spark, data_dir))
        assert actual == run_reference_sql(LINE_DEDUP_SQL, data_dir, "documents")
    assert any(n_dropped for _, _, n_dropped, _ in actual)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    long_text = "\n".join(
        BOILERPLATE_NOTICE if position in (1, 640, 703) else ""
        for position in range(2_000)
    )
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [long_text, BOILERPLATE_NOTICE]),
        LineDedupConfig(min_documents=2),
    )
    (bitmap_row,) = bitmaps_df.collect()
    assert (bitmap_row.doc_id, [tuple(word) for word in bitmap_row.keep]) == (
        0,
        [(0, ~2), (9, 2**63 - 2)],
    )
    result_df = apply_bitmaps(documents(spark, [f"\n{BOILERPLATE_NOTICE}"]), bitmaps_df)
    assert rows(result_df) == [(0, f"\n{BOILERPLATE_NOTICE}", 2, 0)]


def test_skewed_line_is_range_partitioned_without_python_udfs(spark, monkeypatch):
    intermediate_dfs = {}
    original_stored = line_dedup.stored
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df, label: original_stored(
            intermediate_dfs.setdefault(label, df), label
        ),
    )
    with force_many_partitions(spark):
        deduped_df = drop_duplicate_lines(
            documents(
                spark,
                [f"{BOILERPLATE_NOTICE}\n{prose(seed, 12)}" for seed in range(3_000)],
            )
        )
        partition_sizes = (
            intermediate_dfs["repeats"]
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert rows(deduped_df.filter("n_dropped = 0").select("doc_id")) == [(2_999,)]
    assert max(
        size for _, size in partition_sizes
    ) < 1_500 and "rangepartitioning" in get_physical_plan(intermediate_dfs["repeats"])
    assert not any(
        re.search("Python|Arrow", get_physical_plan(df))
        for df in (deduped_df, *intermediate_dfs.values())
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()
