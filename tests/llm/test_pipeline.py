"""Test each pipeline stage on synthetic cases and each built-in query on the sample tables."""

import hashlib
import re
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from nichegrid import session
from nichegrid.llm import queries
from nichegrid.llm.stages import run_stages
from nichegrid.llm.tables import stored
from tests.builders import get_file_stats, frame, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    column,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.llm.test_near_duplicates import (
    TRIGRAM_SIMILARITY,
    brute_force,
    apply_random_edits,
)
from tests.llm.test_neighbours import cosines

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_labels(spark, directory, labels):
    pq.write_table(
        frame(spark, "doc_id bigint, quality int", labels).toArrow(),
        directory / "labels.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 150) for doc_id in range(100, 400)}
    low_quality = {
        doc_id: prose(doc_id, 150).replace(" ", "$$ ") for doc_id in range(400, 440)
    }  # deliberately corrupted
    duplicates = {500: clean[100], 501: apply_random_edits(clean[101], 0, 1)}
    with_secret = {600: f"{prose(600)} password=0123456789abcdef"}  # fake credential
    texts = [*(clean | low_quality | duplicates | with_secret).items(), *EDGE_CASE_ROWS]
    records = [
        (*row, ["en", "de", None][i % 3], ["a", "a", "a", None][i % 4], None)
        for i, row in enumerate(texts)
    ]
    write_labels(
        spark, tmp_path, [(doc_id, int(doc_id < 400)) for doc_id in range(350, 420)]
    )

    docs = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, records), "kept", "topic", "length"
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            stored(stage(spark, results[-1] if results else docs, str(tmp_path)), name)
        )
    filtered, deduplicated, redacted, mixed, packed = (
        result.collect() for result in results
    )

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert {row.doc_id for row in filtered} == {
        *clean,
        *duplicates,
        *with_secret,
        6,
        8,
        None,
        -(2**63),
    }
    assert {row.doc_id for row in filtered} - {
        row.doc_id for row in deduplicated
    } == set(duplicates)
    assert len(deduplicated) == len(filtered) - 3
    assert {row[:2] for row in redacted} - {row[:2] for row in deduplicated} == {
        (600, f"{prose(600)} password=[REDACTED]")
    }
    assert len(redacted) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in redacted
    )
    assert set(mixed) < set(redacted) and mixed
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_run_cleans_up_unredacted_text_and_preserves_unrelated_files(
    spark, tmp_path, monkeypatch
):
    # Every document contains a fake credential.
    records = [
        (doc_id, f"{prose(doc_id // 2)} password=madeUpSecretValue", "en", "web", None)
        for doc_id in range(40)
    ]
    pq.write_table(
        frame(spark, DOCUMENT_SCHEMA, records).toArrow(), tmp_path / "documents.parquet"
    )
    write_labels(spark, tmp_path, [])
    session.scratch_root(spark)
    scratch_dir = tmp_path / "scratch"
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    monkeypatch.setattr(session, "scratch_root", lambda _: str(scratch_dir))
    stored(spark.range(3), "other")
    stats_before = get_file_stats(scratch_dir)
    existing_checkpoints = set(checkpoint_dir.glob("*/part-*"))

    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    with pytest.raises(ZeroDivisionError):
        run_stages(
            spark,
            [("copy", lambda _, docs, __: docs), ("failing", lambda *_: 1 / 0)],
            str(tmp_path),
        )
    stats_after = get_file_stats(scratch_dir)
    assert stats_before.items() <= stats_after.items() and {
        name.split("-")[0] for name in stats_after
    } == {"other", "packing"}
    for path in set(checkpoint_dir.glob("*/part-*")) - existing_checkpoints:
        with suppress(
            FileNotFoundError
        ):  # Spark may clean up the checkpoint before it is read
            assert b"Secret" not in path.read_bytes()


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    pq.write_table(
        frame(spark, DOCUMENT_SCHEMA, []).toArrow(), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_packed_segment_checksums_match_token_ids(spark, sample_dir):
    token_ids = queries.load_word_encoder().encode(
        pq.read_table(f"{sample_dir}/documents.parquet")["text"].combine_chunks()
    )
    segments = queries.pack_sequences(spark, sample_dir).collect()
    assert 4 * sum(segment.length for segment in segments) == sum(map(len, token_ids))
    assert all(
        s.ids_crc32
        == zlib.crc32(token_ids[s.doc_id][4 * s.start : 4 * (s.start + s.length)])
        for s in segments
    )


def test_held_out_labels_do_not_affect_toxicity_scores(spark, sample_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = zip(
        column(sample_dir, "labels", "doc_id"), column(sample_dir, "labels", "toxic")
    )
    flipped_df = frame(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in labels],
    )
    pq.write_table(flipped_df.toArrow(), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    scores = rows(queries.toxicity_scores(spark, sample_dir))
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.7)
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == scores


def test_nearest_neighbours_and_duplicate_groups_match_brute_force(spark, sample_dir):
    similarities = cosines(np.array(column(sample_dir, "embeddings", "embedding")))
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(similarities), 50)
        for vec_id in np.argsort(-similarities[query_id])[:5].tolist()
    }
    actual = set(
        rows(queries.nearest_neighbours(spark, sample_dir).select("query_id", "vec_id"))
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    texts = column(sample_dir, "documents", "text")
    assert rows(queries.duplicate_groups(spark, sample_dir)) == brute_force(
        texts, TRIGRAM_SIMILARITY
    )


def test_secret_spans_match_regex_scan_and_include_random_strings(
    spark, sample_dir, tmp_path
):
    patterns = [
        (
            "assign",
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    # Fake credentials on both sides of each pattern's minimum length.
    injected = [
        f"\U0001f40b API_key' = \"{'a1' * 8}",
        "token=short_token=abcdefghijkl",
        "secret: elevenchars",
        None,
    ]
    injected += [
        f"AKIA{'Q' * 13} AKIA{'7' * 16} {'f' * 15}",
        "see Zk9x/Qp2LmV7tR4wYb8NcJ3hGd6sXa1E here",
    ]
    texts = [*column(sample_dir, "documents", "text"), *injected]
    actual = sorted(
        queries.secret_spans(
            spark, write_documents(tmp_path, enumerate(texts))
        ).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        spans_by_kind = [
            [
                (match.start(), f"{kind}:{match.start()}:{match.end()}")
                for match in re.finditer(pattern, text or "", re.ASCII)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in patterns
        ]
        expected_spans = [
            span for _, span in sorted(sum(spans_by_kind, []), key=lambda span: span[0])
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == list(map(len, spans_by_kind))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
    assert actual[-1].spans == "random:4:36"


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # Fake credentials.
    expected = {
        '\U0001f40b Api_Key\' = "wordwordword"': "assign:2:26",
        f"secret:AKIA{'1' * 16}": "assign:0:27,access:7:27,hex:11:27",
        f"{'0' * 15}apikey=wordwordword": "hex:0:16,assign:15:34",
        f"AKIA{'Z' * 9}TOKEN=wordwordword": "access:0:18,assign:13:31",
        "password = elevenchars": "",
    }
    actual = sorted(
        queries.secret_spans(
            spark, write_documents(tmp_path, enumerate(expected))
        ).collect()
    )
    for row, expected_spans in zip(actual, expected.values(), strict=True):
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.quality_verdicts, "documents", "doc_id"),
        (queries.masked_likelihood, "documents", "doc_id"),
        (queries.importance_sample, "documents", "doc_id"),
        (queries.source_mixture, "documents", "doc_id"),
        (queries.url_verdicts, "pages", "page_id"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, sample_dir, query, table, key):
    assert sorted(query(spark, sample_dir).toArrow()[key].to_pylist()) == sorted(
        column(sample_dir, table, key)
    )
