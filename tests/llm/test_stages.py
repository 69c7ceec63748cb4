"""Test stage materialization, resuming after a failure, and the pipeline and operator CLIs."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from nichegrid.llm.__main__ import main
from nichegrid.llm.stages import materialize_stages
from tests.builders import get_file_stats, rows
from tests.llm.corpus import documents, prose


@pytest.fixture
def corpus(spark, tmp_path):
    pq.write_table(
        documents(spark, map(prose, range(12))).toArrow(),
        tmp_path / "documents.parquet",
    )
    return str(tmp_path)


def make_filter_stages(**conditions):
    return [
        (name, lambda _, docs, __, condition=condition: docs.filter(condition))
        for name, condition in conditions.items()
    ]


def test_resume_reuses_completed_stages_and_rebuilds_stale_ones(
    spark, corpus, tmp_path
):
    def run(resume, **conditions):
        results = materialize_stages(
            spark, make_filter_stages(**conditions), corpus, f"{tmp_path}/out", resume
        )
        return [(result.rows, result.reused) for result in results]

    assert run(True, first="doc_id < 10", second="doc_id > 2") == [
        (10, False),
        (7, False),
    ]
    with pytest.raises(PySparkException, match="out of order"):
        run(
            False,
            first="doc_id < 5",
            second="assert_true(doc_id != 3, 'out of order') IS NULL",
        )
    assert len(pq.read_table(tmp_path / "out" / "second")) == 7

    stats_before = get_file_stats(tmp_path / "out" / "first")
    assert run(True, first="doc_id < 5", second="doc_id > 2", third="false") == [
        (5, True),
        (2, False),
        (0, False),
    ]
    assert get_file_stats(tmp_path / "out" / "first") == stats_before


def test_pipeline_cli_reports_each_stage(spark, corpus, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*make_filter_stages(few="doc_id < 3"), corpus_pipeline.STAGES[-1]],
    )
    corpus_pipeline.main(["--input", corpus, "--output", f"{tmp_path}/out"])
    assert (
        capsys.readouterr().out.split()
        == "few built 3 rows packing built 3 rows".split()
    )


def test_operator_cli_writes_output_or_reports_missing_table(
    spark, corpus, tmp_path, capsys
):
    path_args = ["--input", corpus, "--output", f"{tmp_path}/out"]
    assert main(["secret_spans", *path_args]) == 0
    actual = pq.read_table(
        tmp_path / "out" / "secret_spans", columns=["doc_id", "spans"]
    )
    assert rows(actual) == [(doc_id, "") for doc_id in range(12)]
    assert main(["url_verdicts", *path_args]) == 1
    assert "table pages" in capsys.readouterr().err
