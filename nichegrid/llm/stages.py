"""Run a pipeline of corpus stages, keeping only the final result or checkpointing each stage so runs can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.llm.tables import read_documents, stored
from nichegrid.session import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LINEAGE_FILE = "_origin.json"


@dataclass(frozen=True)
class StageOutcome:
    """The row count of a stage's output table, and whether the table was ``reused`` from an earlier run."""

    name: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_path: str | None = None,
) -> DataFrame:
    """Apply the stages in order to the documents in ``input_dir`` and return the materialized final result.

    The result is written to ``output_path``, which must not exist yet, or to shared scratch storage by default.
    Intermediate tables may contain data that a later stage removes, such as secrets, so they are deleted on both
    success and failure.
    """
    *upstream_stages, (last_name, last_stage) = stages
    docs = read_documents(spark, input_dir)
    output_path = output_path or new_scratch_path(spark, last_name)
    with scratch_scope(spark):
        for name, stage in upstream_stages:
            docs = stored(stage(spark, docs, input_dir), name)
        result = last_stage(spark, docs, input_dir)
        result.write.parquet(output_path, compression="zstd")
    return spark.read.schema(result.schema).parquet(output_path)


def materialize_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output: str,
    resume: bool = False,
) -> list[StageOutcome]:
    """Apply the stages in order to the documents in ``input_dir`` and write each result to ``<output>/<name>``.

    Each table is published only once complete and records its upstream table as lineage. With ``resume``, a table is
    reused if its upstream table is unchanged, so rerunning a stage also reruns all downstream stages. The first stage
    identifies its input by path only: do not resume after changing the tables in ``input_dir``.
    """
    storage.recover_pending_swaps(spark, output)
    docs = read_documents(spark, input_dir)
    upstream_id = storage.qualify_path(spark, input_dir)
    outcomes = []
    for name, stage in stages:
        table_path = f"{output}/{name}"
        lineage_path = f"{output}/{name}/{_LINEAGE_FILE}"
        reused = (
            resume
            and storage.exists(spark, lineage_path)
            and storage.read_json(spark, lineage_path)["made_from"] == upstream_id
        )
        if not reused:
            with scratch_scope(spark), storage.replacing(
                spark, table_path
            ) as staging_path:
                stage(spark, docs, input_dir).write.parquet(
                    staging_path, compression="zstd"
                )
                storage.write_json(
                    spark,
                    f"{staging_path}/{_LINEAGE_FILE}",
                    {"id": uuid.uuid4().hex, "made_from": upstream_id},
                )
        docs = spark.read.parquet(table_path)
        upstream_id = storage.read_json(spark, lineage_path)["id"]
        outcomes.append(StageOutcome(name, docs.count(), reused))
    return outcomes
