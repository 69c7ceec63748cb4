"""Resume an interrupted checkpoint export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichegrid.operators.counts import filter_by_species
from nichegrid.session import materialize
from nichegrid.settings import FOOTPRINT_PRECISION, START_YEAR
from nichegrid.sinks.checkpoints import FILE_NAME_EXPR, upsert_checkpoints
from nichegrid.sinks.files import archive_files, list_files
from nichegrid.sources.checkpoints import (
    parse_complete_checkpoints,
    read_checkpoint_files,
)


def resume_checkpoints(
    folder: str,
    monthly_df: DataFrame,
    species_df: DataFrame,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Reconcile ``folder`` to exactly one complete checkpoint per species in ``monthly_df``, with minimal writes.

    Returns the ``action`` taken on each ``file_name``: 'kept', 'rebuilt', 'created' or 'removed'. Invalid and
    unexpected files are moved to ``_replaced`` next to the folder.
    """
    spark = monthly_df.sparkSession
    existing_df = list_files(spark, folder).selectExpr("file_name", "true AS found")
    status_df = parse_complete_checkpoints(
        read_checkpoint_files(spark, folder)
    ).selectExpr(
        "file_name",
        f"file_name = {FILE_NAME_EXPR} AND grid_precision = '{FOOTPRINT_PRECISION}' AND size(frames) > 0 AS finished",
    )
    expected_df = (
        monthly_df.select("aphia_id")
        .distinct()
        .selectExpr("aphia_id", f"{FILE_NAME_EXPR} AS file_name")
    )
    files_df = expected_df.join(status_df, "file_name", "left").join(
        existing_df, "file_name", "full"
    )
    action_sql = """CASE WHEN aphia_id IS NULL THEN 'removed'
                     WHEN finished THEN 'kept'
                     WHEN found THEN 'rebuilt'
                     ELSE 'created' END AS action"""
    actions_df = materialize(files_df.selectExpr("file_name", "aphia_id", action_sql))
    archive_files(actions_df.filter("action IN ('removed', 'rebuilt')"), folder)
    to_write_df = filter_by_species(
        monthly_df, actions_df.filter("action IN ('created', 'rebuilt')")
    )
    upsert_checkpoints(folder, to_write_df, species_df, start_year)
    return actions_df.drop("aphia_id")
