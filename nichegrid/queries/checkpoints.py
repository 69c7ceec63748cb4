"""Per-species checkpoints of monthly frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.operators import counts
from nichegrid.plans.checkpoints import resume_checkpoints
from nichegrid.plans.layout import Layout
from nichegrid.queries import inputs
from nichegrid.session import run_concurrently, materialize, new_scratch_path
from nichegrid.sinks.checkpoints import overwrite_checkpoints
from nichegrid.sinks.files import write_files
from nichegrid.sources.checkpoints import (
    explode_checkpoint_frames,
    parse_complete_checkpoints,
    frame_cells,
    read_checkpoint_files,
)


def read_monthly_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell from the landing zone's checkpoints that are well-formed and marked complete."""
    frames = explode_checkpoint_frames(
        parse_complete_checkpoints(inputs.table(spark, data_dir, "frame_checkpoints"))
    )
    return frame_cells(frames).select(
        "file_name", "ym", "pos", "aphia_id", "lng", "lat", "n"
    )


def write_monthly_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one checkpoint per curated species, then read them back and summarise each frame."""
    folder = Layout(new_scratch_path(spark, "frames")).checkpoints
    overwrite_checkpoints(folder, *_load_monthly_cells_and_species(spark, data_dir))
    cells = frame_cells(_read_stored_frames(spark, folder))
    return cells.groupBy(
        "file_name", "ym", "aphia_id", "scientific_name", "display_group"
    ).agg(
        F.expr("count(*) AS n_cells"),
        F.expr("sum(n) AS n_records"),
        F.expr("min_by(lng, pos) AS first_lng"),
        F.expr("min_by(lat, pos) AS first_lat"),
    )


def resume_monthly_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted export from the landing zone's checkpoints and return the action taken for each file."""
    folder = Layout(new_scratch_path(spark, "frames")).checkpoints
    (monthly_cells, species), _ = run_concurrently(
        spark,
        lambda: _load_monthly_cells_and_species(spark, data_dir),
        lambda: write_files(inputs.table(spark, data_dir, "frame_checkpoints"), folder),
    )
    actions = resume_checkpoints(folder, monthly_cells, species)
    file_stats = (
        _read_stored_frames(spark, folder)
        .groupBy("file_name")
        .agg(
            F.expr("count(DISTINCT ym) AS n_frames"),
            F.expr(
                "sum(aggregate(cells, 0L, (sum, cell) -> sum + bigint(get(cell, 2)))) AS n_records"
            ),
        )
    )
    return actions.join(file_stats, "file_name", "left")


def _load_monthly_cells_and_species(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records, species = inputs.load_records_and_species(spark, data_dir)
    return (
        materialize(
            counts.monthly_cells(
                counts.sightings(counts.filter_by_species(records, species))
            )
        ),
        species,
    )


def _read_stored_frames(spark: SparkSession, folder: str) -> DataFrame:
    return explode_checkpoint_frames(
        parse_complete_checkpoints(read_checkpoint_files(spark, folder))
    )
