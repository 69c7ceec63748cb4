"""Read per-species checkpoints of monthly frames, tolerating corrupt files left by an interrupted run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.functions.jsontext import lenient_cast_sql
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.session import materialize, get_shuffle_partitions
from nichegrid.sources.documents import (
    read_json_files,
    explode_cells,
    parse_valid_documents,
)

# Parsed cells use far more memory than their JSON text, so frames stay strings until they are exploded into rows.
CHECKPOINT_SCHEMA = """aphia_id: string, scientific_name: string, `group`: string, grid_precision: string,
    complete: boolean, frames: map<string, string>"""

_CELLS_SCHEMA = "array<array<double>>"


def read_checkpoint_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's checkpoints as ``file_name`` and ``body``. A missing folder gives an empty DataFrame."""
    return read_json_files(spark, folder, missing_ok=True)


def parse_checkpoints(files: DataFrame) -> DataFrame:
    """Parse the valid ``.json`` files into checkpoint columns, ignoring fields that are not in the schema.

    An ``aphia_id`` of 7.0 or "7" is cast to 7. A non-numeric value becomes null, and the file is still included.
    """
    parsed = parse_valid_documents(
        files.filter("endswith(file_name, '.json')"), CHECKPOINT_SCHEMA
    )
    return parsed.withColumn("aphia_id", F.expr(lenient_cast_sql("aphia_id", "bigint")))


def parse_complete_checkpoints(files: DataFrame) -> DataFrame:
    """Parse checkpoints and keep only those marked complete."""
    return parse_checkpoints(files).filter("complete")


def explode_checkpoint_frames(checkpoints: DataFrame) -> DataFrame:
    """Return one row per file and month ``ym``, with its index ``frame_no`` and its parsed ``cells``.

    Non-numeric values in ``cells`` become null.
    """
    return _parse_frame_cells(_explode_raw_frames(checkpoints))


def get_latest_frames(checkpoints: DataFrame) -> DataFrame:
    """Return the ``explode_checkpoint_frames`` rows of each species' last file, by name, that contains frames.

    Frames are repartitioned before parsing and then materialized, so that a large species is processed in parallel.
    """
    raw_frames = _explode_raw_frames(checkpoints).filter("aphia_id IS NOT NULL")
    frames = materialize(
        _parse_frame_cells(
            raw_frames.repartition(
                get_shuffle_partitions(raw_frames.sparkSession), "file_name", "frame_no"
            )
        )
    )
    latest_files = materialize_with_broadcast_hint(
        frames.groupBy("aphia_id").agg(F.expr("max(file_name) AS file_name"))
    )
    return lookup(frames, latest_files, ["aphia_id", "file_name"])


def frame_cells(frames: DataFrame) -> DataFrame:
    """Explode the output of ``explode_checkpoint_frames`` into one row per stored cell."""
    return explode_cells(
        frames, "cells", *(column for column in frames.columns if column != "cells")
    )


def _explode_raw_frames(checkpoints: DataFrame) -> DataFrame:
    metadata_cols = (
        "file_name",
        "aphia_id",
        "scientific_name",
        "`group` AS display_group",
    )
    return checkpoints.selectExpr(
        *metadata_cols, "posexplode(frames) AS (frame_no, ym, cells)"
    )


def _parse_frame_cells(frames: DataFrame) -> DataFrame:
    # from_json is faster but rejects the whole frame on a single type mismatch, so fall back to variant parsing.
    lenient_cells = F.try_variant_get(F.try_parse_json("cells"), "$", _CELLS_SCHEMA)
    return frames.withColumn(
        "cells", F.coalesce(F.from_json("cells", _CELLS_SCHEMA), lenient_cells)
    )
