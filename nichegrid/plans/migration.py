"""Migrate the data folder of a single-machine pipeline, without needing its dump or its daily grids.

Such a folder holds the enriched snapshot as one JSON file, the whole temperature field as one array archive, and
optionally a folder of per-species checkpoints. These are converted to the outputs of the snapshot, footprint and field
jobs, so that publishing, tile rendering and field updates can run on them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.operators.counts import (
    FOOTPRINT_KEYS,
    has_position,
    filter_by_species,
    total,
)
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.plans.field import write_archive_field
from nichegrid.plans.layout import Layout
from nichegrid.session import run_concurrently, materialize
from nichegrid.sinks.files import copy_files, list_files
from nichegrid.sinks.snapshot import write_enriched_snapshot
from nichegrid.sinks.tables import write_table, write_tables
from nichegrid.sources.archives import read_archive_files
from nichegrid.sources.checkpoints import (
    get_latest_frames,
    frame_cells,
    parse_checkpoints,
    read_checkpoint_files,
)
from nichegrid.sources.snapshot import Snapshot, read_snapshot_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataFolder:
    """The paths of a data folder's three inputs. The ``checkpoints`` folder need not exist."""

    snapshot: str
    archive: str
    checkpoints: str

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        snapshot: str | None = None,
        archive: str | None = None,
        checkpoints: str | None = None,
    ) -> DataFolder:
        """Discover any paths not given: the single ``.json`` file, ``.npz`` file and folder of ``.json`` files."""

        def resolve_single_path(
            description: str, candidates: list[str], default: str | None = None
        ) -> str:
            if len(candidates) > 1:
                raise SchemaError(
                    f"name {description}: it could be any of {', '.join(candidates)}"
                )
            if not (candidates or default):
                raise MissingInputError(f"{description} not found in {folder}")
            return candidates[0] if candidates else default

        def contains_json_files(path: str) -> bool:
            return not path.endswith(".json") and storage.has_child_with_suffix(
                spark, path, ".json"
            )

        names = storage.list_children(
            spark, storage.require_path(spark, folder, "the data folder")
        )
        entries = [
            f"{folder}/{name}" for name in names if not name.startswith(("_", "."))
        ]
        return cls(
            snapshot
            or resolve_single_path(
                "the species snapshot",
                [path for path in entries if path.endswith(".json")],
            ),
            archive
            or resolve_single_path(
                "the temperature archive",
                [path for path in entries if path.endswith(".npz")],
            ),
            checkpoints
            or resolve_single_path(
                "the checkpoint folder",
                [*filter(contains_json_files, entries)],
                Layout(folder).checkpoints,
            ),
        )


@dataclass(frozen=True)
class MigrationReport:
    """The number of migrated ``species``, the migrated ``months``, and the number of ``skipped_checkpoints``."""

    species: int
    months: list[str]
    skipped_checkpoints: int


def migrate_data_folder(
    spark: SparkSession, source: str | DataFolder, folder: str
) -> MigrationReport:
    """Atomically replace the species list, density grid, counts, snapshot, checkpoints and field in ``folder``.

    The source is not modified. Its snapshot and archive must be readable. Unusable checkpoints are skipped and
    listed with their ``problem`` in the ``skipped_checkpoints`` table. Entries for the same cell are summed, and
    those without coordinates or a count are dropped.
    """
    source_paths = (
        source if isinstance(source, DataFolder) else DataFolder.at(spark, source)
    )
    output_path = storage.qualify_path(spark, folder)
    if nested_paths := [
        path
        for path in vars(source_paths).values()
        if storage.qualify_path(spark, path).startswith(f"{output_path}/")
    ]:
        raise SchemaError(
            f"choose another output folder: {nested_paths[0]} lies inside {folder}"
        )
    archives = read_archive_files(
        spark,
        storage.require_path(spark, source_paths.archive, "the temperature archive"),
    )
    snapshot = read_snapshot_file(spark, source_paths.snapshot)
    with storage.replacing_in(spark, folder, retiring=["checkpoints"]) as staging_dir:
        staging = Layout(staging_dir)
        field_report, species_count, skipped_count = run_concurrently(
            spark,
            lambda: write_archive_field(archives, staging.field),
            lambda: _migrate_snapshot(snapshot, staging),
            lambda: _migrate_checkpoints(
                source_paths.checkpoints, snapshot.species, staging
            ),
        )
    if skipped_count:
        log.warning(
            "%d checkpoints are left out; see %s",
            skipped_count,
            Layout(folder).skipped_checkpoints,
        )
    return MigrationReport(species_count, field_report.written, skipped_count)


def _sum_valid_cells(cells: DataFrame, *keys: str) -> DataFrame:
    return total(cells.filter(has_position() & F.col("n").isNotNull()), *keys)


def _migrate_snapshot(snapshot: Snapshot, layout: Layout) -> int:
    cells, annual = snapshot.count_tables()
    counts = {
        "footprints": _sum_valid_cells(cells, *FOOTPRINT_KEYS),
        "annual_counts": annual,
    }
    snapshot_tables, count_tables = run_concurrently(
        cells.sparkSession,
        lambda: write_tables(
            layout.folder, {"species": snapshot.species, "density": snapshot.density}
        ),
        lambda: write_tables(layout.counts, counts),
    )
    write_enriched_snapshot(layout.snapshot, snapshot, *count_tables.values())
    return snapshot_tables["species"].count()


def _migrate_checkpoints(folder: str, species: DataFrame, layout: Layout) -> int:
    spark = species.sparkSession
    parsed = materialize(parse_checkpoints(read_checkpoint_files(spark, folder)))
    frames = get_latest_frames(filter_by_species(parsed.filter("complete"), species))
    used_files = materialize_with_broadcast_hint(frames.select("file_name").distinct())
    metadata = parsed.selectExpr(
        "file_name",
        "aphia_id",
        "complete",
        "size(frames) > 0 AS has_frames",
        "true AS is_whole",
    )
    listed_species = species.selectExpr("aphia_id", "true AS is_listed").distinct()
    problem_expr = """CASE WHEN NOT endswith(file_name, '.json') THEN 'stray' WHEN is_whole IS NULL THEN 'unreadable'
                      WHEN complete IS NOT TRUE THEN 'incomplete' WHEN is_listed IS NULL THEN 'unlisted'
                      WHEN has_frames THEN 'superseded' ELSE 'empty' END AS problem"""
    unused_files = lookup(
        list_files(spark, folder), used_files, ["file_name"], "left_anti"
    )
    skipped = (
        unused_files.join(metadata, "file_name", "left")
        .join(listed_species, "aphia_id", "left")
        .selectExpr("file_name", problem_expr)
    )
    monthly = _sum_valid_cells(frame_cells(frames), "aphia_id", "ym", "lng", "lat")
    skipped_count, *_ = run_concurrently(
        spark,
        lambda: write_table(skipped, layout.skipped_checkpoints).count(),
        lambda: write_tables(layout.counts, {"monthly_cells": monthly}),
        lambda: storage.exists(spark, folder)
        and copy_files(used_files, folder, layout.checkpoints),
    )
    return skipped_count
