"""Incrementally update a published release with redelivered datasets and new daily grids.

An update has three steps. Each depends only on persisted state, so a rerun completes an interrupted update.

1. Apply pending deliveries to the counts, and recompute the months of the field whose sampled files changed.
2. Stage new versions of the outdated files and compare them with the published ones. The staged files and the action
   for every file are committed together as ``updates/<number>``.
3. Move the changed files into place and write the ``done`` marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.plans.field import update_field
from nichegrid.plans.footprints import apply_deliveries, read_counts
from nichegrid.plans.layout import Layout
from nichegrid.plans.publish import (
    DIGEST_SCHEMA,
    RELEASE_METADATA_FILE,
    Release,
    write_digests,
)
from nichegrid.plans.tiles import (
    MANIFEST_FILE,
    SOURCE_VERSIONS_FILE,
    render_outdated_tiles,
)
from nichegrid.session import run_concurrently, materialize, get_shuffle_partitions
from nichegrid.sinks.files import list_files, swap_staged_files
from nichegrid.sinks.png import decode_image
from nichegrid.sources.documents import read_document
from nichegrid.sources.snapshot import read_snapshot
from nichegrid.storage import SharedFolder

_FILES_SCHEMA = "path string, action string"
_SHARED_DOCUMENTS = ["species.json", "cells.json", "density.json"]
_DOCUMENT_PATTERN = (
    r"^((species|cells|density)\.json|(footprints|monthly)/.*\.(json|png))$"
)
_TILE_PATTERN = r"\.(json|png)$"
_NEEDS_UPLOAD = "action IN ('added', 'replaced')"
_TILES_PREFIX = "sst/"
_DONE_MARKER = "done"


def update_release(
    spark: SparkSession,
    folder: str,
    deliveries: DataFrame | None = None,
    grids: tuple[DataFrame, DataFrame] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Update the release in ``folder`` to match a full rebuild, without reading the dump, and return its file actions.

    ``deliveries`` are flat records; only each dataset's latest delivery is applied. ``grids`` holds the listing and the
    blocks of all daily grids. The species list is preserved, as is the release date unless ``as_of`` is given. Tiles
    are updated if the release has any. Files with unchanged content are not touched. See ``read_file_actions`` for the
    result's columns.
    """
    stored = Layout(folder)
    storage.recover_pending_swaps(spark, folder)
    last_update_number, recovered_actions = _recover_interrupted_update(spark, stored)
    catalog_path = storage.require_path(
        spark, f"{stored.published}/species.json", "an earlier release"
    )
    metadata = (
        storage.read_json(spark, f"{stored.digests}/{RELEASE_METADATA_FILE}") or {}
    )
    if as_of is None:
        as_of = date.fromisoformat(
            metadata.get("as_of")
            or read_document(spark, catalog_path, "generated string").first()[0]
        )

    run_concurrently(
        spark,
        lambda: deliveries is None or apply_deliveries(deliveries, folder),
        lambda: grids is None or update_field(*grids, stored.field, as_of),
    )
    update = Layout(f"{stored.updates}/{last_update_number + 1}")
    with storage.replacing(spark, update.folder) as staging_folder:
        document_actions, tile_actions = run_concurrently(
            spark,
            lambda: _stage_documents(
                spark, stored, Layout(staging_folder), as_of, metadata.get("id")
            ),
            lambda: _stage_tiles(spark, stored, Layout(staging_folder)),
        )
        _write_change_lists(
            _merge_sequential_actions(
                recovered_actions, document_actions.union(tile_actions)
            ),
            staging_folder,
        )
        storage.write_json(
            spark, f"{staging_folder}/{RELEASE_METADATA_FILE}", metadata.get("id")
        )
    _commit_staged_files(spark, stored, update)
    storage.write_json(spark, f"{update.folder}/{_DONE_MARKER}", True)
    return read_file_actions(spark, update.folder)


def read_file_actions(spark: SparkSession, update_folder: str) -> DataFrame:
    """Read each ``path`` published before or after an update and its ``action``: 'added', 'removed', 'replaced' or 'kept'.

    The sibling folders ``ship`` and ``withdraw`` list the paths to upload and to delete, one per line of text.
    """
    return spark.read.schema(_FILES_SCHEMA).parquet(f"{update_folder}/files")


def _recover_interrupted_update(
    spark: SparkSession, stored: Layout
) -> tuple[int, DataFrame | None]:
    """Return the last update's number and, if it was interrupted, finish its commit and also return its file actions.

    Those actions were never reported for upload, so they must be carried into the next update.
    """
    last_update_number = max(
        (
            int(name)
            for name in storage.list_children(spark, stored.updates)
            if name.isdecimal()
        ),
        default=0,
    )
    last_update = Layout(f"{stored.updates}/{last_update_number}")
    if not last_update_number or storage.exists(
        spark, f"{last_update.folder}/{_DONE_MARKER}"
    ):
        return last_update_number, None
    metadata = storage.read_json(spark, f"{stored.digests}/{RELEASE_METADATA_FILE}")
    if metadata and metadata["id"] != storage.read_json(
        spark, f"{last_update.folder}/{RELEASE_METADATA_FILE}"
    ):
        return last_update_number, None  # superseded by a full republish
    _commit_staged_files(spark, stored, last_update)
    return last_update_number, read_file_actions(spark, last_update.folder)


def _stage_documents(
    spark: SparkSession,
    stored: Layout,
    out: Layout,
    as_of: date,
    release_id: str | None,
) -> DataFrame:
    snapshot = read_snapshot(spark, stored.snapshot)
    counts = read_counts(spark, stored.counts)
    release = Release.of(snapshot, counts, stored.field, stored.checkpoints, as_of)
    digests, existing_files = run_concurrently(
        spark,
        lambda: write_digests(release, out.digests, release_id),
        lambda: materialize(
            _list_matching_files(spark, stored.published, _DOCUMENT_PATTERN)
        ),
    )
    file_digests = digests.withColumn(
        "file_name", F.expr("concat(kind, '/', species_id, '.json')")
    )
    unchanged = None
    if storage.exists(spark, stored.digests):
        previous_digests = spark.read.schema(DIGEST_SCHEMA).parquet(stored.digests)
        unchanged = materialize(
            file_digests.join(
                previous_digests, previous_digests.columns, "left_semi"
            ).join(existing_files, "file_name", "left_semi")
        )
    release.write(out.published, out.catalog, sparing=unchanged)
    shared_files = _create_file_names_df(
        spark, _SHARED_DOCUMENTS + ["monthly/index.json"] * release.has_frames
    )
    return _compute_file_actions(
        file_digests.select("file_name").union(shared_files),
        existing_files,
        out.published,
        stored.published,
    )


def _stage_tiles(spark: SparkSession, stored: Layout, out: Layout) -> DataFrame:
    if not storage.exists(spark, f"{stored.tiles}/{MANIFEST_FILE}"):
        return spark.range(0).selectExpr("'' AS path", "'' AS action")
    expected_files = _create_file_names_df(
        spark, render_outdated_tiles(spark, stored.field, stored.tiles, out.tiles)
    )
    actions = _compute_file_actions(
        expected_files,
        _list_matching_files(spark, stored.tiles, _TILE_PATTERN),
        out.tiles,
        stored.tiles,
    )
    return actions.withColumn("path", F.concat(F.lit(_TILES_PREFIX), "path"))


def _create_file_names_df(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_name": names}))


def _list_matching_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return list_files(spark, folder, recursive=True).filter(
        F.col("file_name").rlike(pattern)
    )


def _compute_file_actions(
    expected_files: DataFrame,
    existing_files: DataFrame,
    staging_folder: str,
    folder: str,
) -> DataFrame:
    """Return the action for each expected or existing file. A file that is both is 'kept' if it was not staged."""
    spark = expected_files.sparkSession
    staged = SharedFolder.at(spark, staging_folder)
    current = SharedFolder.at(spark, folder)

    def classify_file(
        file_name: str, is_wanted: bool | None, is_found: bool | None
    ) -> str:
        if not (is_wanted and is_found):
            return "added" if is_wanted else "removed"
        return (
            "replaced"
            if staged.has(file_name)
            and not _has_same_content(file_name, staged, current)
            else "kept"
        )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "path": batch["file_name"],
                    "action": [classify_file(**row) for row in batch.to_pylist()],
                }
            )

    expected_files = expected_files.selectExpr("*", "true AS is_wanted")
    existing_files = existing_files.selectExpr("*", "true AS is_found")
    files = expected_files.join(existing_files, "file_name", "full")
    return files.repartition(
        get_shuffle_partitions(spark), F.xxhash64("file_name")
    ).mapInArrow(classify_batches, _FILES_SCHEMA)


def _has_same_content(name: str, *folders: SharedFolder) -> bool:
    """Return whether both copies of a file have equal pixels, or equal JSON ignoring formatting and key order."""
    new, old = (folder.read(name) for folder in folders)
    if new == old:
        return True
    try:
        is_image = name.endswith(".png")
        return (
            np.array_equal(decode_image(new), decode_image(old))
            if is_image
            else json.loads(new) == json.loads(old)
        )
    except MemoryError:
        raise
    except (
        Exception
    ):  # the old file is corrupt; decoders can raise many different exception types
        return False


def _merge_sequential_actions(first: DataFrame | None, second: DataFrame) -> DataFrame:
    if first is None:
        return second
    joined = (
        first.withColumnRenamed("action", "earlier")
        .join(second, "path", "full")
        .selectExpr(
            "*",
            "coalesce(earlier, action) != 'added' AS was_there",
            "coalesce(action != 'removed', false) AS is_there",
        )
    )
    action_expr = """CASE WHEN NOT was_there THEN 'added' WHEN NOT is_there THEN 'removed'
                     WHEN action = 'kept' AND coalesce(earlier, action) = 'kept' THEN 'kept' ELSE 'replaced' END"""
    return joined.filter("was_there OR is_there").selectExpr(
        "path", f"{action_expr} AS action"
    )


def _write_change_lists(actions: DataFrame, update_folder: str) -> None:
    spark = actions.sparkSession
    actions.write.parquet(f"{update_folder}/files")
    actions = read_file_actions(spark, update_folder)
    run_concurrently(
        spark,
        lambda: actions.filter(_NEEDS_UPLOAD)
        .select("path")
        .write.text(f"{update_folder}/ship"),
        lambda: actions.filter("action = 'removed'")
        .select("path")
        .write.text(f"{update_folder}/withdraw"),
    )


def _commit_staged_files(spark: SparkSession, stored: Layout, update: Layout) -> None:
    """Apply the remaining file moves. The digests are committed last, because they mark the files as up to date."""
    moves = (
        read_file_actions(spark, update.folder)
        .filter("action != 'kept'")
        .selectExpr("path", f"{_NEEDS_UPLOAD} AS arrives")
    )
    is_tile = F.col("path").startswith(_TILES_PREFIX)
    archive = Layout(storage.new_archive_path(stored.folder))
    swap_staged_files(
        moves.filter(~is_tile), stored.published, update.published, archive.published
    )
    # There is only one tile per month, so collecting is cheap. Moving them through Spark's file system API also moves
    # the manifest's checksum file.
    tile_moves = {
        path.removeprefix(_TILES_PREFIX): needs_upload
        for path, needs_upload in moves.filter(is_tile).collect()
    }
    storage.swap_entries(
        spark,
        tile_moves | {SOURCE_VERSIONS_FILE: True},
        stored.tiles,
        update.tiles,
        archive.tiles,
    )
    storage.swap_entries(
        spark,
        {"catalog": True, "digests": True},
        stored.folder,
        update.folder,
        archive.folder,
    )
