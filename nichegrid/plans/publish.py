"""Join the stored footprints to the stored field and publish the result."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.numbers import round_finite
from nichegrid.operators.catalog import published_species, species_catalog
from nichegrid.operators.dictionary import CENTRE_DECIMALS
from nichegrid.operators.field import Field
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.plans.field import read_field
from nichegrid.plans.footprints import CountTables, read_counts
from nichegrid.plans.layout import Layout
from nichegrid.plans.species import read_species
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import START_YEAR
from nichegrid.sinks.published import (
    export_catalog,
    export_density,
    export_footprints,
    export_monthly_frames,
)
from nichegrid.sinks.tables import write_table
from nichegrid.sources.checkpoints import (
    parse_complete_checkpoints,
    get_latest_frames,
    frame_cells,
    read_checkpoint_files,
)
from nichegrid.sources.snapshot import Snapshot, read_snapshot

DIGEST_SCHEMA = "kind string, species_id bigint, digest bigint"

# Stored with the digests. Holds the release's ``as_of`` date and an ``id`` that is stable until it is republished.
RELEASE_METADATA_FILE = "_release.json"


@dataclass(frozen=True)
class Release:
    """All inputs to the published documents. If ``as_stored`` is set, frames keep their checkpoint order."""

    snapshot: Snapshot
    published: DataFrame
    counted: CountTables
    field: Field
    as_of: date
    has_frames: bool
    as_stored: bool

    @classmethod
    def of(
        cls,
        snapshot: Snapshot,
        count_tables: CountTables | None,
        field_folder: str,
        checkpoint_folder: str,
        as_of: date,
    ) -> Release:
        """Build a release from the count tables, falling back to the same data in the snapshot and checkpoints."""
        spark = snapshot.species.sparkSession
        has_frames = storage.exists(spark, checkpoint_folder)

        def load_counts_and_species() -> tuple[DataFrame, DataFrame, DataFrame]:
            cells, annual = (
                (count_tables.footprints, count_tables.annual_counts)
                if count_tables
                else snapshot.count_tables()
            )
            return cells, annual, published_species(snapshot.species, cells)

        field, (footprints, annual, published), monthly = run_concurrently(
            spark,
            lambda: read_field(spark, field_folder),
            load_counts_and_species,
            lambda: (
                count_tables.monthly_cells
                if count_tables
                else read_checkpointed_frames(spark, checkpoint_folder)
            ),
        )
        tables = CountTables(footprints, annual, monthly.filter(F.lit(has_frames)))
        return cls(
            snapshot,
            published,
            tables,
            field,
            as_of,
            has_frames,
            as_stored=count_tables is None,
        )

    def digests(self) -> DataFrame:
        """Compute a ``digest`` of the inputs to each species' file of each ``kind``, for counts read from tables."""

        def compute_digests(kind: str, cells: DataFrame) -> DataFrame:
            cell_hashes = cells.groupBy("aphia_id").agg(
                F.bit_xor(F.xxhash64(*cells.columns)).alias("cells")
            )
            joined = cell_hashes.join(self.published, "aphia_id")
            return joined.selectExpr(
                f"'{kind}' AS kind",
                "species_id",
                "xxhash64(cells, scientific_name) AS digest",
            )

        return compute_digests("footprints", self.counted.footprints).union(
            compute_digests("monthly", self.counted.monthly_cells)
        )

    def write(
        self,
        folder: str,
        catalog_table: str | None = None,
        sparing: DataFrame | None = None,
    ) -> None:
        """Write the documents to ``folder``, skipping files listed in ``sparing`` by ``kind`` and ``species_id``."""
        snapshot, field, (footprints, annual, monthly) = (
            self.snapshot,
            self.field,
            vars(self.counted).values(),
        )
        years = range(snapshot.start_year, self.as_of.year + 1)

        def write_catalog() -> None:
            entries = species_catalog(
                self.published, footprints, annual, monthly, field, years
            )
            entries = (
                write_table(entries, catalog_table)
                if catalog_table
                else materialize(entries)
            )
            # Stale counts left by a failed footprint stage may include species that are no longer listed.
            cells = lookup(footprints, self.published, ["aphia_id"], "left_semi")
            export_catalog(
                folder,
                entries,
                cells,
                snapshot.generated or self.as_of.isoformat(),
                field.months,
                years,
            )

        def split_pending_and_skipped(kind: str) -> tuple[DataFrame, DataFrame | None]:
            if sparing is None:
                return self.published, None
            skipped = sparing.filter(f"kind = '{kind}'").select("species_id")
            return (
                materialize_with_broadcast_hint(
                    self.published.join(skipped, "species_id", "left_anti")
                ),
                skipped,
            )

        def write_frames() -> None:
            if self.has_frames:
                pending, skipped = split_pending_and_skipped("monthly")
                export_monthly_frames(
                    folder, pending, monthly, self.as_stored, also_indexed=skipped
                )

        run_concurrently(
            field.spark,
            write_catalog,
            write_frames,
            lambda: export_footprints(
                folder, split_pending_and_skipped("footprints")[0], footprints
            ),
            lambda: export_density(
                folder, snapshot.density, field, snapshot.grid_precision
            ),
        )


def build_catalog(
    spark: SparkSession,
    species_path: str,
    counts_folder: str,
    field_folder: str,
    as_of: date,
    output_path: str,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Write the catalog table to ``output_path`` from the stored species list or snapshot, counts and field."""
    species = read_species(spark, species_path)
    count_tables = read_counts(spark, counts_folder)
    published, field = run_concurrently(
        spark,
        lambda: published_species(species, count_tables.footprints),
        lambda: read_field(spark, field_folder),
    )
    years = range(start_year, as_of.year + 1)
    catalog = species_catalog(
        published,
        count_tables.footprints,
        count_tables.annual_counts,
        count_tables.monthly_cells,
        field,
        years,
    )
    return write_table(catalog, output_path)


def publish(spark: SparkSession, folder: str, as_of: date) -> None:
    """Rebuild the catalog table and all published documents in ``folder`` from the upstream outputs stored there.

    The snapshot and the field must exist. Without count tables, the cells and annual counts come from the snapshot and
    the frames from the checkpoints. Without checkpoints, no monthly files are written.
    """
    layout = Layout(folder)
    with storage.replacing_in(spark, folder, retiring=["digests"]) as staging_dir:
        staging = Layout(staging_dir)
        snapshot = read_snapshot(spark, layout.snapshot)
        count_tables = (
            read_counts(spark, layout.counts)
            if storage.exists(spark, layout.counts)
            else None
        )
        release = Release.of(
            snapshot, count_tables, layout.field, layout.checkpoints, as_of
        )
        jobs = [lambda: release.write(staging.published, staging.catalog)]
        if count_tables:
            jobs.append(
                lambda: write_digests(release, staging.digests, uuid.uuid4().hex)
            )
        run_concurrently(spark, *jobs)


def publish_snapshot(
    spark: SparkSession,
    snapshot_folder: str,
    field_folder: str,
    checkpoint_folder: str,
    as_of: date,
    folder: str,
) -> None:
    """Rebuild the published documents in ``folder`` from an enriched snapshot, a stored field and checkpoints.

    Neither the dump nor a count table is read. If the snapshot or the field is missing, nothing is replaced. If the
    checkpoint folder is missing, any existing monthly files are removed.
    """
    release = Release.of(
        read_snapshot(spark, snapshot_folder),
        None,
        field_folder,
        checkpoint_folder,
        as_of,
    )
    with storage.replacing_in(
        spark, folder, served=True, retiring=["monthly"]
    ) as staging_dir:
        release.write(staging_dir)


def write_digests(
    release: Release, output_path: str, release_id: str | None
) -> DataFrame:
    """Write the digests of a release's files, which incremental updates use to skip unchanged files."""
    digests = write_table(release.digests(), output_path)
    metadata = {"id": release_id, "as_of": release.as_of.isoformat()}
    storage.write_json(
        digests.sparkSession, f"{output_path}/{RELEASE_METADATA_FILE}", metadata
    )
    return digests


def read_checkpointed_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly cells from a folder's complete checkpoints, preserving ``frame_no`` and ``pos``.

    If a species has several files, only the last is used. An empty frame yields one row with null cell columns.
    """
    frames = get_latest_frames(
        parse_complete_checkpoints(read_checkpoint_files(spark, folder))
    )
    centre_cols = (
        round_finite(axis, CENTRE_DECIMALS).alias(axis) for axis in ("lng", "lat")
    )
    cells = frame_cells(frames).select(
        "aphia_id", "ym", *centre_cols, "n", "frame_no", "pos"
    )
    empty_frames = frames.filter("cells IS NULL OR size(cells) = 0").select(
        "aphia_id", "ym", "frame_no"
    )
    return cells.unionByName(empty_frames, allowMissingColumns=True)
