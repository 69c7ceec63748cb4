"""Read the snapshot: the curated species list and background density grid, as JSON for downstream jobs and tools.

``snapshot.json`` holds the metadata, the species list and the density grid. Once footprints are merged in, each
species' full entry, with its cells and year counts, is a separate file in ``species/``, so that no single file holds
all footprints. ``tables/`` then holds a Parquet copy of the cells and year counts, which is splittable regardless of
species size. Snapshots without that copy, and single-file snapshots with inline cells, are also supported.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.session import materialize, get_shuffle_partitions
from nichegrid.settings import COARSE_PRECISION, START_YEAR
from nichegrid.sources.documents import (
    read_document,
    read_documents,
    read_json_files,
    explode_cells,
    with_parsed_document,
)

HEADER_FILE = "snapshot.json"
ENTRY_FOLDER = "species"
TABLE_FOLDER = "tables"

# Commit marker, written last. Holds the ``compute_snapshot_digest`` value from when the tables fully matched the JSON.
COPY_DIGEST_FILE = f"{TABLE_FOLDER}/_copy_of"

ENTRY_SCHEMA = """taxon_id bigint, aphia_id bigint, scientific_name string, `group` string, records_total bigint,
    taxonomy struct<phylum: string, class: string, `order`: string, family: string>,
    cells array<array<double>>, year_counts map<string, bigint>"""
_METADATA_SCHEMA = "generated string, start_year int, grid_precision string, density array<array<double>>"
HEADER_SCHEMA = f"{_METADATA_SCHEMA}, species array<struct<{ENTRY_SCHEMA}>>"
TABLE_SCHEMAS = {
    "footprints": "aphia_id bigint, lng double, lat double, n bigint",
    "annual_counts": "aphia_id bigint, year int, n bigint",
}


@dataclass(frozen=True)
class Snapshot:
    """A loaded species snapshot.

    ``entries`` holds the species with their cells and year counts, as stored in the JSON. ``folder`` is the location
    of an enriched snapshot, which may include a Parquet copy.
    """

    generated: str | None
    start_year: int
    grid_precision: str | int
    species: DataFrame
    density: DataFrame
    entries: DataFrame
    folder: str | None = None

    def footprints(self) -> DataFrame:
        """Return the cells from the JSON with their stored ``pos``. Empty until footprints are merged in."""
        return explode_cells(self.entries, "cells", "aphia_id")

    def annual_counts(self) -> DataFrame:
        """Return the year counts from the JSON."""
        counts = self.entries.selectExpr(
            "aphia_id", "explode(year_counts) AS (year_key, n)"
        )
        return counts.selectExpr("aphia_id", "int(year_key) AS year", "n")

    def count_tables(self) -> tuple[DataFrame, ...]:
        """Return the footprints and annual counts for repeated reads, using the Parquet copy if it is up to date.

        Otherwise fall back to the JSON, raising ``SchemaError`` if a listed species has a missing or empty entry file.
        """
        spark = self.entries.sparkSession
        if self.folder and _has_current_parquet_copy(spark, self.folder):
            root = f"{self.folder}/{TABLE_FOLDER}"
            return tuple(
                spark.read.load(f"{root}/{name}", "parquet", schema)
                for name, schema in TABLE_SCHEMAS.items()
            )
        if self.folder:
            _require_entries(self.species, f"{self.folder}/{ENTRY_FOLDER}")
        cells = (
            self.footprints()
            .drop("pos")
            .repartition(get_shuffle_partitions(spark), "lng", "lat")
        )
        return materialize(cells), self.annual_counts()


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    path = storage.require_path(
        spark, f"{folder}/{HEADER_FILE}", "the species snapshot"
    )
    header = read_document(spark, path, HEADER_SCHEMA)
    snapshot = _build_snapshot(
        header, header.selectExpr("posexplode(species) AS (place, entry)")
    )
    if snapshot is None:
        raise MissingInputError(f"the species snapshot at {path} is empty")
    if storage.exists(spark, f"{folder}/{ENTRY_FOLDER}"):
        return replace(
            snapshot,
            entries=read_documents(spark, f"{folder}/{ENTRY_FOLDER}", ENTRY_SCHEMA),
            folder=folder,
        )
    return snapshot


def read_snapshot_file(spark: SparkSession, path: str) -> Snapshot:
    """Read an externally written single-file snapshot with inline cells, failing if any part is malformed.

    The file can have any name. One task validates it and splits it into a JSON string per entry, and the entries are
    then parsed in parallel.
    """
    file = spark.read.format("binaryFile").load(
        storage.require_path(spark, path, "the species snapshot")
    )
    parsed = with_parsed_document(
        file, "string(content)", f"{_METADATA_SCHEMA}, species array<string>"
    )
    header = materialize(
        parsed.filter("document.species IS NOT NULL").select("document.*")
    )
    raw = header.selectExpr("posexplode(species) AS (place, text)").repartition(
        get_shuffle_partitions(spark), "place"
    )
    entries = materialize(
        with_parsed_document(raw, "text", ENTRY_SCHEMA).selectExpr(
            "place", "document AS entry"
        )
    )
    snapshot = _build_snapshot(header, entries)
    if snapshot is None or not entries.filter("entry IS NULL").isEmpty():
        raise SchemaError(
            f"the species snapshot at {path} is unreadable: it is not one whole JSON document of species"
        )
    return snapshot


def compute_snapshot_digest(spark: SparkSession, folder: str) -> int:
    """Hash the raw bytes of a snapshot's JSON files and the sizes of its Parquet files.

    Modification times are excluded because copying a folder or restoring a file can move them forward or backward.
    """

    def hash_files(path: str, pattern: str, column: str) -> DataFrame:
        files = spark.read.load(
            path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return files.selectExpr(f"xxhash64(_metadata.file_name, {column}) AS digest")

    files = hash_files(folder, "*.json", "content").union(
        hash_files(f"{folder}/{TABLE_FOLDER}", "*.parquet", "length")
    )
    return files.selectExpr("bit_xor(digest)").first()[0]


def _build_snapshot(header: DataFrame, entries: DataFrame) -> Snapshot | None:
    metadata = header.select("generated", "start_year", "grid_precision").first()
    if metadata is None:
        return None
    indexed_entries = entries.selectExpr("bigint(place) AS list_pos", "entry.*")
    precision = metadata.grid_precision or str(COARSE_PRECISION)
    return Snapshot(
        generated=metadata.generated,
        start_year=START_YEAR if metadata.start_year is None else metadata.start_year,
        grid_precision=int(precision) if precision.isdecimal() else precision,
        species=indexed_entries.drop("cells", "year_counts").withColumnRenamed(
            "group", "display_group"
        ),
        density=explode_cells(header, "density"),
        entries=indexed_entries,
    )


def _has_current_parquet_copy(spark: SparkSession, folder: str) -> bool:
    stored_digest = storage.read_json(spark, f"{folder}/{COPY_DIGEST_FILE}")
    return stored_digest is not None and stored_digest == compute_snapshot_digest(
        spark, folder
    )


def _require_entries(species: DataFrame, folder: str) -> None:
    """Raise ``SchemaError`` if a listed species has a missing or empty entry file.

    Spark skips empty files, and a species without an entry would be indistinguishable from one without cells.
    """
    expected = species.selectExpr("concat(list_pos, '.json') AS file_name")
    if missing := expected.join(
        read_json_files(species.sparkSession, folder), "file_name", "left_anti"
    ).first():
        raise SchemaError(
            f"the species snapshot is incomplete: {folder}/{missing.file_name} is absent or empty"
        )
