"""Ingestion jobs that load a landed source into tables and quarantine unreadable input."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import MissingInputError
from nichegrid.operators.field import select_daily_blocks, extract_daily_readings
from nichegrid.operators.quality import with_validation_verdicts
from nichegrid.session import materialize, get_shuffle_partitions
from nichegrid.settings import START_YEAR
from nichegrid.sinks.tables import write_partitioned_by_flag, write_tables
from nichegrid.sources import archives, checklist, density, grids
from nichegrid.sources.landing import SCHEMAS
from nichegrid.sources.occurrences import read_raw_dump

log = logging.getLogger(__name__)


def import_checklist(pages: DataFrame, folder: str) -> DataFrame:
    """Write the checklist's ``entries`` and ``unreadable_pages`` tables, and return the entries."""
    parsed = materialize(checklist.parse_pages(pages))
    entries = checklist.index_page_entries(checklist.deduplicate_pages(parsed))
    return write_tables(
        folder,
        {"entries": entries, "unreadable_pages": checklist.unreadable_pages(parsed)},
    )["entries"]


def ingest_files(
    spark: SparkSession, downloads_dir: str, folder: str, decoder: grids.GridDecoder
) -> list[str]:
    """Load any of these sources found in ``downloads_dir`` into the landing ``folder``, and return the table names.

    - ``taxon_quotas.csv``: which higher taxa to publish, and how many species of each
    - ``checklist/taxon=<name>/skip=<offset>/*.json``: responses of the checklist service
    - ``density.json``: the coarse all-species grid as GeoJSON
    - ``daily/YYYYMM/*.nc``: daily temperature grids; ``undecodable_grids`` lists those that yield no blocks
    - ``archives/*.npz``: regional monthly grids
    """
    source_names = storage.list_children(spark, downloads_dir)
    tables = {}
    if "taxon_quotas.csv" in source_names:
        quotas_reader = spark.read.schema(SCHEMAS["taxon_quotas"]).options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
        tables["taxon_quotas"] = quotas_reader.csv(f"{downloads_dir}/taxon_quotas.csv")
    if "checklist" in source_names:
        tables["checklist_pages"] = checklist.read_page_files(
            spark, f"{downloads_dir}/checklist"
        )
    if "density.json" in source_names:
        tables["density_features"] = density.read_feature_collection(
            spark, f"{downloads_dir}/density.json"
        )
    if "daily" in source_names:
        files = grids.read_grid_files(spark, downloads_dir)
        blocks = materialize(grids.decode_grid_files(files, decoder))
        tables["sst_files"] = files.drop("content")
        tables["sst_blocks"] = blocks.filter("problem IS NULL").drop("problem")
        tables["undecodable_grids"] = blocks.filter("problem IS NOT NULL").select(
            "file_key", "problem"
        )
    if "archives" in source_names:
        tables["field_archives"] = archives.read_archive_files(
            spark, f"{downloads_dir}/archives"
        ).drop("path")
    if not tables:
        raise MissingInputError(
            f"no quotas, checklist, density grid, daily grids or archives in {downloads_dir}"
        )
    written = write_tables(
        folder, {f"{name}.parquet": df for name, df in tables.items()}
    )
    if "daily" in source_names and (
        undecodable_count := written["undecodable_grids.parquet"].count()
    ):
        log.warning(
            "%d daily grids could not be decoded; see %s/undecodable_grids.parquet",
            undecodable_count,
            folder,
        )
    return list(tables)


def ingest_daily_grids(listing: DataFrame, blocks: DataFrame, folder: str) -> DataFrame:
    """Write all surface ``readings``, partitioned by month, and the ``damaged_blocks``; return the readings."""
    # Repartition by month while the blocks are still compact arrays, to avoid shuffling the exploded readings.
    blocks_by_month = select_daily_blocks(listing, blocks).repartitionByRange(
        get_shuffle_partitions(blocks.sparkSession), "ym", "block_id"
    )
    tables = {
        "readings": extract_daily_readings(blocks_by_month),
        "damaged_blocks": grids.damaged_blocks(blocks),
    }
    return write_tables(folder, tables, partition_by={"readings": "ym"})["readings"]


def import_field_archives(payloads: DataFrame, folder: str) -> DataFrame:
    """Store the archives' ``values``, ``months`` and ``axes``, and the ``unreadable_archives``; returns the values."""
    decoded = materialize(archives.decode_archives(payloads))
    tables = {
        "values": archives.get_archive_values(decoded),
        "months": archives.get_archive_months(decoded),
        "axes": archives.get_archive_axes(decoded),
        "unreadable_archives": archives.unreadable_archives(decoded),
    }
    return write_tables(folder, tables)["values"]


def validate_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    as_of: date,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Write every row of the dump with its verdict, partitioned by ``quarantined``; return counts per dataset."""
    dump = read_raw_dump(spark, dump_path, also_needs=["dataset_id"])
    validated = write_partitioned_by_flag(
        with_validation_verdicts(dump, start_year, as_of.year),
        output_path,
        "quarantined",
    )
    return validated.groupBy("dataset_id", "verdict", "quarantined").agg(
        F.expr("count(*) AS n")
    )
