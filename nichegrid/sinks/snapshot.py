"""Snapshot writers. See ``nichegrid.sources.snapshot`` for the file layout."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.jsontext import (
    to_unclosed_json_object,
    to_json_number_array,
    to_json_value,
)
from nichegrid.operators.joins import lookup
from nichegrid.session import run_concurrently
from nichegrid.settings import FOOTPRINT_PRECISION
from nichegrid.sinks.documents import (
    build_array_section,
    single_file_df,
    unclosed_json_object,
    text,
    write_documents,
)
from nichegrid.sources.snapshot import (
    COPY_DIGEST_FILE,
    ENTRY_FOLDER,
    HEADER_FILE,
    TABLE_FOLDER,
    Snapshot,
    compute_snapshot_digest,
)

FOOTPRINT_SOURCE = "occurrence dump, counted on a 0.1-degree grid"

_SPECIES_ENTRY_EXPR = "struct(taxon_id, aphia_id, scientific_name, display_group AS `group`, records_total, taxonomy)"


def write_snapshot(
    folder: str, species: DataFrame, density: DataFrame, metadata: Mapping[str, Any]
) -> None:
    """Overwrite the snapshot with the given ``metadata``, species list and density layer."""
    with storage.replacing(species.sparkSession, folder) as staging_dir:
        write_documents(staging_dir, _build_header_sections(species, density, metadata))


def write_enriched_snapshot(
    folder: str, snapshot: Snapshot, footprints: DataFrame, annual_counts: DataFrame
) -> None:
    """Write ``snapshot`` with new cells and annual counts for every species. ``folder`` may be its source folder."""
    metadata = {
        "generated": snapshot.generated,
        "start_year": snapshot.start_year,
        "grid_precision": FOOTPRINT_PRECISION,
        "footprint_source": FOOTPRINT_SOURCE,
    }
    entries = snapshot.species.selectExpr(
        "*", f"concat('{ENTRY_FOLDER}/', list_pos, '.json') AS path"
    )
    cells, years = (
        lookup(df, entries.select("aphia_id", "path"), ["aphia_id"])
        for df in (footprints, annual_counts)
    )
    sections = [
        *_build_header_sections(snapshot.species, snapshot.density, metadata),
        text(
            entries, to_unclosed_json_object(F.expr(_SPECIES_ENTRY_EXPR)), ',"cells":['
        ),
        build_array_section(
            cells, to_json_number_array("lng", "lat", "n"), ["lng", "lat"]
        ),
        text(entries, '],"year_counts":{'),
        build_array_section(years, F.expr("""concat('"', year, '":', n)"""), ["year"]),
        text(entries, "}}"),
    ]
    spark = footprints.sparkSession
    with storage.replacing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda: write_documents(staging_dir, sections),
            lambda: cells.drop("path").write.parquet(
                f"{staging_dir}/{TABLE_FOLDER}/footprints"
            ),
            lambda: years.drop("path").write.parquet(
                f"{staging_dir}/{TABLE_FOLDER}/annual_counts"
            ),
        )
        storage.write_json(
            spark,
            f"{staging_dir}/{COPY_DIGEST_FILE}",
            compute_snapshot_digest(spark, staging_dir),
        )


def _build_header_sections(
    species: DataFrame, density: DataFrame, metadata: Mapping[str, Any]
) -> list[DataFrame]:
    file_df = single_file_df(species.sparkSession, HEADER_FILE)
    path = F.lit(HEADER_FILE)
    return [
        text(file_df, unclosed_json_object(metadata), ',"species":['),
        build_array_section(
            species.withColumn("path", path),
            to_json_value(F.expr(_SPECIES_ENTRY_EXPR)),
            ["list_pos"],
        ),
        text(file_df, '],"density":['),
        build_array_section(
            density.withColumn("path", path),
            to_json_number_array("lng", "lat", "n"),
            ["pos"],
        ),
        text(file_df, "]}"),
    ]
