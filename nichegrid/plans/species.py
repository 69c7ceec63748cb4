"""Curate the species list and write it as a table and as a JSON snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.operators.counts import count_records_per_taxon
from nichegrid.operators.curation import curate_checklist, curate_register
from nichegrid.operators.density import build_density_backdrop, density_grid
from nichegrid.plans.layout import Layout
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import START_YEAR
from nichegrid.sinks.snapshot import write_snapshot
from nichegrid.sinks.tables import write_table
from nichegrid.sources.checklist import (
    deduplicate_pages,
    explode_page_entries,
    parse_pages,
)
from nichegrid.sources.density import parse_features
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import read_records
from nichegrid.sources.snapshot import HEADER_FILE, read_snapshot

SPECIES_SCHEMA = """list_pos bigint, taxon_id bigint, aphia_id bigint, scientific_name string, display_group string,
    records_total bigint, taxonomy struct<phylum: string, class: string, `order`: string, family: string>"""


def curated_species(landing: Landing, from_dump: bool = False) -> DataFrame:
    """Build the species list from the landing zone's checklist, or from the dump and taxon register if ``from_dump``."""
    quotas = landing.table("taxon_quotas")
    if from_dump:
        taxon_totals = count_records_per_taxon(
            read_records(landing.spark, landing.path("occurrences"))
        )
        return curate_register(taxon_totals, landing.table("taxa"), quotas)
    return curate_checklist(
        explode_page_entries(
            deduplicate_pages(parse_pages(landing.table("checklist_pages")))
        ),
        quotas,
    )


def load_density_backdrop(landing: Landing, from_dump: bool = False) -> DataFrame:
    """Load the density backdrop from the landing zone's features, or aggregate it from the dump if ``from_dump``."""
    if from_dump:
        return materialize(
            density_grid(read_records(landing.spark, landing.path("occurrences")))
        )
    return build_density_backdrop(parse_features(landing.table("density_features")))


def build_snapshot(
    landing: Landing,
    folder: str,
    as_of: date,
    start_year: int = START_YEAR,
    from_dump: bool = False,
) -> None:
    """Write the species table under ``folder``, along with a snapshot of the species list and density backdrop."""
    with storage.replacing_in(landing.spark, folder) as staging_folder:
        layout = Layout(staging_folder)
        species, density = run_concurrently(
            landing.spark,
            lambda: write_table(curated_species(landing, from_dump), layout.species),
            lambda: load_density_backdrop(landing, from_dump),
        )
        write_snapshot(
            layout.snapshot,
            species,
            density,
            {"generated": as_of.isoformat(), "start_year": start_year},
        )


def read_species(spark: SparkSession, path: str) -> DataFrame:
    """Read the species list from a Parquet table or a snapshot folder."""
    if storage.exists(spark, f"{path}/{HEADER_FILE}"):
        return read_snapshot(spark, path).species
    return spark.read.schema(SPECIES_SCHEMA).parquet(
        storage.require_path(spark, path, "the species list or snapshot")
    )
