"""Queries for the species list, the density backdrop and the snapshot that contains both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import counts, density
from nichegrid.operators.curation import build_lineage_exprs
from nichegrid.plans import footprints, intake, species
from nichegrid.plans.layout import Layout
from nichegrid.queries import inputs
from nichegrid.session import new_scratch_path
from nichegrid.sinks.tables import write_table
from nichegrid.sources.landing import Landing
from nichegrid.sources.snapshot import read_snapshot

_SPECIES_LIST_COLUMNS = (
    "aphia_id",
    "list_pos",
    "scientific_name",
    "display_group",
    "records_total",
)


def read_checklist_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all checklist entries in source order, using the latest parseable fetch attempt of each page."""
    pages = inputs.table(spark, data_dir, "checklist_pages")
    return intake.import_checklist(
        pages, output or new_scratch_path(spark, "checklist")
    )


def curate_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the species to publish: the top accepted marine species by record count for each taxon with a quota."""
    species_df = write_table(
        inputs.species(spark, data_dir),
        Layout(new_scratch_path(spark, "curation")).species,
    )
    return species_df.selectExpr(*_SPECIES_LIST_COLUMNS, *build_lineage_exprs())


def curate_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the species list from the occurrence dump and taxon register, for use when no checklist is available."""
    return species.curated_species(Landing(spark, data_dir), from_dump=True).select(
        *_SPECIES_LIST_COLUMNS
    )


def species_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a checklist by joining all-time record counts per taxon to the taxon register."""
    totals = counts.count_records_per_taxon(inputs.records(spark, data_dir))
    return counts.join_taxon_register(totals, inputs.table(spark, data_dir, "taxa"))


def density_backdrop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre and record count of each cell in the source service's coarse all-species grid."""
    return species.load_density_backdrop(Landing(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the occurrence dump into the coarse all-species density grid."""
    return density.density_grid(inputs.records(spark, data_dir))


def build_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot, then read back its species and density entries."""
    layout = Layout(new_scratch_path(spark, "snapshot"))
    species.build_snapshot(Landing(spark, data_dir), layout.folder, inputs.AS_OF)
    snapshot = read_snapshot(spark, layout.snapshot)
    species_df = snapshot.species.selectExpr(
        "'species' AS section", "list_pos AS pos", "records_total AS n", "*"
    )
    combined_df = species_df.unionByName(
        snapshot.density.selectExpr("'density' AS section", "*"),
        allowMissingColumns=True,
    )
    return combined_df.select(
        "section",
        "pos",
        "aphia_id",
        "scientific_name",
        "display_group",
        "lng",
        "lat",
        "n",
    )


def enrich_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge footprints and annual counts into a stored snapshot, then read them back."""
    layout = Layout(new_scratch_path(spark, "snapshot"))
    species.build_snapshot(Landing(spark, data_dir), layout.folder, inputs.AS_OF)
    species_counts = footprints.build_species_counts(
        inputs.records(spark, data_dir), species.read_species(spark, layout.species)
    )
    footprints.enrich_snapshot(spark, layout.snapshot, species_counts)

    snapshot = read_snapshot(spark, layout.snapshot)
    cells_df = snapshot.footprints().selectExpr("'cells' AS section", "*")
    annual_df = snapshot.annual_counts().selectExpr(
        "'year_counts' AS section",
        "aphia_id",
        "string(year) AS year_key",
        "n",
        "row_number() OVER (PARTITION BY aphia_id ORDER BY year) - 1L AS pos",
    )
    no_cells_df = snapshot.entries.filter("size(cells) = 0").selectExpr(
        "'empty' AS section", "aphia_id", "0L AS pos"
    )
    combined_df = cells_df.unionByName(annual_df, allowMissingColumns=True).unionByName(
        no_cells_df, allowMissingColumns=True
    )
    return combined_df.select(
        "aphia_id", "section", "pos", "lng", "lat", "year_key", "n"
    )
