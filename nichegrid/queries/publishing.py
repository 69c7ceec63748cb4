"""Queries for the catalog, the published documents and the refresh pipeline that produces them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.operators import catalog, counts
from nichegrid.operators.curation import build_lineage_exprs
from nichegrid.plans.field import store_field
from nichegrid.plans.footprints import build_footprints, build_species_counts
from nichegrid.plans.layout import Layout
from nichegrid.plans.publish import build_catalog
from nichegrid.plans.refresh import StageOutcome, refresh, summarise
from nichegrid.plans.species import load_density_backdrop
from nichegrid.queries import inputs
from nichegrid.session import run_concurrently, materialize, new_scratch_path
from nichegrid.settings import FOOTPRINT_PRECISION
from nichegrid.sinks import published as exports
from nichegrid.sinks.tables import write_table
from nichegrid.sources import published as documents
from nichegrid.sources.landing import Landing

# End date of the stale field that ``resume_refresh`` falls back on.
OLDER_FIELD_END = date(2017, 12, 31)


def species_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of published species (id, extent and niche) from a stored species list, counts and field."""
    layout = Layout(new_scratch_path(spark, "catalog"))

    def write_species_and_counts() -> None:
        write_table(inputs.species(spark, data_dir), layout.species)
        build_footprints(
            spark, inputs.get_dump_path(spark, data_dir), layout.species, layout.counts
        )

    run_concurrently(
        spark,
        write_species_and_counts,
        lambda: store_field(*inputs.grids(spark, data_dir), layout.field, inputs.AS_OF),
    )
    return build_catalog(
        spark, layout.species, layout.counts, layout.field, inputs.AS_OF, layout.catalog
    ).selectExpr(
        "aphia_id",
        "species_id",
        "scientific_name",
        "display_group",
        *build_lineage_exprs(),
        "sighting_count",
        "cell_count",
        "first_year",
        "last_year",
        "has_monthly",
        *catalog.NICHE_COLUMNS,
    )


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``species.json`` and list each species' monthly series as it is read back."""

    def build_species_and_counts() -> tuple[DataFrame, ...]:
        records, species = inputs.load_records_and_species(spark, data_dir)
        species_counts = build_species_counts(records, species)
        return (
            catalog.published_species(species, species_counts.footprints),
            *vars(species_counts).values(),
        )

    output_dir = new_scratch_path(spark, "published")
    (published_species, footprints, annual_counts, monthly_cells), field = (
        run_concurrently(
            spark,
            build_species_and_counts,
            lambda: inputs.field(spark, data_dir).materialized(),
        )
    )
    entries = materialize(
        catalog.species_catalog(
            published_species,
            footprints,
            annual_counts,
            monthly_cells,
            field,
            inputs.YEARS,
        )
    )
    exports.export_catalog(
        output_dir,
        entries,
        footprints,
        inputs.AS_OF.isoformat(),
        field.months,
        inputs.YEARS,
    )
    series = documents.read_catalog(spark, output_dir).selectExpr(
        "*", "posexplode(series_sst) AS (slot, value)"
    )
    return series.selectExpr(
        "species_id",
        "slot",
        "aphia_id",
        "months[slot] AS ym",
        "value AS sst",
        "year_counts[left(months[slot], 4)] AS year_count",
        "cell_universe",
    )


def export_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one footprint file per published species, then read back the cells."""
    output_dir = new_scratch_path(spark, "published")
    records, species = inputs.load_records_and_species(spark, data_dir)
    footprints = materialize(
        counts.footprints(counts.sightings(counts.filter_by_species(records, species)))
    )
    exports.export_footprints(
        output_dir, catalog.published_species(species, footprints), footprints
    )
    return documents.read_footprints(spark, output_dir).select(
        "species_id", "pos", "path", "lng", "lat", "n"
    )


def export_monthly_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dictionary-encoded file of monthly frames per species, then read back the decoded entries."""
    output_dir = new_scratch_path(spark, "published")
    records, species = inputs.load_records_and_species(spark, data_dir)
    species_counts = build_species_counts(records, species)
    exports.export_monthly_frames(
        output_dir,
        catalog.published_species(species, species_counts.footprints),
        species_counts.monthly_cells,
    )
    return documents.read_monthly_frames(spark, output_dir)


def export_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the density backdrop with its SST values, then read it back."""
    output_dir = new_scratch_path(spark, "published")
    landing = Landing(spark, data_dir)
    density, field = run_concurrently(
        spark,
        lambda: load_density_backdrop(landing),
        lambda: inputs.field(spark, data_dir),
    )
    exports.export_density(output_dir, density, field, FOOTPRINT_PRECISION)
    return documents.read_density(spark, output_dir)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages into one output directory and return summary counts of the published output."""
    output_dir = new_scratch_path(spark, "refresh")
    refresh(Landing(spark, data_dir), output_dir, inputs.AS_OF)
    return summarise(spark, output_dir)


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage: publish from last year's field while the grids are unreachable, then resume after recovery.

    Returns the state of the published catalog after each of the two runs.
    """
    layout = Layout(new_scratch_path(spark, "refresh"))

    def read_catalog_after_run(run_no: int, outcomes: list[StageOutcome]) -> DataFrame:
        failed_stage = next(
            (outcome.stage for outcome in outcomes if outcome.status == "failed"), None
        )
        entries = documents.read_catalog(spark, layout.published).selectExpr(
            f"{run_no} AS run_no",
            "aphia_id",
            "species_id",
            "cell_count",
            "size(series_sst) AS n_months",
            "sst.mean AS sst_mean",
            "sst.amp AS sst_amp",
        )
        return entries.withColumn("failed_stage", F.lit(failed_stage).cast("string"))

    store_field(*inputs.grids(spark, data_dir), layout.field, OLDER_FIELD_END)
    landing_without_grids = Landing(
        spark, data_dir, elsewhere={"sst_files": f"{layout.folder}/unreachable"}
    )
    first_run_df = materialize(
        read_catalog_after_run(
            1, refresh(landing_without_grids, layout.folder, inputs.AS_OF)
        )
    )
    return first_run_df.unionByName(
        read_catalog_after_run(
            2,
            refresh(Landing(spark, data_dir), layout.folder, inputs.AS_OF, resume=True),
        )
    )
