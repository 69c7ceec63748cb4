"""Sighting counts by taxon, cell and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import counts
from nichegrid.plans import cubes, footprints, subset
from nichegrid.plans.layout import Layout
from nichegrid.plans.resync import FootprintStore
from nichegrid.queries import inputs
from nichegrid.session import materialize, new_scratch_path
from nichegrid.sinks.tables import write_table
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import PROVENANCE_FIELDS, read_records


def occurrence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable records by taxon, 0.1-degree cell, year and month. All other counts are rollups of this cube."""
    return counts.occurrence_cube(inputs.sightings(spark, data_dir))


def build_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three count tables for the curated species and return their all-time footprints."""
    layout = Layout(new_scratch_path(spark, "footprints"))
    write_table(inputs.species(spark, data_dir), layout.species)
    return footprints.build_footprints(
        spark, inputs.get_dump_path(spark, data_dir), layout.species, layout.counts
    ).footprints


def annual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per curated species and year since the start year."""
    return counts.annual_counts(inputs.listed_sightings(spark, data_dir))


def monthly_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per curated species, month and cell since the start year."""
    return counts.monthly_cells(inputs.listed_sightings(spark, data_dir))


def merge_cubes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one cube per delivery year and merge the stored cubes into one."""
    folder = output or new_scratch_path(spark, "cubes")
    cubes.write_batch_cubes(inputs.records(spark, data_dir), f"{folder}/batches")
    return cubes.merge_batch_cubes(spark, f"{folder}/batches", f"{folder}/merged")


def shared_cell_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all footprints, dictionary-encoded with one shared cell dictionary, and return the dictionary."""
    cells = counts.footprints(inputs.sightings(spark, data_dir))
    return cubes.write_encoded_footprints(
        cells, output or new_scratch_path(spark, "dictionary")
    )["dictionary"]


def curated_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable records of the curated species as a flat table and return them."""
    folder = f"{new_scratch_path(spark, 'subset')}/records"
    species = materialize(inputs.species(spark, data_dir).select("aphia_id"))
    subset.extract_subset(spark, inputs.get_dump_path(spark, data_dir), species, folder)
    return subset.read_subset(spark, folder).drop("dropped")


def apply_resyncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all footprints, apply the redelivered datasets, and return the changed cells."""
    store = FootprintStore(spark, new_scratch_path(spark, "resync"))
    store.load(inputs.records(spark, data_dir))
    return store.apply(
        read_records(
            spark,
            Landing(spark, data_dir).path("occurrence_resyncs"),
            PROVENANCE_FIELDS,
        )
    )
