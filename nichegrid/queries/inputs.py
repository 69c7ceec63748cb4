"""Input loaders shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichegrid.functions.dates import month_range
from nichegrid.operators import counts
from nichegrid.operators.field import Field, build_field
from nichegrid.plans.species import curated_species
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import START_MONTH, START_YEAR
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import PROVENANCE_FIELDS, read_records

AS_OF = date(2018, 12, 31)
MONTHS = month_range(START_MONTH, AS_OF)
YEARS = range(START_YEAR, AS_OF.year + 1)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Landing(spark, data_dir).table(name)


def get_dump_path(spark: SparkSession, data_dir: str) -> str:
    return Landing(spark, data_dir).path("occurrences")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, get_dump_path(spark, data_dir), PROVENANCE_FIELDS)


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of all taxa, each assigned to its cell."""
    return counts.sightings(records(spark, data_dir))


def species(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_species(Landing(spark, data_dir))


def load_records_and_species(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the records and the species list concurrently, materializing the list for reuse."""
    return run_concurrently(
        spark,
        lambda: records(spark, data_dir),
        lambda: materialize(species(spark, data_dir)),
    )


def listed_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the curated species, each assigned to its cell."""
    sightings_df, species_df = run_concurrently(
        spark, lambda: sightings(spark, data_dir), lambda: species(spark, data_dir)
    )
    return counts.filter_by_species(sightings_df, species_df)


def grids(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the listing of daily grid files and their data blocks."""
    return table(spark, data_dir, "sst_files"), table(spark, data_dir, "sst_blocks")


def field(spark: SparkSession, data_dir: str) -> Field:
    return build_field(*grids(spark, data_dir), MONTHS)


def load_sightings_and_field(
    spark: SparkSession, data_dir: str, listed_only: bool = False
) -> tuple[DataFrame, Field]:
    load_sightings = listed_sightings if listed_only else sightings
    sightings_df, sst_field = run_concurrently(
        spark, lambda: load_sightings(spark, data_dir), lambda: field(spark, data_dir)
    )
    return sightings_df, sst_field
