"""Thermal niche queries that relate sightings to sea surface temperature (SST)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import climate, counts, niche, regional
from nichegrid.operators.field import select_daily_blocks
from nichegrid.queries import inputs
from nichegrid.session import run_concurrently, materialize
from nichegrid.sources.archives import decode_archives


def footprint_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each footprint cell of the curated species to its grid cell and that cell's SST values."""
    sightings, field = inputs.load_sightings_and_field(
        spark, data_dir, listed_only=True
    )
    return field.for_footprints().sample(counts.footprints(sightings))


def species_sst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count-weighted SST over each taxon's range."""
    return niche.sst_series(*inputs.load_sightings_and_field(spark, data_dir))


def thermal_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, 10th and 90th percentiles and amplitude of SST over each taxon's range."""
    sightings, field = inputs.load_sightings_and_field(spark, data_dir)
    return niche.thermal_niche(counts.footprints(sightings), field).drop("series_sst")


def approx_niche_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of SST across each taxon's records."""
    return niche.compute_record_quantiles(
        *inputs.load_sightings_and_field(spark, data_dir)
    )


def thermal_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxon's record count per one-degree temperature bin with the count for all taxa."""
    return niche.thermal_preference(*inputs.load_sightings_and_field(spark, data_dir))


def thermal_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprint cells over five degrees outside their species' niche, which suggests bad coordinates or names."""
    sightings, field = inputs.load_sightings_and_field(
        spark, data_dir, listed_only=True
    )
    return niche.find_thermal_outliers(counts.footprints(sightings), field, margin=5.0)


def thermal_habitat_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published species' thermally suitable ocean area per month, and how much of it is occupied."""
    sightings, field = inputs.load_sightings_and_field(
        spark, data_dir, listed_only=True
    )
    return niche.compute_habitat_area(counts.footprints(sightings), field)


def count_sst_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each published species' monthly record count with the SST over its range."""
    sightings, field = inputs.load_sightings_and_field(
        spark, data_dir, listed_only=True
    )
    cube = materialize(counts.occurrence_cube(sightings))
    return niche.compute_count_sst_correlation(
        niche.sst_series(cube, field), counts.filter_dated_counts(cube)
    )


def shore_corrected_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each taxon's mean SST when coastal records on cells masked as land are included."""
    return niche.compute_shore_corrected_means(
        *inputs.load_sightings_and_field(spark, data_dir), max_steps=2
    )


def seasonal_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published species' presence by month, adjusted for sampling effort, with the SST over its range."""
    (records, species), field = run_concurrently(
        spark,
        lambda: inputs.load_records_and_species(spark, data_dir),
        lambda: inputs.field(spark, data_dir),
    )
    return niche.compute_seasonal_presence(
        counts.sightings(records), species, field, inputs.YEARS[0], inputs.YEARS[-1]
    )


def community_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the thermal affinity of the taxa recorded in each grid cell and year with the cell's own SST."""
    return niche.compute_community_temperature(
        *inputs.load_sightings_and_field(spark, data_dir),
        inputs.YEARS[0],
        inputs.YEARS[-1],
    )


def sighting_day_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each dated sighting to the latest daily SST at its location, with a one-week lookback."""
    (sightings, field), blocks = run_concurrently(
        spark,
        lambda: inputs.load_sightings_and_field(spark, data_dir),
        lambda: select_daily_blocks(*inputs.grids(spark, data_dir)),
    )
    return climate.sighting_day_sst(
        sightings, blocks, field.grid, inputs.YEARS[0], inputs.YEARS[-1]
    )


def archive_sst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly SST of each regional archive, weighted by the records within its bounds."""
    slices, sightings = run_concurrently(
        spark,
        lambda: materialize(
            decode_archives(inputs.table(spark, data_dir, "field_archives"))
        ),
        lambda: inputs.sightings(spark, data_dir),
    )
    return regional.compute_regional_series(sightings, slices)
