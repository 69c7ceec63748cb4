"""What the temperature field shows over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import climate, counts
from nichegrid.queries import inputs


def sst_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly temperature's deviation from its cell's climatological normal for that calendar month."""
    return climate.sst_anomalies(inputs.field(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each grid cell's runs of consecutive months more than one degree above normal."""
    return climate.find_warm_spells(sst_anomalies(spark, data_dir))


def warm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warm anomalies into events: connected components in space and time."""
    field = inputs.field(spark, data_dir)
    return climate.find_warm_events(climate.sst_anomalies(field), field.grid)


def species_heat_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each published species' range was anomalously warm in each month."""
    sightings, field = inputs.load_sightings_and_field(
        spark, data_dir, listed_only=True
    )
    return climate.compute_heat_exposure(
        counts.footprints(sightings),
        climate.sst_anomalies(field.for_footprints()),
        field.grid,
    )


def coarse_cell_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the field over each density backdrop cell, so that cells centred on land still get a temperature."""
    return climate.compute_coarse_cell_sst(inputs.field(spark, data_dir))


def nearest_ocean_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest ocean cell to every land cell, and count the records that would gain a temperature from it."""
    sightings, field = inputs.load_sightings_and_field(spark, data_dir)
    return climate.with_record_counts(
        climate.find_nearest_ocean_cells(field), sightings, field.grid
    )
