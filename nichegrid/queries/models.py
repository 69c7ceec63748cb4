"""Queries for trend fitting, clustering and prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import climate, clustering, counts, models, similarity
from nichegrid.queries import inputs, niches
from nichegrid.session import run_concurrently, materialize, new_scratch_path
from nichegrid.sinks.tables import write_table

# Last year of training data for range predictions; the following year is held out for testing.
LAST_TRAINING_YEAR = 2017


def sst_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a warming trend and seasonal cycle for each ocean cell."""
    return models.fit_sst_trends(inputs.field(spark, data_dir))


def range_shift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxon's rate of poleward range shift, controlling for seasonality."""
    return models.fit_range_shift_trends(
        inputs.sightings(spark, data_dir), inputs.YEARS[0], inputs.YEARS[-1]
    )


def sst_anomaly_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two spatial modes that explain the most variance in SST anomalies."""
    field = inputs.field(spark, data_dir)
    return models.compute_anomaly_modes(
        climate.sst_anomalies(field), field.months, patterns=2
    )


def thermal_guilds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster all taxa into six guilds by thermal niche, write the centroids and return the assignments."""
    guilds = clustering.thermal_guilds(niches.thermal_niche(spark, data_dir), k=6)
    write_table(
        guilds.centres, f"{output or new_scratch_path(spark, 'guilds')}/centres"
    )
    return guilds.members


def ocean_provinces(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster ocean cells into eight provinces by seasonal curve, write the centroids and return the assignments."""
    provinces = clustering.cluster_ocean_provinces(
        climate.compute_seasonal_curves(inputs.field(spark, data_dir)), k=8
    )
    write_table(
        provinces.centres, f"{output or new_scratch_path(spark, 'provinces')}/centres"
    )
    return provinces.members


def habitat_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each curated species' probability of presence as a function of temperature."""
    (sightings, field), species = run_concurrently(
        spark,
        lambda: inputs.load_sightings_and_field(spark, data_dir),
        lambda: materialize(inputs.species(spark, data_dir).select("aphia_id")),
    )
    return models.fit_habitat_suitability(sightings, species, field)


def predict_unrecorded_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten most likely squares for each curated species among those where it has no records through 2017."""
    records, species = inputs.load_records_and_species(spark, data_dir)
    training_df = counts.sightings(records).filter(f"year <= {LAST_TRAINING_YEAR}")
    return similarity.predict_unrecorded_squares(
        similarity.compute_square_ranges(training_df), species, k=10
    )
