"""Queries for the geometry, movement and similarity of species ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import counts, ranges, similarity
from nichegrid.plans.regions import write_checklists
from nichegrid.queries import inputs
from nichegrid.session import run_concurrently, materialize, new_scratch_path


def range_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxon's bounding box, minimum longitude span and occupied area."""
    return ranges.compute_range_extent(
        counts.footprints(inputs.sightings(spark, data_dir))
    )


def monthly_range_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly centroid of each curated species' records and the distance it moved."""
    monthly_df = counts.filter_dated_counts(
        inputs.listed_sightings(spark, data_dir), end_year=inputs.YEARS[-1]
    )
    return ranges.monthly_range_centre(monthly_df)


def range_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cells each taxon retained, gained and lost year over year."""
    return ranges.range_turnover(
        inputs.sightings(spark, data_dir), inputs.YEARS[1], inputs.YEARS[-1]
    )


def cell_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the richness, Shannon diversity and dominant taxon of each occupied cell."""
    return ranges.compute_cell_diversity(
        counts.footprints(inputs.sightings(spark, data_dir))
    )


def footprint_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published footprints to seven coarser zoom levels so that a map can render large ones in full."""
    return ranges.footprint_pyramid(
        counts.footprints(inputs.listed_sightings(spark, data_dir))
    )


def range_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each taxon's footprint into connected components to distinguish its core range from outliers."""
    return ranges.find_range_patches(
        counts.footprints(inputs.sightings(spark, data_dir))
    )


def thin_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially thin published footprints until no two cells are adjacent, to downweight heavily sampled areas."""
    return ranges.thin_footprints(
        counts.footprints(inputs.listed_sightings(spark, data_dir))
    )


def range_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise footprint overlap between published species."""
    return similarity.compute_range_overlap(
        counts.footprints(inputs.listed_sightings(spark, data_dir))
    )


def approx_similar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each curated species, find the five taxa in the full dump with the most similar ranges."""
    squares, species = run_concurrently(
        spark,
        lambda: materialize(
            similarity.compute_square_ranges(inputs.sightings(spark, data_dir))
        ),
        lambda: materialize(inputs.species(spark, data_dir).select("aphia_id")),
    )
    return similarity.find_similar_ranges(
        squares, similarity.compute_range_sizes(squares, species, min_squares=5), k=5
    )


def region_checklists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the taxa recorded in each polygon of the coarse grid, with the share of each taxon's records inside it."""
    features, taxa = (
        inputs.table(spark, data_dir, name) for name in ("density_features", "taxa")
    )
    return write_checklists(
        inputs.records(spark, data_dir),
        features,
        taxa,
        output or new_scratch_path(spark, "regions"),
    )
