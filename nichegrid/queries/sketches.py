"""Approximate queries over the full occurrence dump using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import sketches
from nichegrid.queries import inputs
from nichegrid.session import new_scratch_path
from nichegrid.sinks.tables import write_table


def approx_cell_universe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the cumulative count of distinct occupied cells by load month, from one stored sketch per month."""
    monthly_sketches = sketches.build_monthly_cell_sketches(
        inputs.sightings(spark, data_dir)
    )
    return sketches.estimate_distinct_cell_growth(
        write_table(
            monthly_sketches, f"{output or new_scratch_path(spark, 'sketches')}/cells"
        )
    )


def approx_square_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct taxa and datasets in each one-degree square."""
    return sketches.estimate_square_richness(inputs.sightings(spark, data_dir))


def approx_heavy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sampling hotspots: heavy-hitter cells that hold at least 0.1% of all records."""
    return sketches.find_heavy_hitter_cells(
        inputs.sightings(spark, data_dir), share=0.001
    )
