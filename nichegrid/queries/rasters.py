"""The temperature field as map images, and the steps that lead there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import raster
from nichegrid.plans.field import store_field
from nichegrid.plans.layout import Layout
from nichegrid.plans.tiles import describe_tiles, render_tiles
from nichegrid.queries import inputs
from nichegrid.session import new_scratch_path

PREVIEW_WIDTH = 96
PREVIEW_HEIGHT = 64


def fill_land_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate SST up to six cells into land and data gaps, for each month and the all-time mean."""
    return raster.fill_gaps(inputs.field(spark, data_dir))


def mercator_field(
    spark: SparkSession,
    data_dir: str,
    width: int = PREVIEW_WIDTH,
    height: int = PREVIEW_HEIGHT,
) -> DataFrame:
    """Reproject the gap-filled SST field onto a Web Mercator raster."""
    return raster.reproject(inputs.field(spark, data_dir), width, height)


def coastline_alpha(
    spark: SparkSession,
    data_dir: str,
    width: int = PREVIEW_WIDTH,
    height: int = PREVIEW_HEIGHT,
) -> DataFrame:
    """Compute the ocean coverage of each pixel in a Web Mercator raster, used to anti-alias coastlines."""
    return raster.ocean_coverage(inputs.field(spark, data_dir), width, height)


def colorize_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each grid cell and month to a colour, leaving land transparent."""
    return raster.colorize(inputs.field(spark, data_dir).dense()).drop(
        "lat", "lon", "sst"
    )


def render_sst_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field, render it as full-size PNG images, then decode and summarise each image."""
    layout = Layout(new_scratch_path(spark, "tiles"))
    store_field(*inputs.grids(spark, data_dir), layout.field, inputs.AS_OF)
    render_tiles(spark, layout.field, layout.tiles)
    return describe_tiles(spark, layout.tiles)
