"""The temperature field and the sources it comes from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.operators import field
from nichegrid.plans import field as stored_field
from nichegrid.plans import intake
from nichegrid.plans.field import read_field, store_field, update_field
from nichegrid.plans.layout import Layout
from nichegrid.queries import inputs
from nichegrid.session import new_scratch_path

# Cutoff timestamp of the baseline build that ``update_sst_field`` starts from.
PREVIOUS_BUILD_TIMESTAMP = "2018-07-01 00:00:00Z"


def sample_grid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for a field build: the daily files sampled per month and how many of them arrived."""
    return field.build_sampling_plan(*inputs.grids(spark, data_dir), inputs.MONTHS)


def ingest_daily_grids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all surface readings from the daily grids."""
    return intake.ingest_daily_grids(
        *inputs.grids(spark, data_dir), output or new_scratch_path(spark, "daily")
    ).select("block_id", "pos", "file_key", "grid_day", "lat", "lon", "sst")


def build_sst_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly field and return one row per month and grid cell, including land."""
    field_dir = Layout(new_scratch_path(spark, "field")).field
    store_field(*inputs.grids(spark, data_dir), field_dir, inputs.AS_OF)
    return read_field(spark, field_dir).dense()


def update_sst_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field as of mid-2018, update it incrementally and flag the months that were rewritten."""
    field_dir = Layout(new_scratch_path(spark, "field")).field
    listing, blocks = inputs.grids(spark, data_dir)
    store_field(
        listing.filter(f"modified_at < TIMESTAMP '{PREVIOUS_BUILD_TIMESTAMP}'"),
        blocks,
        field_dir,
        inputs.AS_OF,
    )
    report = update_field(listing, blocks, field_dir, inputs.AS_OF)
    is_rewritten = F.array_contains(
        field.build_month_array(report.written), F.col("ym")
    )
    return read_field(spark, field_dir).values.select(
        "ym", "lat", "lon", "sst", is_rewritten.alias("rewritten")
    )


def mean_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time mean SST of each grid cell, with null for land."""
    return inputs.field(spark, data_dir).mean()


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the field's completeness per month to detect empty or partially delivered months before publishing."""
    return field.compute_field_coverage(inputs.field(spark, data_dir))


def stride_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error introduced in each month by sampling only every third day."""
    return field.compute_stride_error(*inputs.grids(spark, data_dir), inputs.MONTHS)


def import_field_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the values of all readable regional archives, with axes normalised to ascending order."""
    archives = inputs.table(spark, data_dir, "field_archives")
    return intake.import_field_archives(
        archives, output or new_scratch_path(spark, "archives")
    )


def store_archive_field(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all readable regional archives as one field usable for publishing and tile rendering, and return its values."""
    field_dir = Layout(output or new_scratch_path(spark, "field")).field
    stored_field.write_archive_field(
        inputs.table(spark, data_dir, "field_archives"), field_dir
    )
    archive_field = read_field(spark, field_dir)
    month_index = (
        F.array_position(field.build_month_array(archive_field.months), F.col("ym")) - 1
    ).cast("int")
    return archive_field.values.select(
        "ym", "yi", "xi", month_index.alias("slot"), "lat", "lon", "sst"
    )
