"""Queries that run the streaming jobs as a backfill over the data already in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.queries import inputs
from nichegrid.session import run_concurrently, materialize, new_scratch_path
from nichegrid.sources.landing import Landing
from nichegrid.streaming import jobs
from nichegrid.streaming.arrivals import Arrivals

BACKFILL_BATCHES = 3


def stream_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the footprints of all taxa incrementally per micro-batch, without rescanning the dump."""
    return jobs.track_footprints(
        _replay_dump(spark, data_dir), new_scratch_path(spark, "stream")
    )


def stream_monthly_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running monthly SST means over all daily grids as their blocks arrive."""
    source = Arrivals.of_blocks(spark, Landing(spark, data_dir).path("sst_blocks"))
    block_source = source.replayed(
        BACKFILL_BATCHES, new_scratch_path(spark, "arrivals")
    )
    listing = inputs.table(spark, data_dir, "sst_files")
    return jobs.track_monthly_means(
        block_source, listing, inputs.MONTHS, new_scratch_path(spark, "stream")
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct records per load date and dataset, handling late and duplicate arrivals."""
    return jobs.track_daily_intake(
        _replay_dump(spark, data_dir), new_scratch_path(spark, "stream")
    )


def stream_new_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the cells added to each curated species' footprint in each load month."""
    dump_source, species = run_concurrently(
        spark,
        lambda: _replay_dump(spark, data_dir),
        lambda: materialize(inputs.species(spark, data_dir).select("aphia_id")),
    )
    return jobs.track_new_cells(dump_source, species, new_scratch_path(spark, "stream"))


def stream_sighting_sst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sightings with SST as they arrive and aggregate the observed temperatures per taxon and year."""
    dump_source, field = run_concurrently(
        spark,
        lambda: _replay_dump(spark, data_dir),
        lambda: inputs.field(spark, data_dir).for_footprints().materialized(),
    )
    output_dir = new_scratch_path(spark, "stream")
    return jobs.track_sighting_temperatures(
        dump_source, field, inputs.YEARS[0], inputs.YEARS[-1], output_dir
    )


def _replay_dump(spark: SparkSession, data_dir: str) -> Arrivals:
    source = Arrivals.of_dump(spark, inputs.get_dump_path(spark, data_dir))
    return source.replayed(BACKFILL_BATCHES, new_scratch_path(spark, "arrivals"))
