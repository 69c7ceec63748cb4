"""Streaming jobs. Each stores its table and checkpoint under one directory and returns the cumulative result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import NicheGridError
from nichegrid.functions.dates import to_utc_date
from nichegrid.operators.counts import (
    FOOTPRINT_KEYS,
    filter_dated_counts,
    is_usable,
    filter_by_species,
    sightings,
)
from nichegrid.operators.field import (
    Field,
    select_surface_blocks,
    select_grid_files,
    extract_monthly_readings,
    nullify_out_of_range_sst,
)
from nichegrid.sinks.tables import VersionedTable, KeyedTable
from nichegrid.sources.occurrences import flatten_dump
from nichegrid.streaming.arrivals import (
    Arrivals,
    write_to_noop_sink,
    run_available_now,
    merge_batches,
)


def track_footprints(source: Arrivals, output_dir: str) -> DataFrame:
    """Maintain the all-time footprint of every taxon, with the first and last load time of each cell."""

    def count_by_cell(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*FOOTPRINT_KEYS).agg(
            F.expr("count(*) AS n"),
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )

    merge_aggs = {"n": "sum", "first_loaded_at": "min", "last_loaded_at": "max"}
    table = KeyedTable(source.spark, f"{output_dir}/table", FOOTPRINT_KEYS, merge_aggs)
    sightings_df = sightings(flatten_dump(source.stream())).select(
        *FOOTPRINT_KEYS, "loaded_at"
    )
    merge_batches(sightings_df, count_by_cell, table, f"{output_dir}/progress")
    return table.read()


def track_monthly_means(
    source: Arrivals, listing_df: DataFrame, months: Sequence[str], output_dir: str
) -> DataFrame:
    """Maintain running monthly means over all listed daily grids.

    No sampling stride is applied, because a late-arriving file would shift the sample. A file must appear in
    ``listing_df`` by the time its blocks arrive.
    """
    keys = ("ym", "lat", "lon")

    def aggregate_readings(batch_df: DataFrame) -> DataFrame:
        readings_df = extract_monthly_readings(batch_df).filter("sst IS NOT NULL")
        return readings_df.groupBy(*keys).agg(
            F.expr("count(*) AS n_readings"), F.expr("sum(sst) AS sst_sum")
        )

    table = KeyedTable(
        source.spark,
        f"{output_dir}/table",
        keys,
        {"n_readings": "sum", "sst_sum": "sum"},
    )
    merge_batches(
        select_surface_blocks(source.stream(), select_grid_files(listing_df, months)),
        aggregate_readings,
        table,
        f"{output_dir}/progress",
    )
    return table.read().select(
        *keys,
        "n_readings",
        nullify_out_of_range_sst("sst_sum / n_readings").alias("sst"),
    )


def track_new_cells(
    source: Arrivals, species_df: DataFrame, output_dir: str
) -> DataFrame:
    """Count newly discovered and cumulative cells per listed species and load month.

    The table stores each cell's earliest load time, so a late-arriving record can backdate its discovery. A species
    added to ``species_df`` is tracked only from that point on.
    """

    def get_earliest_load_times(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*FOOTPRINT_KEYS).agg(
            F.expr("min(loaded_at) AS discovered_at")
        )

    table = KeyedTable(
        source.spark, f"{output_dir}/table", FOOTPRINT_KEYS, {"discovered_at": "min"}
    )
    sightings_df = sightings(
        filter_by_species(flatten_dump(source.stream()), species_df)
    ).select(*FOOTPRINT_KEYS, "loaded_at")
    merge_batches(
        sightings_df, get_earliest_load_times, table, f"{output_dir}/progress"
    )
    by_load_month = table.read().groupBy(
        "aphia_id",
        F.date_format(to_utc_date("discovered_at"), "yyyy-MM").alias("load_ym"),
    )
    return by_load_month.agg(F.expr("count(*) AS new_cells")).selectExpr(
        "*",
        "sum(new_cells) OVER (PARTITION BY aphia_id ORDER BY load_ym) AS known_cells",
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines duplicates
    before the shuffle. A row is new if only one batch has contained it, i.e. its min and max batch times are equal.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged_df.filter("is_new").drop("is_new")


def track_daily_intake(source: Arrivals, output_dir: str) -> DataFrame:
    """Count distinct records per UTC load date and dataset: total, usable, and backfilled from earlier years."""
    records_df = flatten_dump(source.stream()).withColumns(
        {"load_day": to_utc_date("loaded_at"), "usable": is_usable()}
    )
    backfill_expr = "usable AND year < year(load_day) AS backfill"
    deduplicated_df = deduplicate_stream(
        records_df.selectExpr(
            "record_id", "load_day", "dataset_id", "usable", backfill_expr
        )
    )
    table = VersionedTable(source.spark, f"{output_dir}/table")
    count_conditions = {
        "n_records": "true",
        "n_usable": "usable",
        "n_backfill": "backfill",
    }

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            write_to_noop_sink(batch_df)
        else:
            count_exprs = (
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
            table.append(
                batch_id, batch_df.groupBy("load_day", "dataset_id").agg(*count_exprs)
            )

    run_available_now(
        source.spark,
        deduplicated_df.writeStream.outputMode("update").foreachBatch(append_batch),
        f"{output_dir}/progress",
    )
    return (
        table.read()
        .groupBy("load_day", "dataset_id")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )


def track_sighting_temperatures(
    source: Arrivals, field: Field, start_year: int, end_year: int, output_dir: str
) -> DataFrame:
    """Append each dated sighting with the SST for its month and location, and return yearly statistics per taxon.

    ``field`` is read in every micro-batch, so it should be materialized.
    """
    if storage.exists(source.spark, f"{output_dir}/table/_spark_metadata"):
        raise NicheGridError(
            f"{output_dir} holds a file sink's table, whose rows would be left out; use a new folder"
        )
    located_df = field.grid.locate(
        filter_dated_counts(
            sightings(flatten_dump(source.stream())), start_year, end_year
        )
    )
    sighting_cols = ("record_id", "aphia_id", "lng", "lat", "year", "month")
    sst_field = field.for_footprints()
    table = VersionedTable(source.spark, f"{output_dir}/table")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id not in table.versions():
            table.append(
                batch_id,
                sst_field.sample_months(batch_df).select(*sighting_cols, "sst"),
            )

    run_available_now(
        source.spark,
        located_df.select(*sighting_cols, "ym", "yi", "xi").writeStream.foreachBatch(
            append_batch
        ),
        f"{output_dir}/progress",
    )
    return (
        table.read()
        .groupBy("aphia_id", "year")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(sst) AS n_matched"),
            F.expr("avg(sst) AS sst_mean"),
            F.expr("min(sst) AS sst_min"),
            F.expr("max(sst) AS sst_max"),
        )
    )
