"""Approximate statistics over the full dump, using mergeable fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import to_utc_date
from nichegrid.functions.geo import to_whole_degrees

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8 percent.
HLL_BITS = 14

_NUM_MERGE_GROUPS = 256


def build_monthly_cell_sketches(sightings_df: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog ``sketch`` of the distinct cells for each load month."""
    return sightings_df.groupBy(
        F.date_format(to_utc_date("loaded_at"), "yyyy-MM").alias("load_ym")
    ).agg(
        F.expr("count(*) AS n_records"),
        F.expr(f"hll_sketch_agg(xxhash64(lng, lat), {HLL_BITS}) AS sketch"),
    )


def estimate_distinct_cell_growth(sketches_df: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct cell counts. The input has one row per calendar month."""
    return sketches_df.selectExpr(
        "load_ym",
        "n_records",
        "hll_sketch_estimate(sketch) AS month_cells",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY load_ym)) AS total_cells",
    )


def estimate_square_richness(sightings_df: DataFrame) -> DataFrame:
    """Return the record count and approximate distinct counts of taxa and datasets per whole-degree square."""
    grouped = sightings_df.groupBy(
        to_whole_degrees("lng").alias("square_lng"),
        to_whole_degrees("lat").alias("square_lat"),
    )
    return grouped.agg(
        F.expr("count(*) AS n_records"),
        F.expr(f"hll_sketch_estimate(hll_sketch_agg(aphia_id, {HLL_BITS})) AS n_taxa"),
        F.expr(
            f"hll_sketch_estimate(hll_sketch_agg(dataset_id, {HLL_BITS})) AS n_datasets"
        ),
    )


def find_heavy_hitter_cells(sightings_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every cell with at least ``share`` of all records, possibly with false positives above ``share / 2``.

    A frequent-items sketch with m counters overestimates a count by at most 3.5 N / m and never underestimates it.
    With 8 / share counters the error is under half the share. Sketches are merged in two stages, so that no single
    task has to merge them all.
    """
    n_counters = math.ceil(8 / share)
    # Integer tenths are much cheaper to format as strings than doubles, and parse back to the same double.
    lng_sql, lat_sql = (
        f"if(abs({axis}) < 1e9, concat(bigint(rint({axis} * 10)), 'e-1'), string({axis}))"
        for axis in ("lng", "lat")
    )
    cells_df = sightings_df.selectExpr(
        f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS part",
        f"{lng_sql} || ' ' || {lat_sql} AS cell",
    )
    partial_sketches_df = cells_df.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(cell, {n_counters}) AS sketch"),
        F.expr("count(*) AS records"),
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would yield an unreadable sketch.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.expr("sum(records) AS total_records"),
    )
    top_cells_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))",
        "total_records",
    )
    return top_cells_df.filter(f"count / total_records >= {share}D").selectExpr(
        "double(substring_index(item, ' ', 1)) AS lng",
        "double(substring_index(item, ' ', -1)) AS lat",
        "count AS n_estimate",
        "total_records",
    )
