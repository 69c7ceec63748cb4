"""Sample many regional grids, each with its own axes, at the cells that have records.

Regions overlap, so joining each to the cells it covers would scale with regions times cells. Instead, the cells
nearest to a grid point form a rectangle, and a summed-area table gives any rectangle's total in four lookups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.geo import to_tenth_degrees
from nichegrid.operators.counts import total
from nichegrid.operators.joins import broadcast_if_small, lookup
from nichegrid.sources.archives import (
    get_archive_headers,
    get_archive_months,
    get_archive_values,
)

# The map is partitioned into blocks of 2^8 tenths of a degree per side. The outermost blocks lie outside the valid
# coordinate range and are unbounded.
_BLOCK_BITS = 8
_LAST_BLOCK = 16

MAX_RECTANGLES_PER_TASK = 500_000

_PACKED_POSITION_SQL = "shiftleft(bigint(yi), 32) + xi"


def compute_regional_series(
    counts_df: DataFrame,
    decoded_df: DataFrame,
    rectangles_per_task: int = MAX_RECTANGLES_PER_TASK,
) -> DataFrame:
    """Return the count-weighted mean temperature per archive and month, over recorded cells in the archive's bounds.

    ``decoded_df`` is a materialized result of ``decode_archives``.
    """
    cells_df = total(
        counts_df,
        to_tenth_degrees("lng").alias("x"),
        to_tenth_degrees("lat").alias("y"),
    )
    point_totals_df = _compute_rectangle_totals(
        cells_df, _compute_nearest_point_ranges(decoded_df), rectangles_per_task
    )
    values_df = (
        get_archive_values(decoded_df)
        .withColumn("pos", F.expr(_PACKED_POSITION_SQL))
        .join(point_totals_df, ["archive_id", "pos"])
    )
    monthly_values_df = get_archive_months(decoded_df).unionByName(
        values_df, allowMissingColumns=True
    )
    weight_sql = "sum(n) FILTER (WHERE sst IS NOT NULL)"
    return monthly_values_df.groupBy("archive_id", "slot", "ym").agg(
        F.expr("coalesce(sum(cells), 0) AS n_cells"),
        F.expr(f"coalesce({weight_sql}, 0) AS weight"),
        F.expr(f"try_divide(sum(n * sst), {weight_sql}) AS sst"),
    )


def _compute_nearest_point_ranges(decoded_df: DataFrame) -> DataFrame:
    """Return the half-open coordinate ranges, in integer tenths of a degree, nearest to each archive grid point."""
    axes_df = _with_axis_spans(
        _with_axis_spans(get_archive_headers(decoded_df), "lats", "y"), "lons", "x"
    )
    points_df = axes_df.selectExpr("*", "inline(y_spans)").selectExpr(
        "*", "inline(x_spans)"
    )
    return points_df.filter("y_start < y_stop AND x_start < x_stop").selectExpr(
        "archive_id",
        f"{_PACKED_POSITION_SQL} AS pos",
        "y_start",
        "y_stop",
        "x_start",
        "x_stop",
    )


def _with_axis_spans(archives_df: DataFrame, points_col: str, axis: str) -> DataFrame:
    """Add ``<axis>_spans`` with each point's index and the range of integer tenths of a degree nearest to it.

    ``points_col`` must be sorted ascending. A span extends to the midpoints between a point and its neighbours, and
    is clipped to the ends of the axis. For duplicate points, the first occurrence gets the whole span.
    """
    is_nan_or_duplicate = f"isnan(point) OR point <=> get({points_col}, i - 1)"
    first_indices = f"array_compact(transform({points_col}, (point, i) -> if({is_nan_or_duplicate}, NULL, i)))"
    prev_point, point, next_point = (
        f"{points_col}[get(firsts, k + {offset})]" for offset in (-1, 0, 1)
    )
    start = (
        f"coalesce(floor(({prev_point} + {point}) / 2 * 10) + 1D, ceil({point} * 10))"
    )
    stop = f"floor(({point} + coalesce({next_point}, {point})) / 2 * 10) + 1D"
    spans = f"transform(firsts, (i, k) -> struct(i AS {axis}i, {start} AS {axis}_start, {stop} AS {axis}_stop))"
    return (
        archives_df.withColumn("firsts", F.expr(first_indices))
        .withColumn(f"{axis}_spans", F.expr(spans))
        .drop("firsts")
    )


def _block(position_sql: str) -> str:
    return f"int(least(greatest(floor(({position_sql}) / {2**_BLOCK_BITS}), -{_LAST_BLOCK}), {_LAST_BLOCK}))"


def _compute_rectangle_totals(
    cells: DataFrame, rectangles: DataFrame, rectangles_per_task: int
) -> DataFrame:
    """Count the ``cells`` and records ``n`` in each rectangle. Blocks with many rectangles are salted to avoid skew."""
    block_keys = ["x_block", "y_block"]
    for axis in "xy":
        blocks_sql = (
            f"sequence({_block(f'{axis}_start')}, {_block(f'{axis}_stop - 1')})"
        )
        rectangles = rectangles.selectExpr(
            "*", f"explode({blocks_sql}) AS {axis}_block"
        )
        cells = cells.selectExpr("*", f"{_block(axis)} AS {axis}_block")
    salt_counts_df = rectangles.groupBy(*block_keys).agg(
        F.expr(f"ceil(count(*) / {rectangles_per_task}) AS shares")
    )
    salt_lookup_df = broadcast_if_small(
        salt_counts_df, at_most=(2 * _LAST_BLOCK + 1) ** 2
    )
    salted_df = lookup(rectangles, salt_lookup_df, block_keys).selectExpr(
        "*", "pmod(xxhash64(archive_id, pos), shares) AS share"
    )
    replicated_df = (
        lookup(cells, salt_lookup_df, block_keys)
        .selectExpr("*", "explode(sequence(0L, shares - 1)) AS share")
        .drop("shares")
    )
    cogrouped = salted_df.groupBy(*block_keys, "share").cogroup(
        replicated_df.groupBy(*block_keys, "share")
    )
    partial_sums_df = cogrouped.applyInArrow(
        _sum_rectangles, "archive_id bigint, pos bigint, cells bigint, n bigint"
    )
    return partial_sums_df.groupBy("archive_id", "pos").agg(
        F.expr("sum(cells) AS cells"), F.expr("sum(n) AS n")
    )


def _sum_rectangles(rectangles: pa.Table, cells: pa.Table) -> pa.Table:
    (xs, columns), (ys, rows) = (
        np.unique(cells[axis].to_numpy(), return_inverse=True) for axis in "xy"
    )
    prefix_sums = np.zeros((2, len(ys) + 1, len(xs) + 1), "int64")
    np.add.at(prefix_sums[0], (rows + 1, columns + 1), 1)
    np.add.at(prefix_sums[1], (rows + 1, columns + 1), cells["n"].to_numpy())
    prefix_sums = prefix_sums.cumsum(axis=1).cumsum(axis=2)
    west, east = (
        np.searchsorted(xs, rectangles[edge].to_numpy())
        for edge in ("x_start", "x_stop")
    )
    south, north = (
        np.searchsorted(ys, rectangles[edge].to_numpy())
        for edge in ("y_start", "y_stop")
    )
    n_cells, n_records = (
        prefix_sums[:, north, east]
        - prefix_sums[:, south, east]
        - prefix_sums[:, north, west]
        + prefix_sums[:, south, west]
    )
    totals = {
        "archive_id": rectangles["archive_id"],
        "pos": rectangles["pos"],
        "cells": n_cells,
        "n": n_records,
    }
    return pa.table(totals).filter(n_cells > 0)
