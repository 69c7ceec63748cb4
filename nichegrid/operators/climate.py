"""What the temperature field says by itself and about sightings: anomalies, warm periods and local readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import month_index, try_make_date
from nichegrid.functions.geo import coarse_cell_centre, wrap_longitude
from nichegrid.operators.components import label_regions
from nichegrid.operators.counts import filter_dated_counts, total
from nichegrid.operators.field import Field, build_month_array
from nichegrid.operators.grid import Grid
from nichegrid.operators.joins import lookup
from nichegrid.session import materialize
from nichegrid.settings import SST_MAX, SST_MIN

WARM_THRESHOLD = 1.0

# One salt per bit of a long, so the salts in use fit in a single bitmask.
_NUM_SALTS = 64


def _with_calendar_month(field: Field) -> DataFrame:
    return field.values.selectExpr(
        "ym", "yi", "xi", "sst", "int(right(ym, 2)) AS month"
    )


def sst_anomalies(field: Field, threshold: float = WARM_THRESHOLD) -> DataFrame:
    """Compute each value's deviation from its cell's ``normal``, the mean for that calendar month over all years."""
    cell_month_window = "OVER (PARTITION BY yi, xi, month)"
    with_normals = _with_calendar_month(field).selectExpr(
        "*",
        f"avg(sst) {cell_month_window} AS normal",
        f"count(*) {cell_month_window} AS n_years",
    )
    return with_normals.selectExpr(
        "ym",
        "yi",
        "xi",
        "normal",
        "n_years",
        "sst - normal AS anomaly",
        f"sst - normal - {threshold}D > 1e-9 AS is_warm",
    )


def compute_seasonal_curves(field: Field) -> DataFrame:
    """Return the monthly normals, January to December, for each grid cell that has all twelve."""
    normal_exprs = (
        f"avg(sst) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    curves = (
        _with_calendar_month(field)
        .groupBy("yi", "xi")
        .agg(F.expr(f"array({', '.join(normal_exprs)}) AS curve"))
    )
    return curves.filter("size(array_compact(curve)) = 12")


def _filter_warm_cells(anomalies: DataFrame) -> DataFrame:
    return anomalies.filter("is_warm").select(
        "ym", month_index("ym").alias("month_no"), "yi", "xi", "anomaly"
    )


def find_warm_spells(anomalies: DataFrame) -> DataFrame:
    """Find runs of consecutive warm months for each grid cell."""
    runs = _filter_warm_cells(anomalies).selectExpr(
        "*",
        "month_no - row_number() OVER (PARTITION BY yi, xi ORDER BY month_no) AS run",
    )
    spells = runs.groupBy("yi", "xi", "run").agg(
        F.expr("min(ym) AS start_ym"),
        F.expr("max(ym) AS end_ym"),
        F.expr("count(*) AS n_months"),
        F.expr("max(anomaly) AS peak_anomaly"),
        F.expr("sum(anomaly) AS degree_months"),
    )
    return spells.drop("run")


def find_warm_events(
    anomalies: DataFrame, grid: Grid, chunk_size: int = 48
) -> DataFrame:
    """Group warm cells into events by adjacency in space (including across the date line) or in consecutive months."""
    axes = {"month_no": None, "yi": None, "xi": len(grid.lons)}
    cells = label_regions(
        _filter_warm_cells(anomalies),
        [],
        axes,
        ((1, 0, 0), (0, 1, 0), (0, 0, 1)),
        chunk_size,
    )
    events = cells.groupBy("region").agg(
        F.expr("min(struct(ym AS start_ym, yi, xi)) AS start"),
        F.expr("max(ym) AS end_ym"),
        F.expr("count(*) AS cell_months"),
        F.expr("count(DISTINCT yi, xi) AS n_cells"),
        F.expr("max(anomaly) AS peak_anomaly"),
    )
    return events.select("start.*", "end_ym", "cell_months", "n_cells", "peak_anomaly")


def compute_heat_exposure(
    footprints: DataFrame, anomalies: DataFrame, grid: Grid
) -> DataFrame:
    """Compute how much of each species' all-time footprint was anomalously warm in each month."""
    weights = (
        grid.locate(footprints)
        .groupBy("aphia_id", "yi", "xi")
        .agg(F.expr("sum(n) AS n"), F.expr("count(*) AS cells"))
    )
    return (
        lookup(weights, anomalies, ["yi", "xi"])
        .groupBy("aphia_id", "ym")
        .agg(
            F.expr("sum(cells) AS n_cells"),
            F.expr("sum(if(is_warm, cells, 0)) AS warm_cells"),
            F.expr("sum(if(is_warm, n, 0)) / sum(n) AS warm_share"),
            F.expr("sum(n * anomaly) / sum(n) AS anomaly"),
        )
    )


def compute_coarse_cell_sst(field: Field) -> DataFrame:
    """Compute the monthly area-weighted mean SST for each cell of the density backdrop."""
    centre_cols = (
        coarse_cell_centre("lon", 180).alias("lng"),
        coarse_cell_centre("lat", 90).alias("lat"),
    )
    cell_counts = (
        field.grid.cells(field.spark)
        .groupBy(*centre_cols)
        .agg(F.expr("count(*) AS n_cells"))
    )
    means = (
        field.values.selectExpr("*", "cos(radians(lat)) AS area")
        .groupBy("ym", *centre_cols)
        .agg(
            F.expr("count(*) AS ocean_cells"),
            F.expr("try_divide(sum(sst * area), sum(area)) AS sst"),
        )
    )
    cell_months = cell_counts.select(
        F.explode(build_month_array(field.months)).alias("ym"), "*"
    )
    return cell_months.join(means, ["ym", "lng", "lat"], "left").fillna(
        {"ocean_cells": 0}
    )


def find_nearest_ocean_cells(field: Field) -> DataFrame:
    """Find the nearest ocean cell to each land cell by Manhattan distance. Longitude wraps; latitude does not.

    Manhattan distance is separable: row-wise scans find the nearest ocean cell in each row, then column-wise scans
    pick the best row. The result is exact at any distance, and no window is longer than one axis. Candidates are
    structs ordered by distance, then row, then column, which breaks ties.
    """
    # The candidate from row y is at distance steps + |yi - y|: (steps - y) + yi from the south and (steps + y) - yi
    # from the north. The term in parentheses is independent of the target cell, so a running minimum finds the best.
    candidates = _find_nearest_ocean_in_row(field).selectExpr(
        "*",
        "if(near IS NULL, NULL, struct(near.steps - yi AS cost, yi, near.cell)) AS northward",
        "if(near IS NULL, NULL, struct(near.steps + yi AS cost, yi, near.cell)) AS southward",
    )
    running_minima = candidates.selectExpr(
        "*",
        "min(northward) OVER (PARTITION BY xi ORDER BY yi) AS south",
        "min(southward) OVER (PARTITION BY xi ORDER BY yi DESC) AS north",
    )
    best = """least(if(south IS NULL, NULL, struct(south.cost + yi AS steps, south.yi, south.cell)),
                    if(north IS NULL, NULL, struct(north.cost - yi AS steps, north.yi, north.cell))) AS best"""
    return (
        running_minima.filter("is_land")
        .selectExpr("yi", "xi", best)
        .selectExpr(
            "yi",
            "xi",
            "best.yi AS ocean_yi",
            "best.cell.xi AS ocean_xi",
            "best.steps AS n_steps",
            "best.cell.sst_mean",
        )
    )


def _find_nearest_ocean_in_row(field: Field) -> DataFrame:
    """Return each grid cell with ``near``: the nearest ocean ``cell`` in its row, if any, and the ``steps`` to it."""
    width = len(field.grid.lons)
    cells = field.mean().selectExpr(
        "yi", "xi", "if(sst_mean IS NULL, NULL, struct(xi, sst_mean)) AS ocean"
    )
    # If one side has no ocean, wrap across the date line to the row's farthest ocean cell on the other side.
    candidates = cells.selectExpr(
        "*",
        "coalesce(max(ocean) OVER (PARTITION BY yi ORDER BY xi), max(ocean) OVER (PARTITION BY yi)) AS west",
        "coalesce(min(ocean) OVER (PARTITION BY yi ORDER BY xi DESC), min(ocean) OVER (PARTITION BY yi)) AS east",
    )
    nearest = f"""least(struct(pmod(xi - west.xi, {width}) AS steps, west AS cell),
                       struct(pmod(east.xi - xi, {width}) AS steps, east AS cell))"""
    return candidates.selectExpr(
        "yi",
        "xi",
        "ocean IS NULL AS is_land",
        f"if(west IS NULL, NULL, {nearest}) AS near",
    )


def with_record_counts(cells: DataFrame, counts: DataFrame, grid: Grid) -> DataFrame:
    """Add ``n_records``, the number of records that have this cell as their nearest grid cell."""
    counts_per_cell = total(grid.locate(counts), "yi", "xi")
    return cells.join(counts_per_cell, ["yi", "xi"], "left").selectExpr(
        *cells.columns, "coalesce(n, 0) AS n_records"
    )


def sighting_day_sst(
    sightings: DataFrame,
    blocks: DataFrame,
    grid: Grid,
    start_year: int,
    end_year: int,
    lookback_days: int = 7,
) -> DataFrame:
    """For each record with a valid date, return the latest plausible daily SST at its cell within ``lookback_days``.

    Only a small fraction of the readings is needed, so the blocks from ``select_daily_blocks`` are never exploded.
    Each distinct cell and date is joined to the blocks that cover it and reads one element from each. The records are
    shuffled only for deduplication and for the final join. That join is salted, with each result replicated to the
    salts in use, so a hot key holding a third of all records is spread over many tasks.
    """
    # Deduplicating also stops the optimizer from rewriting the date filters into extra parses of the date string.
    deduplicated = (
        grid.locate(sightings)
        .groupBy("record_id", "aphia_id", "yi", "xi")
        .agg(
            *(
                F.max(date_part).alias(date_part)
                for date_part in ("year", "month", "day")
            )
        )
    )
    join_keys = ["yi", "xi", "seen_on"]
    records = filter_dated_counts(deduplicated, start_year, end_year).withColumn(
        "seen_on", try_make_date("year", "month", "day")
    )
    salt = F.pmod(F.hash("record_id"), F.lit(_NUM_SALTS)).alias("salt")
    records = records.filter("seen_on IS NOT NULL").select(
        "record_id", "aphia_id", *join_keys, salt
    )
    cell_dates = records.groupBy(join_keys).agg(
        F.expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    readings = _join_recent_readings(
        grid.with_coordinates(cell_dates), blocks, lookback_days
    )
    daily_means = (
        readings.repartition(*join_keys)
        .groupBy(*join_keys, "salts", "grid_day")
        .agg(F.expr("avg(sst) AS sst"))
    )
    latest_aggs = F.expr("max(grid_day) AS grid_day"), F.expr(
        "max_by(sst, grid_day) AS sst"
    )
    latest_sst = daily_means.groupBy(*join_keys, "salts").agg(*latest_aggs)
    latest_sst = latest_sst.selectExpr(
        "*", f"explode(sequence(0, {_NUM_SALTS - 1})) AS salt"
    )
    enriched = lookup(
        records,
        latest_sst.filter("getbit(salts, salt) = 1"),
        [*join_keys, "salt"],
        "left",
    )
    return enriched.select("record_id", "aphia_id", "seen_on", "grid_day", "sst")


def _join_recent_readings(
    cell_dates: DataFrame, blocks: DataFrame, lookback_days: int
) -> DataFrame:
    """Left join each ``lat``, ``lon`` and ``seen_on`` row to the plausible readings in its lookback window."""
    # Bucket dates for the range join, using periods long enough that most lookback windows fall within one.
    period_days = 2 * (lookback_days + 1)
    periods_expr = f"sequence((unix_date(seen_on) - {lookback_days}) DIV {period_days}, unix_date(seen_on) DIV {period_days})"
    cell_periods = cell_dates.selectExpr("*", f"explode({periods_expr}) AS period")
    blocks = blocks.selectExpr("*", f"unix_date(grid_day) DIV {period_days} AS period")

    axis_index = _build_block_axis_index(blocks)
    for axis in ("lat", "lon"):
        axis_entries = axis_index.filter(f"axis = '{axis}'")
        positions = axis_entries.selectExpr(
            "period",
            f"point AS {axis}",
            f"side AS {axis}_side",
            f"index AS {axis}_index",
        )
        cell_periods = lookup(cell_periods, positions, ["period", axis], "left")

    keyed_blocks = blocks.selectExpr(
        "period",
        "xxhash64(lat) AS lat_side",
        "xxhash64(lon) AS lon_side",
        "size(lon) AS width",
        "grid_day",
        "sst",
    )
    sst_expr = "double(get(sst, lat_index * width + lon_index))"
    join_condition = f"datediff(seen_on, grid_day) BETWEEN 0 AND {lookback_days} AND {sst_expr} BETWEEN {SST_MIN}D AND {SST_MAX}D"
    joined = lookup(
        cell_periods,
        keyed_blocks,
        ["period", "lat_side", "lon_side"],
        "left",
        join_condition,
    )
    return joined.selectExpr(*cell_dates.columns, "grid_day", f"{sst_expr} AS sst")


def _build_block_axis_index(blocks: DataFrame) -> DataFrame:
    """Map each ``period``, ``axis`` and ``point`` to its block coordinate arrays (``side``) and ``index`` in each.

    ``side`` is the hash of the coordinate array. The table size scales with the axis lengths, not the grid size.
    """
    coordinate_arrays = blocks.selectExpr(
        "period", "stack(2, 'lat', lat, 'lon', lon) AS (axis, points)"
    ).distinct()
    points = coordinate_arrays.selectExpr(
        "period",
        "axis",
        "xxhash64(points) AS side",
        "posexplode(points) AS (index, stored)",
    )
    point = F.when(F.col("axis") == "lon", wrap_longitude("stored")).otherwise(
        F.col("stored").cast("double")
    )
    return materialize(points.withColumn("point", point).drop("stored"))
