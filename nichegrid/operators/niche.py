"""Where footprints meet the temperature field: monthly series and thermal niches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import between_sql
from nichegrid.operators.climate import find_nearest_ocean_cells
from nichegrid.operators.counts import HAS_MONTH, filter_by_species, total
from nichegrid.operators.field import Field, build_month_array
from nichegrid.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_with_broadcast_hint,
)
from nichegrid.operators.ranking import with_running_total, with_running_totals
from nichegrid.session import run_concurrently, materialize

NICHE_QUANTILES = {"sst_p10": 0.1, "sst_p90": 0.9}
RECORD_QUANTILES = {"sst_p10": 0.1, "sst_p50": 0.5, "sst_p90": 0.9}

# Each taxon's cells are partitioned into quarter-degree bands for sorting. Plausible temperatures span 171 bands.
_BANDS_PER_DEGREE = 4

# Each month adds two sums, and the aggregate must stay below Spark's 100-field limit for whole-stage codegen.
_MONTHS_PER_CHUNK = 24


def compute_grid_weights(counts: DataFrame, field: Field) -> DataFrame:
    """Count records per taxon and nearest grid cell.

    Many footprint cells map to the same grid cell, so pre-aggregating reduces the input to later joins.
    """
    return total(field.grid.locate(counts), "aphia_id", "yi", "xi")


def compute_ocean_weights(counts: DataFrame, field: Field) -> DataFrame:
    """Count records per taxon and ocean grid cell, and add the cell's all-time ``sst_mean``."""
    cell_means = field.for_footprints().ocean_cells().select("yi", "xi", "sst_mean")
    return lookup(compute_grid_weights(counts, field), cell_means, ["yi", "xi"])


def _build_sst_profiles(field: Field) -> DataFrame:
    """Return each ocean cell's all-time ``sst_mean`` and an SST array aligned with the field's months."""
    cells = (
        field.for_footprints()
        .values.groupBy("yi", "xi")
        .agg(
            F.expr("avg(sst) AS sst_mean"),
            F.expr("collect_list(struct(ym, sst)) AS known"),
        )
    )
    # array_union appends the cell's missing months, and arrays_zip pads their values with nulls.
    padded = F.arrays_zip(
        F.array_union("known.ym", build_month_array(field.months)).alias("ym"),
        "known.sst",
    )
    return cells.select(
        "yi", "xi", "sst_mean", F.sort_array(padded)["sst"].alias("profile")
    )


def _compute_series_chunks(
    weights: DataFrame, profiles: DataFrame, num_months: int
) -> DataFrame:
    """Compute the ``weights`` and ``series_sst`` arrays per taxon and chunk of months starting at ``first_slot``.

    A chunk's months are summed as columns of one aggregate, since a row per month would multiply the shuffle size.
    Chunking keeps that aggregate narrow enough for codegen, regardless of how many months the field has.
    """
    chunk_size = min(num_months, _MONTHS_PER_CHUNK)
    weight_exprs = [
        f"sum(if(get(profile, first_slot + {offset}) IS NULL, 0, n))"
        for offset in range(chunk_size)
    ]
    weighted_sst_exprs = [
        f"sum(n * get(profile, first_slot + {offset}))" for offset in range(chunk_size)
    ]
    sums = (
        lookup(weights, profiles, ["yi", "xi"], "left")
        .selectExpr(
            "*", f"explode(sequence(0, {num_months - 1}, {chunk_size})) AS first_slot"
        )
        .groupBy("aphia_id", "first_slot")
        .agg(
            F.expr(f"array({', '.join(weight_exprs)}) AS weights"),
            F.expr(f"array({', '.join(weighted_sst_exprs)}) AS weighted"),
        )
    )
    means_sql = f"slice(zip_with(weighted, weights, (a, b) -> try_divide(a, b)), 1, {num_months} - first_slot) AS series_sst"
    # Higher-order functions don't support codegen. The inline() generator stops Spark from collapsing this
    # projection into the aggregate.
    return sums.selectExpr(
        "aphia_id", "first_slot", "weights", f"inline(array(struct({means_sql})))"
    )


def _compute_series_arrays(
    weights: DataFrame, profiles: DataFrame, num_months: int
) -> DataFrame:
    """Return each taxon's full monthly SST series as the array ``series_sst``."""
    concat_chunks_sql = "flatten(sort_array(collect_list(struct(first_slot, series_sst))).series_sst) AS series_sst"
    return (
        _compute_series_chunks(weights, profiles, num_months)
        .groupBy("aphia_id")
        .agg(F.expr(concat_chunks_sql))
    )


def sst_series(counts: DataFrame, field: Field) -> DataFrame:
    """Compute the count-weighted mean SST over each taxon's all-time footprint for every month of the field.

    ``weight`` is the number of records in cells that have a value that month. If there are none, ``sst`` is null.
    """
    return _compute_series_rows(compute_grid_weights(counts, field), field)


def _compute_series_rows(weights: DataFrame, field: Field) -> DataFrame:
    chunks = _compute_series_chunks(
        weights, _build_sst_profiles(field), len(field.months)
    )
    exploded = chunks.selectExpr(
        "aphia_id", "first_slot", "weights", "posexplode(series_sst) AS (step, sst)"
    )
    ym = build_month_array(field.months)[F.expr("first_slot + step")].alias("ym")
    return exploded.select("aphia_id", ym, F.expr("weights[step] AS weight"), "sst")


def _with_running_total_by_sst(cells: DataFrame, *tiebreakers: str) -> DataFrame:
    band = F.expr(f"floor(sst_mean * {_BANDS_PER_DEGREE})")
    return with_running_total(
        cells, ["aphia_id"], band, ["sst_mean", *tiebreakers], "n"
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Linearly interpolate a group's (position, sst_mean) points at ``quantile``. They must be non-decreasing."""
    x0, y0 = (
        f"max(if(position <= {quantile}D, {column}, NULL))"
        for column in ("position", "sst_mean")
    )
    x1, y1 = (
        f"min(if(position > {quantile}D, {column}, NULL))"
        for column in ("position", "sst_mean")
    )
    return F.expr(
        f"coalesce({y0} + ({y1} - {y0}) / ({x1} - {x0}) * ({quantile}D - {x0}), {y0}, {y1})"
    )


def compute_niche_statistics(
    samples: DataFrame, quantiles: Mapping[str, float] = NICHE_QUANTILES
) -> DataFrame:
    """Compute the count-weighted mean and quantiles of all-time SST over each taxon's ocean cells.

    Each footprint cell is positioned at the midpoint of its cumulative weight interval, and quantiles are
    interpolated between cells. Merging cells of equal SST would shift those midpoints, so they stay separate, with
    ties broken by coordinates. ``samples`` holds footprint cells with their ``sst_mean`` and should come from
    materialized tables.
    """
    ocean_cells = samples.filter("sst_mean IS NOT NULL").select(
        "aphia_id", "lng", "lat", "n", "sst_mean"
    )
    ranked = _with_running_total_by_sst(ocean_cells, "lng", "lat").selectExpr(
        "*", "(before + n / 2) / total AS position"
    )
    return ranked.groupBy("aphia_id").agg(
        F.expr("count(*) AS ocean_cells"),
        F.expr("sum(n * sst_mean) / sum(n) AS sst_mean"),
        *(
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def thermal_niche(footprints: DataFrame, field: Field) -> DataFrame:
    """Compute each taxon's SST mean, percentiles, monthly series (the array ``series_sst``) and series amplitude."""
    cells, profiles = run_concurrently(
        field.spark,
        lambda: materialize(field.grid.locate(footprints)),
        lambda: materialize(_build_sst_profiles(field)),
    )
    series = _compute_series_arrays(
        total(cells, "aphia_id", "yi", "xi"), profiles, len(field.months)
    )
    cell_means = broadcast_if_small(
        profiles.drop("profile"), at_most=math.prod(field.grid.shape)
    )
    samples = lookup(cells, cell_means, ["yi", "xi"])
    return series.join(
        compute_niche_statistics(samples), "aphia_id", "left"
    ).selectExpr(
        "aphia_id",
        "coalesce(ocean_cells, 0) AS ocean_cells",
        "sst_mean",
        *NICHE_QUANTILES,
        "array_max(series_sst) - array_min(series_sst) AS sst_amp",
        "series_sst",
    )


def compute_record_quantiles(
    counts: DataFrame, field: Field, quantiles: Mapping[str, float] = RECORD_QUANTILES
) -> DataFrame:
    """Compute discrete (nearest-rank) SST quantiles over each taxon's records.

    Records are first aggregated into a weighted histogram over grid cells. This is lossless, so the rank error is
    zero, and unlike ``percentile_approx`` it avoids joining SST to every record.
    """
    histogram = materialize(compute_ocean_weights(counts, field))
    quantile_exprs = (
        f"min(if(before + n >= {q}D * total, sst_mean, NULL)) AS {name}"
        for name, q in quantiles.items()
    )
    return (
        _with_running_total_by_sst(histogram)
        .groupBy("aphia_id")
        .agg(F.expr("sum(n) AS n_records"), *map(F.expr, quantile_exprs))
    )


def find_thermal_outliers(
    footprints: DataFrame, field: Field, margin: float = 5.0
) -> DataFrame:
    """Return footprint cells more than ``margin`` degrees outside their species' 10th to 90th percentile SST range."""
    samples = materialize(
        field.for_footprints()
        .sample(footprints)
        .select("aphia_id", "lng", "lat", "n", "sst_mean")
    )
    bounds = materialize_with_broadcast_hint(
        compute_niche_statistics(samples).select("aphia_id", *NICHE_QUANTILES)
    )
    deviations = lookup(samples, bounds, ["aphia_id"]).selectExpr(
        *samples.columns,
        "if(sst_mean < sst_p10, 'cold', 'warm') AS side",
        "greatest(sst_p10 - sst_mean, sst_mean - sst_p90) AS excess",
    )
    return deviations.filter(f"excess > {margin}D")


def thermal_preference(counts: DataFrame, field: Field) -> DataFrame:
    """Compute each taxon's share of records per one-degree SST band, divided by that band's share for all taxa.

    A value above 1 means the taxon is recorded in that band more often than sampling effort explains.
    """
    band_counts = total(
        compute_ocean_weights(counts, field),
        "aphia_id",
        F.expr("int(floor(sst_mean)) AS band"),
    )
    effort = total(band_counts, "band").selectExpr(
        "band", "n AS n_all", "n / sum(n) OVER () AS effort"
    )
    shares = band_counts.selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY aphia_id) AS share"
    )
    return lookup(shares, effort, ["band"]).selectExpr(
        "aphia_id", "band", "n", "n_all", "share / effort AS preference"
    )


def compute_count_sst_correlation(
    series: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between each species' monthly record count and the SST over its range."""
    pairs = series.join(
        total(monthly_counts, "aphia_id", "ym"), ["aphia_id", "ym"], "left"
    ).selectExpr("aphia_id", "sst", "if(sst IS NULL, NULL, coalesce(n, 0)) AS n")
    is_defined = "count(sst) >= 3 AND max(n) > min(n) AND max(sst) - min(sst) >= 1e-6"
    pearson = "try_divide(covar_pop(sst, n), stddev_pop(sst) * stddev_pop(n))"
    return pairs.groupBy("aphia_id").agg(
        F.expr("count(sst) AS n_months"),
        F.expr("coalesce(sum(n), 0) AS n_records"),
        F.expr(f"if({is_defined}, {pearson}, NULL) AS correlation"),
    )


def compute_shore_corrected_means(
    counts: DataFrame, field: Field, max_steps: int = 2
) -> DataFrame:
    """Compute each taxon's mean SST with and without shore correction.

    The correction imputes SST for records on land from the nearest ocean cell up to ``max_steps`` away.
    """
    field = field.materialized()
    shore_cells = (
        find_nearest_ocean_cells(field)
        .filter(f"n_steps <= {max_steps}")
        .select("yi", "xi", "sst_mean", "n_steps")
    )
    temperatures = (
        field.ocean_cells()
        .selectExpr("yi", "xi", "sst_mean", "0 AS n_steps")
        .unionByName(shore_cells)
    )
    ocean_filter = "FILTER (WHERE n_steps = 0)"
    return (
        lookup(compute_grid_weights(counts, field), temperatures, ["yi", "xi"], "left")
        .groupBy("aphia_id")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(if(n_steps = 0, n, 0)) AS ocean_records"),
            F.expr("sum(if(n_steps > 0, n, 0)) AS shore_records"),
            F.expr(
                f"sum(n * sst_mean) {ocean_filter} / sum(n) {ocean_filter} AS sst_mean"
            ),
            F.expr(
                "sum(n * sst_mean) / sum(n) FILTER (WHERE n_steps >= 0) AS corrected_sst_mean"
            ),
        )
    )


def compute_seasonal_presence(
    counts: DataFrame, species: DataFrame, field: Field, start_year: int, end_year: int
) -> DataFrame:
    """Compute the record count and climatological mean SST over the range, per listed species and calendar month.

    ``presence`` is the month's share of the species' records divided by its share of all taxa's records, which
    corrects for seasonal sampling effort.
    """
    month = F.expr(
        f"if({between_sql('year', start_year, end_year)} AND {HAS_MONTH}, month, NULL) AS month"
    )
    cells = materialize(total(field.grid.locate(counts), "aphia_id", "yi", "xi", month))
    monthly_counts = total(cells.filter("month IS NOT NULL"), "aphia_id", "month")
    effort = total(monthly_counts, "month").selectExpr(
        "month", "n / sum(n) OVER () AS effort"
    )
    series = _compute_series_rows(
        total(filter_by_species(cells, species), "aphia_id", "yi", "xi"), field
    )
    normals = series.groupBy("aphia_id", F.expr("int(right(ym, 2)) AS month")).agg(
        F.expr("avg(sst) AS sst_normal")
    )
    shares = filter_by_species(monthly_counts, species).selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY aphia_id) AS share"
    )
    return lookup(
        normals.join(shares, ["aphia_id", "month"], "full"), effort, ["month"], "left"
    ).selectExpr(
        "aphia_id",
        "month",
        "coalesce(n, 0) AS n_records",
        "coalesce(share, 0) / effort AS presence",
        "sst_normal",
    )


def compute_community_temperature(
    counts: DataFrame, field: Field, start_year: int, end_year: int
) -> DataFrame:
    """Compute the unweighted mean niche temperature of the taxa recorded in each grid cell and year.

    ``bias`` is that mean minus the cell's mean SST for the year.
    """
    year = F.expr(
        f"if({between_sql('year', start_year, end_year)}, year, NULL) AS year"
    )
    annual_counts, field = run_concurrently(
        field.spark,
        lambda: materialize(
            total(field.grid.locate(counts), "aphia_id", "yi", "xi", year)
        ),
        field.for_footprints().materialized,
    )
    niches = (
        lookup(annual_counts, field.ocean_cells(), ["yi", "xi"])
        .groupBy("aphia_id")
        .agg(F.expr("sum(n * sst_mean) / sum(n) AS niche"))
    )
    communities = (
        lookup(annual_counts.filter("year IS NOT NULL"), niches, ["aphia_id"])
        .groupBy("yi", "xi", "year")
        .agg(F.expr("count(*) AS n_taxa"), F.expr("avg(niche) AS community_sst"))
    )
    annual_sst = field.values.groupBy(
        "yi", "xi", F.expr("int(left(ym, 4)) AS year")
    ).agg(F.expr("avg(sst) AS sst"))
    return communities.join(annual_sst, ["yi", "xi", "year"]).selectExpr(
        "*", "community_sst - sst AS bias"
    )


def compute_habitat_area(
    footprints: DataFrame, field: Field, tolerance: float = 1e-9
) -> DataFrame:
    """Count the grid cells within the 10th to 90th percentile SST range, per month and species with a niche.

    ``habitat_cells`` counts all such cells, ``occupied_cells`` counts those in the species' all-time footprint, and
    ``ocean_share`` is the habitat's share of that month's ocean area. To avoid cross joining species with the grid,
    each species' two bounds are sorted together with each month's SST histogram, and the habitat is the difference
    between the running totals at those bounds.
    """
    cells, field = run_concurrently(
        field.spark,
        lambda: materialize(field.grid.locate(footprints)),
        field.materialized,
    )
    niches = compute_niche_statistics(
        materialize(lookup(cells, field.for_footprints().ocean_cells(), ["yi", "xi"]))
    )
    bounds = materialize_with_broadcast_hint(
        niches.selectExpr(
            "aphia_id",
            f"sst_p10 - {tolerance}D AS low",
            f"sst_p90 + {tolerance}D AS high",
        )
    )

    sst_histogram = field.values.groupBy("ym", "sst").agg(
        F.expr("count(*) AS cells"), F.expr("sum(cos(radians(lat))) AS area")
    )
    monthly_bounds = bounds.select(
        "*", F.explode(build_month_array(field.months)).alias("ym")
    ).selectExpr(
        "aphia_id",
        "ym",
        "stack(2, -1, low, 1, high) AS (side, sst)",
        "0L AS cells",
        "0D AS area",
    )
    merged = materialize(
        monthly_bounds.unionByName(
            sst_histogram.selectExpr("*", "0 AS side"), allowMissingColumns=True
        )
    )
    band = F.expr(f"floor(sst * {_BANDS_PER_DEGREE})")
    cumulative = with_running_totals(
        merged, ["ym"], band, ["sst", "side"], {"cells_": "cells", "area_": "area"}
    )
    habitats = (
        cumulative.filter("side != 0")
        .groupBy("aphia_id", "ym")
        .agg(
            F.expr("sum(side * cells_before) AS habitat_cells"),
            F.expr(
                "try_divide(sum(side * area_before) * sign(sum(side * cells_before)), max(area_total)) AS ocean_share"
            ),
        )
    )

    cells_with_bounds = lookup(
        cells.select("aphia_id", "yi", "xi").distinct(), bounds, ["aphia_id"]
    )
    occupied = lookup(
        cells_with_bounds, field.values, ["yi", "xi"], where="sst BETWEEN low AND high"
    ).groupBy("aphia_id", "ym")
    return habitats.join(occupied.count(), ["aphia_id", "ym"], "left").selectExpr(
        "aphia_id",
        "ym",
        "habitat_cells",
        "coalesce(count, 0) AS occupied_cells",
        "ocean_share",
    )
