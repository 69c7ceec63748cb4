"""The monthly temperature field: which daily grids go into it, and how they are averaged."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.errors import MissingInputError
from nichegrid.functions.geo import wrap_longitude
from nichegrid.operators.grid import Grid, infer_months_and_grid
from nichegrid.operators.joins import (
    filter_by_keys,
    lookup,
    materialize_with_broadcast_hint,
    sparse_lookup,
)
from nichegrid.session import materialize, get_shuffle_partitions
from nichegrid.settings import DAY_STRIDE, SST_MAX, SST_MIN
from nichegrid.sources.grids import (
    explode_block_readings,
    extract_file_date,
    filter_grid_files,
    filter_surface_blocks,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    """A sparse monthly SST field.

    ``values`` holds ``ym``, ``yi``, ``xi``, ``lat``, ``lon`` and ``sst`` for non-null temperatures only. The axes are
    stored separately because all-land grid rows and empty months have no values but are still part of the field.
    """

    months: tuple[str, ...]
    grid: Grid
    values: DataFrame

    @classmethod
    def of(cls, months: Sequence[str], grid: Grid, means_df: DataFrame) -> Field:
        """Build a field from mean temperatures keyed by ``ym``, ``lat`` and ``lon``."""
        values_df = grid.locate(means_df.filter("sst IS NOT NULL"), lng="lon")
        return cls(
            tuple(months), grid, values_df.select("ym", "yi", "xi", "lat", "lon", "sst")
        )

    @property
    def spark(self) -> SparkSession:
        return self.values.sparkSession

    def materialized(self) -> Field:
        return replace(self, values=materialize(self.values))

    def for_footprints(self) -> Field:
        """Prune to the values that 0.1-degree cells can look up: at most 1801 rows by 3601 columns of any grid."""
        return replace(
            self,
            values=self.grid.lons.near_tenths(
                self.grid.lats.near_tenths(self.values, "lat"), "lon"
            ),
        )

    def for_points(self, points_df: DataFrame) -> Field:
        """Prune to the grid rows and columns needed by a small, materialized table of ``lng`` and ``lat``."""
        values_df = self.values
        located_df = self.grid.locate(points_df)
        for index_col in ("yi", "xi"):
            values_df = filter_by_keys(values_df, located_df, index_col)
        return replace(self, values=values_df)

    def dense(self) -> DataFrame:
        """Return one row per month and grid cell, with a null ``sst`` where there is no temperature."""
        cells_df = self.grid.cells(self.spark).select(
            F.explode(build_month_array(self.months)).alias("ym"), "*"
        )
        return cells_df.join(self.values.drop("lat", "lon"), ["ym", "yi", "xi"], "left")

    def ocean_cells(self) -> DataFrame:
        """Return all-time statistics for each cell with at least one temperature, weighting months equally."""
        agg_exprs = (
            "count(*) AS n_months",
            "avg(sst) AS sst_mean",
            "min(sst) AS sst_min",
            "max(sst) AS sst_max",
        )
        return self.values.groupBy("yi", "xi").agg(*map(F.expr, agg_exprs))

    def mean(self) -> DataFrame:
        """Return the all-time ``sst_mean`` of every grid cell, null on land."""
        cells_df = self.grid.cells(self.spark).join(
            self.ocean_cells(), ["yi", "xi"], "left"
        )
        return cells_df.selectExpr(
            "yi", "xi", "lat", "lon", "coalesce(n_months, 0) AS n_months", "sst_mean"
        )

    def sample(self, points_df: DataFrame) -> DataFrame:
        """Join each ``lng``/``lat`` point to its nearest grid cell and that cell's all-time statistics."""
        sampled_df = lookup(
            self.grid.locate(points_df), self.ocean_cells(), ["yi", "xi"], "left"
        )
        return sampled_df.fillna({"n_months": 0})

    def sample_months(self, located_df: DataFrame) -> DataFrame:
        """Left join ``sst`` onto ``located_df`` by ``ym``, ``yi`` and ``xi``. The input is scanned twice.

        The join keys are deduplicated before the lookup, so unmatched field values are not shuffled. If the matched
        values are small enough to broadcast, the input is not shuffled either, however many rows share a key.
        """
        keys = ["ym", "yi", "xi"]
        sst_df = sparse_lookup(
            self.values.select(*keys, "sst"),
            located_df.select(keys).distinct(),
            keys,
            "left_semi",
        )
        return lookup(located_df, materialize_with_broadcast_hint(sst_df), keys, "left")


def build_month_array(months: Sequence[str]) -> Column:
    return F.array_remove(F.split(F.lit(",".join(months)), ","), "")


def create_months_df(spark: SparkSession, months: Sequence[str]) -> DataFrame:
    """Return one row per month ``ym``. Union it with an aggregation's input to keep empty months in the result."""
    return spark.range(1, numPartitions=1).select(
        F.explode(build_month_array(months)).alias("ym")
    )


def nullify_out_of_range_sst(
    sst_expr: str, min_sst: float = SST_MIN, max_sst: float = SST_MAX
) -> Column:
    """Return the temperature if it is within the valid range for seawater, otherwise null."""
    return F.expr(
        f"if({sst_expr} >= {min_sst}D AND {sst_expr} <= {max_sst}D, {sst_expr}, NULL)"
    )


def select_grid_files(
    listing_df: DataFrame, months: Sequence[str], stride: int = DAY_STRIDE
) -> DataFrame:
    """Return the grid files for ``months``, flagging every ``stride``-th file of each month as ``sampled``.

    The stride applies to the file's position in sort order, not to its calendar day.
    """
    if stride < 1:
        raise ValueError("stride must be at least 1")
    files_df = filter_grid_files(listing_df).filter(
        F.array_contains(build_month_array(months), F.col("ym"))
    )
    position_expr = "row_number() OVER (PARTITION BY ym ORDER BY file_key) - 1"
    return files_df.selectExpr(
        "file_key", "ym", f"({position_expr}) % {stride} = 0 AS sampled"
    )


def select_surface_blocks(blocks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the valid surface blocks of the files in ``files_df``."""
    return filter_surface_blocks(filter_by_keys(blocks_df, files_df, "file_key"))


def build_sampling_plan(
    listing_df: DataFrame,
    blocks_df: DataFrame,
    months: Sequence[str],
    stride: int = DAY_STRIDE,
) -> DataFrame:
    """Count the listed, sampled and fetched files per month, and assign each month's ``slot`` on the time axis."""
    fetched_df = (
        filter_surface_blocks(blocks_df)
        .select("file_key")
        .distinct()
        .selectExpr("file_key", "true AS fetched")
    )
    files_df = select_grid_files(listing_df, months, stride).join(
        fetched_df, "file_key", "left"
    )
    plan_df = (
        create_months_df(listing_df.sparkSession, months)
        .unionByName(files_df, allowMissingColumns=True)
        .groupBy("ym")
        .agg(
            F.expr("count(file_key) AS n_listed"),
            F.expr("count_if(sampled) AS n_sampled"),
            F.expr("count_if(sampled AND fetched) AS n_fetched"),
            F.expr(
                "array_join(sort_array(collect_list(if(sampled, file_key, NULL))), ',') AS sampled_keys"
            ),
        )
    )
    return plan_df.selectExpr(
        "*",
        "if(n_fetched > 0, int(count_if(n_fetched > 0) OVER (ORDER BY ym)) - 1, NULL) AS slot",
    )


def extract_block_axes(blocks_df: DataFrame) -> tuple[list[str], Grid]:
    """Return the months and grid covered by the blocks, regardless of their readings."""
    # Position 0 of the exploded array is a placeholder for the block's month, followed by latitudes, then longitudes.
    points_df = blocks_df.selectExpr(
        "ym",
        "size(lat) AS height",
        "posexplode(concat(array(NULL), lat, lon)) AS (pos, at)",
    )
    coordinates_df = points_df.select(
        F.expr("if(pos = 0, ym, NULL) AS ym"),
        F.expr("if(pos <= height, double(at), NULL) AS lat"),
        wrap_longitude("if(pos > height, at, NULL)").alias("lon"),
    )
    return build_field_axes(coordinates_df)


def build_field_axes(coordinates_df: DataFrame) -> tuple[list[str], Grid]:
    """Build a field's months and grid from rows that each hold a ``ym``, a ``lat`` or a ``lon``."""
    months, grid = infer_months_and_grid(coordinates_df)
    if not (months and grid):
        raise MissingInputError("no requested month has a readable temperature grid")
    return months, grid


def extract_monthly_readings(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode surface blocks into readings with their month ``ym``, partitioned for averaging by month and location.

    Each day of a month is in a different file, so partial aggregation alone would not reduce the data. Blocks are
    repartitioned by month and origin before exploding, while each reading still takes four bytes instead of a row.
    """
    origin_cols = (F.expr("get(lat, 0)"), F.expr("get(lon, 0)"))
    return explode_block_readings(
        blocks_df.repartition(
            get_shuffle_partitions(blocks_df.sparkSession), "ym", *origin_cols
        ),
        "ym",
        *passthrough_cols,
    )


def compute_monthly_means(readings_df: DataFrame) -> DataFrame:
    """Average the readings by month and location. The range check applies to the mean, not to individual readings."""
    return readings_df.groupBy("ym", "lat", "lon").agg(
        F.expr("count(sst) AS n_readings"),
        nullify_out_of_range_sst("avg(sst)").alias("sst"),
    )


def report_skipped_months(
    requested_months: Sequence[str], found_months: Sequence[str]
) -> list[str]:
    skipped_months = sorted(set(requested_months) - set(found_months))
    if skipped_months:
        log.warning(
            "months without a readable grid are left out of the field: %s",
            ", ".join(skipped_months),
        )
    return skipped_months


def build_field(
    listing_df: DataFrame,
    blocks_df: DataFrame,
    months: Sequence[str],
    stride: int = DAY_STRIDE,
) -> Field:
    """Average every ``stride``-th daily grid of each month. There is no fallback for a sampled file that failed."""
    sampled_df = select_surface_blocks(
        blocks_df, select_grid_files(listing_df, months, stride).filter("sampled")
    )
    found_months, grid = extract_block_axes(sampled_df)
    report_skipped_months(months, found_months)
    return Field.of(
        found_months,
        grid,
        compute_monthly_means(
            extract_monthly_readings(sampled_df).filter("sst IS NOT NULL")
        ),
    )


def select_daily_blocks(listing_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return the valid surface blocks of every listed grid file, sampled or not, with the file's ``grid_day``."""
    return select_surface_blocks(blocks_df, filter_grid_files(listing_df)).withColumn(
        "grid_day", extract_file_date()
    )


def extract_daily_readings(blocks_df: DataFrame) -> DataFrame:
    """Return every finite reading in the output of ``select_daily_blocks``, including out-of-range values."""
    return explode_block_readings(
        blocks_df, "block_id", "file_key", "grid_day", "ym"
    ).filter("sst IS NOT NULL")


def compute_stride_error(
    listing_df: DataFrame,
    blocks_df: DataFrame,
    months: Sequence[str],
    stride: int = DAY_STRIDE,
    tolerance: float = 0.1,
) -> DataFrame:
    """Compute the sampled field's monthly error against a field built from all days, in one pass over the blocks."""
    flagged_df = lookup(
        filter_surface_blocks(blocks_df),
        select_grid_files(listing_df, months, stride).drop("ym"),
        ["file_key"],
    )
    cells_df = (
        extract_monthly_readings(flagged_df, "sampled")
        .groupBy("ym", "lat", "lon")
        .agg(
            nullify_out_of_range_sst("avg(if(sampled, sst, NULL))").alias("some_days"),
            nullify_out_of_range_sst("avg(sst)").alias("all_days"),
            F.expr("bool_or(sampled) AS sampled"),
        )
    )
    summary_df = (
        cells_df.selectExpr("*", "some_days - all_days AS error")
        .groupBy("ym")
        .agg(
            F.expr("count(error) AS n_cells"),
            F.expr("avg(error) AS bias"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
            F.expr("max(abs(error)) AS max_abs"),
            F.expr(f"count_if(abs(error) > {tolerance}D) AS n_over"),
            F.expr("count_if(all_days IS NOT NULL AND some_days IS NULL) AS n_missed"),
            F.expr("bool_or(sampled) AS in_field"),
        )
    )
    return summary_df.filter("in_field").drop("in_field")


def compute_field_coverage(field: Field) -> DataFrame:
    """Compute monthly ocean coverage by cell count and by area, and the area-weighted mean SST of measured cells."""
    values_df = materialize(
        field.values.selectExpr("ym", "yi", "xi", "sst", "cos(radians(lat)) AS area")
    )
    ocean_totals_df = (
        values_df.select("yi", "xi", "area")
        .distinct()
        .selectExpr("count(*)", "coalesce(sum(area), 0)")
    )
    n_ocean_cells, ocean_area = ocean_totals_df.first()
    return (
        create_months_df(field.spark, field.months)
        .unionByName(values_df, allowMissingColumns=True)
        .groupBy("ym")
        .agg(
            F.expr("count(sst) AS measured_cells"),
            F.expr(f"{n_ocean_cells} - count(sst) AS missing_cells"),
            F.expr(
                f"try_divide(coalesce(sum(area), 0), {ocean_area}D) AS measured_area_share"
            ),
            F.expr("try_divide(sum(sst * area), sum(area)) AS sst"),
        )
    )
