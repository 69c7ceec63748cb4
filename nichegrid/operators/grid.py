"""Temperature grid axes and nearest-neighbor lookup of grid cells."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.functions.numbers import array_literal
from nichegrid.operators.joins import lookup
from nichegrid.operators.ranking import with_row_number
from nichegrid.session import materialize

# Axes with up to this many points are collected to the driver. Longer axes stay distributed.
MAX_AXIS_POINTS = 200_000


class Axis:
    """An in-memory axis of distinct coordinates in ascending order, not necessarily evenly spaced."""

    def __init__(self, points: Iterable[float]) -> None:
        self.points = np.unique(np.fromiter(points, "float64"))
        self._midpoints = (self.points[:-1] + self.points[1:]) / 2
        self._origin = float(self.points[0])
        step = float(self.points[1] - self.points[0]) if len(self) > 1 else 1.0
        self._step = (
            step
            if np.array_equal(self.points, self._origin + np.arange(len(self)) * step)
            else None
        )

    def __len__(self) -> int:
        return len(self.points)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the axis as a DataFrame of ``idx`` and ``point``."""
        points_table = pa.table(
            {"idx": np.arange(len(self), dtype="int32"), "point": self.points}
        )
        return spark.createDataFrame(points_table).coalesce(1)

    def with_coordinate(
        self, rows: DataFrame, index: str, coordinate: str
    ) -> DataFrame:
        """Add a ``coordinate`` column holding the axis point at each row's ``index``."""
        if self._step is None:
            return rows.withColumn(
                coordinate, array_literal(self.points, "double")[F.expr(index)]
            )
        return rows.withColumn(
            coordinate, F.expr(f"{self._origin}D + {index} * {self._step}D")
        )

    def positions(self, coordinates: np.ndarray) -> np.ndarray:
        """Interpolate fractional indices for a small array of coordinates, clamped to the axis bounds."""
        return np.interp(coordinates, self.points, np.arange(len(self)))

    def near_tenths(self, rows: DataFrame, coordinate: str) -> DataFrame:
        """Keep only rows whose axis point is the nearest neighbor of some multiple of 0.1 degrees."""
        tenths = np.r_[np.floor(self.points * 10), np.ceil(self.points * 10)] / 10
        nearest_points = np.unique(
            self.points[np.searchsorted(self._midpoints, tenths)]
        )
        if len(nearest_points) == len(self):
            return rows
        return rows.filter(
            f"{coordinate} IN ({', '.join(f'{point}D' for point in nearest_points)})"
        )

    def locate(self, rows: DataFrame, coordinate: str, index: str) -> DataFrame:
        """Add the ``index`` of the nearest point. Ties go to the lower index and out-of-range values are clamped."""
        if self._step is not None:
            nearest_expr = (
                f"ceil(({coordinate} - ({self._origin}D)) / {self._step}D - 0.5D)"
            )
            clamped_expr = f"int(greatest(0, least({len(self) - 1}, {nearest_expr})))"
            return rows.withColumn(
                index, F.expr(f"if({coordinate} IS NULL, NULL, {clamped_expr})")
            )
        inner_splits = np.nextafter(self._midpoints, np.inf).tolist()
        bucketizer = Bucketizer(
            splits=[-np.inf, *inner_splits, np.inf],
            inputCol=coordinate,
            outputCol="_bucket",
        )
        return (
            bucketizer.transform(rows)
            .withColumn(index, F.expr("int(_bucket)"))
            .drop("_bucket")
        )


class DistributedAxis:
    """An axis too large to collect to the driver. It implements the ``Axis`` interface using joins.

    Every n-th point is kept on the driver as a landmark, forming a sparse index. Each coordinate is bucketed to its
    nearest landmark without a join, then joined to the few candidate points in that bucket to find the nearest one.
    """

    def __init__(self, points_df: DataFrame) -> None:
        self._table = with_row_number(points_df, ["point"], "idx").selectExpr(
            "int(idx) AS idx", "point"
        )
        self._size = self._table.count()
        landmarks_df = self._table.filter(
            f"idx % {math.ceil(self._size / MAX_AXIS_POINTS)} = 0"
        )
        self._landmarks = Axis(landmarks_df.toArrow()["point"].to_numpy())
        neighbors_df = self._table.selectExpr(
            "point", "posexplode(array(idx + 1, idx, idx - 1)) AS (role, to)"
        )
        prev_point, curr_point, next_point = (
            f"max(if(role = {role}, point, NULL))" for role in range(3)
        )
        bounds_df = (
            neighbors_df.filter(f"to >= 0 AND to < {self._size}")
            .groupBy(F.expr("to AS _idx"))
            .agg(
                F.expr(
                    f"({curr_point} + coalesce({prev_point}, {curr_point})) / 2 AS _low"
                ),
                F.expr(
                    f"({curr_point} + coalesce({next_point}, {curr_point})) / 2 AS _high"
                ),
            )
        )
        bucketed_df = self._landmarks.locate(
            self._landmarks.locate(bounds_df, "_low", "first"), "_high", "last"
        )
        self._reaches = materialize(
            bucketed_df.selectExpr(
                *bounds_df.columns, "explode(sequence(first, last)) AS _landmark"
            )
        )

    def __len__(self) -> int:
        return self._size

    def table(self, spark: SparkSession) -> DataFrame:
        return self._table

    def with_coordinate(
        self, rows: DataFrame, index: str, coordinate: str
    ) -> DataFrame:
        return lookup(
            rows.drop(coordinate), self._table.toDF(index, coordinate), [index], "left"
        )

    def positions(self, coordinates: np.ndarray) -> np.ndarray:
        query_df = self._table.sparkSession.createDataFrame(
            pa.table({"asked": coordinates})
        )
        indices_df = self.locate(query_df, "asked", "near").selectExpr(
            "explode(sequence(near - 1, near + 1)) AS idx"
        )
        neighbors = (
            self._table.join(indices_df, "idx", "left_semi").toArrow().sort_by("idx")
        )
        return np.interp(
            coordinates, neighbors["point"].to_numpy(), neighbors["idx"].to_numpy()
        )

    def near_tenths(self, rows: DataFrame, coordinate: str) -> DataFrame:
        tenths_df = self._table.selectExpr(
            "explode(array(floor(point * 10) / 10, ceil(point * 10) / 10)) AS tenth"
        )
        nearest_df = self.with_coordinate(
            self.locate(tenths_df.distinct(), "tenth", "near"), "near", coordinate
        )
        return lookup(rows, nearest_df, [coordinate], "left_semi")

    def locate(self, rows: DataFrame, coordinate: str, index: str) -> DataFrame:
        in_bounds = f"({coordinate} > _low OR _idx = 0) AND ({coordinate} <= _high OR _idx = {self._size - 1})"
        bucketed_df = self._landmarks.locate(rows, coordinate, "_landmark")
        located_df = lookup(
            bucketed_df, self._reaches, ["_landmark"], "left", in_bounds
        )
        return located_df.withColumn(index, F.col("_idx")).drop(*self._reaches.columns)


def build_axis(coordinates: DataFrame) -> Axis | DistributedAxis:
    """Build an axis from a single-column DataFrame of distinct coordinates."""
    points = coordinates.limit(MAX_AXIS_POINTS + 1).toArrow().column(0).to_numpy()
    return (
        Axis(points)
        if len(points) <= MAX_AXIS_POINTS
        else DistributedAxis(coordinates.toDF("point"))
    )


def infer_months_and_grid(coordinates: DataFrame) -> tuple[list[str], Grid | None]:
    """Infer the sorted months and the grid, if any, from rows that each hold a ``ym``, a ``lat`` or a ``lon``."""
    distinct_df = coordinates.select("ym", "lat", "lon").distinct()
    collected = distinct_df.limit(MAX_AXIS_POINTS + 1).toArrow()
    if len(collected) <= MAX_AXIS_POINTS:
        months, lats, lons = (
            column.drop_null().to_pylist() for column in collected.columns
        )
        return sorted(months), Grid(Axis(lats), Axis(lons)) if lats and lons else None
    distinct_df = materialize(distinct_df)
    months, lats, lons = (
        distinct_df.select(name).dropna() for name in distinct_df.columns
    )
    grid = (
        None
        if lats.isEmpty() or lons.isEmpty()
        else Grid(build_axis(lats), build_axis(lons))
    )
    return sorted(row.ym for row in months.collect()), grid


@dataclass(frozen=True)
class Grid:
    lats: Axis | DistributedAxis
    lons: Axis | DistributedAxis

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.lats), len(self.lons)

    def locate(self, rows: DataFrame, lng: str = "lng", lat: str = "lat") -> DataFrame:
        """Add ``yi`` and ``xi`` of the nearest grid cell, matching each axis independently.

        Coordinates do not wrap around, and land cells are not skipped.
        """
        return self.lons.locate(self.lats.locate(rows, lat, "yi"), lng, "xi")

    def with_coordinates(self, rows: DataFrame) -> DataFrame:
        """Add the ``lat`` and ``lon`` corresponding to each row's ``yi`` and ``xi``."""
        return self.lons.with_coordinate(
            self.lats.with_coordinate(rows, "yi", "lat"), "xi", "lon"
        )

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return every grid cell, including land, as ``yi``, ``xi``, ``lat`` and ``lon``."""
        height, width = self.shape
        n_partitions = max(
            spark.sparkContext.defaultParallelism, height * width // 100_000
        )
        indices_df = spark.range(height * width, numPartitions=n_partitions)
        return self.with_coordinates(
            indices_df.selectExpr(
                f"int(id DIV {width}) AS yi", f"int(id % {width}) AS xi"
            )
        )
