"""Building, updating and reading the stored monthly temperature field.

``values`` is partitioned by month and keyed by coordinates, not indices, so that a month stays valid when a later
one widens the grid. Each month's folder lists the daily files it was averaged from, and is swapped in together
with that list. ``months``, ``lats`` and ``lons`` are the axes. ``month_axes`` holds each month's own latitudes and
longitudes, from which an update merges the axes without reading the values of any month that it leaves alone.
"""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import MissingInputError
from nichegrid.functions.dates import month_range
from nichegrid.operators.field import (
    Field,
    select_surface_blocks,
    select_grid_files,
    build_month_array,
    compute_monthly_means,
    extract_monthly_readings,
    build_field_axes,
    report_skipped_months,
)
from nichegrid.operators.grid import Grid, build_axis, infer_months_and_grid
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import DAY_STRIDE, START_MONTH
from nichegrid.sinks.tables import write_table, write_tables
from nichegrid.sources import archives

log = logging.getLogger(__name__)

_VALUES_SCHEMA = "lat double, lon double, sst double, ym string"
_AXIS_SCHEMAS = {
    "months": "slot int, ym string",
    "lats": "yi int, lat double",
    "lons": "xi int, lon double",
}
_MONTH_AXES_SCHEMA = "ym string, lat double, lon double"
_SAMPLED_KEYS_FILE = "_sampled_keys.json"


@dataclass(frozen=True)
class FieldReport:
    """The months written by a run, and the requested months skipped because they have no readable grid."""

    written: list[str]
    skipped: list[str]


def store_field(
    listing: DataFrame,
    blocks: DataFrame,
    folder: str,
    as_of: date,
    start_month: str = START_MONTH,
    stride: int = DAY_STRIDE,
) -> FieldReport:
    """Build the field from ``start_month`` to ``as_of``, overwriting any existing one."""
    spark = listing.sparkSession
    months = month_range(start_month, as_of)
    keys_by_month = _sampled_keys(listing, months, stride)
    with storage.replacing(spark, folder) as staging_dir:
        _write_months(
            _select_blocks_by_key(blocks, keys_by_month),
            keys_by_month,
            f"{staging_dir}/values",
        )
        available_months, grid = _merged(
            write_table(
                _read_month_axes(spark, f"{staging_dir}/values"),
                f"{staging_dir}/month_axes",
            )
        )
        _write_axes(spark, staging_dir, available_months, grid)
    return FieldReport(
        available_months, report_skipped_months(months, available_months)
    )


def write_archive_field(payloads: DataFrame, folder: str) -> FieldReport:
    """Replace the field by one made of all readable array archives; ``unreadable_archives`` lists the rest.

    The axes are the union of the archives' own. Where several give a value for a month and place, it is their mean.
    ``update_field`` can go on from such a field: it keeps the archived months for which no daily grid is listed.
    """
    spark = payloads.sparkSession
    decoded = materialize(archives.decode_archives(payloads))
    metadata = materialize(decoded.filter("slot IS NULL"))
    headers = archives.get_archive_headers(metadata)
    unreadable = archives.unreadable_archives(metadata)
    (months, grid), (unreadable_count, problem) = run_concurrently(
        spark,
        lambda: infer_months_and_grid(
            _split_months_from_coordinates(archives.month_axes(headers))
        ),
        lambda: unreadable.selectExpr("count(*)", "min(problem)").first(),
    )
    if grid is None:
        raise MissingInputError(
            "no archive holds a readable grid"
            + (f" ({problem})" if unreadable_count else "")
        )
    if unreadable_count:
        log.warning(
            "%d unreadable archives are left out; see %s/unreadable_archives",
            unreadable_count,
            folder,
        )
    with storage.replacing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            lambda: archives.compute_archive_means(decoded, headers)
            .write.partitionBy("ym")
            .parquet(f"{staging_dir}/values"),
            lambda: archives.month_axes(headers).write.parquet(
                f"{staging_dir}/month_axes"
            ),
            lambda: _write_axes(spark, staging_dir, months, grid),
            lambda: unreadable.write.parquet(f"{staging_dir}/unreadable_archives"),
        )
    return FieldReport(months, [])


def update_field(
    listing: DataFrame,
    blocks: DataFrame,
    folder: str,
    as_of: date,
    start_month: str = START_MONTH,
    stride: int = DAY_STRIDE,
) -> FieldReport:
    """Incrementally update a stored field, rewriting only the months whose sampled files have changed.

    This covers new months, and existing ones in which a late-arriving file changed the sample. After an interrupted
    run, months that were already committed are not reprocessed.
    """
    spark = listing.sparkSession
    months = month_range(start_month, as_of)
    storage.recover_pending_swaps(spark, folder)
    values_path = storage.require_path(
        spark, f"{folder}/values", "the temperature field"
    )
    changed_months = {
        month: keys
        for month, keys in _sampled_keys(listing, months, stride).items()
        if keys
        != (
            storage.read_json(spark, f"{values_path}/ym={month}/{_SAMPLED_KEYS_FILE}")
            or []
        )
    }
    axes_path = storage.require_path(
        spark, f"{folder}/month_axes", "the axes of the field's months"
    )
    month_axes = spark.read.schema(_MONTH_AXES_SCHEMA).parquet(axes_path)
    if changed_months:
        with storage.replacing_in(
            spark, values_path, served=True, together=False
        ) as staging_dir:
            _write_months(
                _select_blocks_by_key(blocks, changed_months),
                changed_months,
                staging_dir,
            )
            unchanged_axes = month_axes.filter(
                ~F.array_contains(build_month_array(list(changed_months)), F.col("ym"))
            )
            month_axes = write_table(
                unchanged_axes.unionByName(_read_month_axes(spark, staging_dir)),
                axes_path,
            )
    available_months, grid = _merged(month_axes)
    if changed_months or not _stored_axes_match(spark, folder, available_months, grid):
        _write_axes(spark, folder, available_months, grid)
    return FieldReport(
        list(changed_months), report_skipped_months(months, available_months)
    )


def read_field(spark: SparkSession, folder: str) -> Field:
    values_path = storage.require_path(
        spark, f"{folder}/values", "the temperature field"
    )
    months, lats, lons, means = run_concurrently(
        spark,
        lambda: sorted(row.ym for row in _read_axis(spark, folder, "months").collect()),
        lambda: build_axis(_read_axis(spark, folder, "lats").select("lat")),
        lambda: build_axis(_read_axis(spark, folder, "lons").select("lon")),
        lambda: spark.read.schema(_VALUES_SCHEMA).parquet(values_path),
    )
    return Field.of(months, Grid(lats, lons), means)


def get_month_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a version hash per stored month that changes whenever the month is rewritten or the grid changes.

    The values are not scanned: Spark generates unique file names for every write, so hashing the names is enough.
    """
    axis_points = _read_axis(spark, folder, "lats").unionByName(
        _read_axis(spark, folder, "lons"), allowMissingColumns=True
    )
    grid_hash = axis_points.selectExpr(
        "bit_xor(xxhash64(lat IS NULL, lat, lon))"
    ).first()[0]
    files_by_month = defaultdict(list)
    for path in sorted(
        spark.read.schema(_VALUES_SCHEMA).parquet(f"{folder}/values").inputFiles()
    ):
        *_, partition, name = path.split("/")
        files_by_month[partition.removeprefix("ym=")].append(name)
    return {
        month: hashlib.sha256(f"{grid_hash} {names}".encode()).hexdigest()[:16]
        for month, names in files_by_month.items()
    }


def _sampled_keys(
    listing: DataFrame, months: Sequence[str], stride: int
) -> dict[str, list[str]]:
    """Collect the sampled file keys by month. There are only a few per month, regardless of grid size."""
    keys_by_month: dict[str, list[str]] = {month: [] for month in months}
    for key, month, _ in sorted(
        select_grid_files(listing, months, stride).filter("sampled").collect()
    ):
        keys_by_month[month].append(key)
    return keys_by_month


def _select_blocks_by_key(
    blocks: DataFrame, keys_by_month: Mapping[str, list[str]]
) -> DataFrame:
    file_keys = pa.table(
        {
            "file_key": pa.array(
                [key for keys in keys_by_month.values() for key in keys], pa.string()
            )
        }
    )
    return select_surface_blocks(blocks, blocks.sparkSession.createDataFrame(file_keys))


def _write_months(
    blocks: DataFrame, keys_by_month: Mapping[str, list[str]], output_path: str
) -> None:
    """Write monthly means and manifests. Land cells are kept with a null temperature so the axes can be derived."""
    spark = blocks.sparkSession
    means = compute_monthly_means(extract_monthly_readings(blocks)).drop("n_readings")
    means.hint("rebalance", "ym").write.mode("append").partitionBy("ym").parquet(
        output_path
    )
    manifest_writers = (
        partial(
            storage.write_json,
            spark,
            f"{output_path}/ym={ym}/{_SAMPLED_KEYS_FILE}",
            keys_by_month[ym],
        )
        for ym in keys_by_month
    )
    run_concurrently(spark, *manifest_writers)


def _read_month_axes(spark: SparkSession, values_path: str) -> DataFrame:
    """Return one row per distinct ``lat`` and one per distinct ``lon`` for each month ``ym`` in ``values_path``."""
    cells = spark.read.schema(_VALUES_SCHEMA).parquet(values_path)
    return cells.selectExpr(
        "ym", "stack(2, lat, NULL, NULL, lon) AS (lat, lon)"
    ).distinct()


def _split_months_from_coordinates(month_axes: DataFrame) -> DataFrame:
    return month_axes.selectExpr(
        "stack(2, ym, NULL, NULL, NULL, lat, lon) AS (ym, lat, lon)"
    )


def _merged(month_axes: DataFrame) -> tuple[list[str], Grid]:
    return build_field_axes(_split_months_from_coordinates(month_axes))


def _build_axis_tables(
    spark: SparkSession, months: Sequence[str], grid: Grid
) -> dict[str, DataFrame]:
    month_slots = pa.table(
        {"slot": np.arange(len(months), dtype="int32"), "ym": months}
    )
    return {
        "months": spark.createDataFrame(month_slots).coalesce(1),
        "lats": grid.lats.table(spark).toDF("yi", "lat"),
        "lons": grid.lons.table(spark).toDF("xi", "lon"),
    }


def _write_axes(
    spark: SparkSession, folder: str, months: Sequence[str], grid: Grid
) -> None:
    write_tables(folder, _build_axis_tables(spark, months, grid))


def _read_axis(spark: SparkSession, folder: str, axis: str) -> DataFrame:
    path = storage.require_path(spark, f"{folder}/{axis}", f"the field's axis {axis}")
    return spark.read.schema(_AXIS_SCHEMAS[axis]).parquet(path)


def _stored_axes_match(
    spark: SparkSession, folder: str, months: Sequence[str], grid: Grid
) -> bool:
    """Check that the stored axes match. They can be stale if an update was interrupted after its last month."""

    def axis_matches(axis: str, expected: DataFrame) -> bool:
        combined = expected.union(_read_axis(spark, folder, axis))
        return combined.groupBy(combined.columns).count().filter("count = 1").isEmpty()

    tables = _build_axis_tables(spark, months, grid)
    return all(
        run_concurrently(
            spark, *(partial(axis_matches, *entry) for entry in tables.items())
        )
    )
