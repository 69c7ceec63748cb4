"""Render the stored temperature field as map tiles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from nichegrid import storage
from nichegrid.functions.colours import CHANNELS, COLOUR_RAMP
from nichegrid.operators.field import Field
from nichegrid.operators.raster import MEAN_TILE, render_bands
from nichegrid.operators.resampling import MERCATOR_LIMIT
from nichegrid.plans.field import get_month_versions, read_field
from nichegrid.session import run_concurrently
from nichegrid.sinks.png import decode_image, write_images

TILE_SIZE = 1536
MANIFEST_FILE = "field.json"

# Sidecar file recording the version of each month of the field that the tiles were rendered from.
SOURCE_VERSIONS_FILE = "_rendered_from"

_TILE_SUMMARY_SCHEMA = pa.schema(
    [
        ("tile", pa.string()),
        ("path", pa.string()),
        ("width", pa.int32()),
        ("height", pa.int32()),
    ]
    + [("opaque_pixels", pa.int64()), ("clear_pixels", pa.int64())]
    + [(f"mean_{channel}", pa.float64()) for channel in (*CHANNELS, "alpha")]
    + [("northwest_alpha", pa.float64())]
)


def render_tiles(
    spark: SparkSession,
    field_folder: str,
    folder: str,
    width: int = TILE_SIZE,
    height: int = TILE_SIZE,
) -> None:
    """Overwrite ``folder`` with one PNG per month of the stored field, ``mean.png`` and the manifest ``field.json``."""
    field = read_field(spark, field_folder)
    with storage.replacing(spark, folder) as staging_folder:
        run_concurrently(
            spark,
            lambda: _write_tiles_and_manifest(
                field, [*field.months, MEAN_TILE], staging_folder, width, height
            ),
            lambda: storage.write_json(
                spark,
                f"{staging_folder}/{SOURCE_VERSIONS_FILE}",
                get_month_versions(spark, field_folder),
            ),
        )


def render_outdated_tiles(
    spark: SparkSession, field_folder: str, folder: str, output_folder: str
) -> list[str]:
    """Render the tiles that are missing or outdated in ``folder`` into ``output_folder``, along with a manifest.

    A monthly tile depends only on that month and the grid. Returns the names of all files expected for the field.
    """
    field = read_field(spark, field_folder)
    versions = get_month_versions(spark, field_folder)
    rendered_versions = (
        storage.read_json(spark, f"{folder}/{SOURCE_VERSIONS_FILE}") or {}
    )
    is_current = {
        month: month in rendered_versions
        and rendered_versions[month] == versions.get(month)
        for month in field.months
    }
    is_current[MEAN_TILE] = rendered_versions == versions
    existing_files = storage.list_children(spark, folder)
    manifest = storage.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    outdated = [
        tile
        for tile in is_current
        if not is_current[tile] or f"{tile}.png" not in existing_files
    ]
    _write_tiles_and_manifest(
        field, outdated, output_folder, manifest["width"], manifest["height"]
    )
    storage.write_json(spark, f"{output_folder}/{SOURCE_VERSIONS_FILE}", versions)
    return [MANIFEST_FILE, *(f"{tile}.png" for tile in is_current)]


def _write_tiles_and_manifest(
    field: Field, tiles: Sequence[str], folder: str, width: int, height: int
) -> None:
    manifest = {
        "months": field.months,
        "bounds": [[-MERCATOR_LIMIT, -180], [MERCATOR_LIMIT, 180]],
        "projection": "epsg3857",
        "temp_min": min(COLOUR_RAMP),
        "temp_max": max(COLOUR_RAMP),
        "width": width,
        "height": height,
    }
    if tiles:
        write_images(
            render_bands(field, width, height, tiles=tiles), folder, width, height
        )
    storage.write_json(field.spark, f"{folder}/{MANIFEST_FILE}", manifest)


def describe_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the tiles in ``folder`` and return pixel statistics for each, to verify what a client would display."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.png").load(folder)
    )
    images = files.selectExpr("substring_index(path, '/', -2) AS path", "content")
    return images.mapInArrow(
        _describe_tile_batches, from_arrow_schema(_TILE_SUMMARY_SCHEMA)
    )


def _describe_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            pixels = decode_image(content.as_py())
            alpha = np.ascontiguousarray(pixels[:, :, 3])
            height, width = alpha.shape
            opaque_count = np.count_nonzero(alpha == 255)
            transparent_count = np.count_nonzero(alpha == 0)
            channel_means = pixels.sum(axis=0, dtype="uint32").sum(axis=0) / alpha.size
            tile = path.rpartition("/")[2].removesuffix(".png")
            row = (
                tile,
                path,
                width,
                height,
                opaque_count,
                transparent_count,
                *channel_means,
                alpha[: height // 2, : width // 2].mean(),
            )
            yield pa.record_batch(
                [[value] for value in row], schema=_TILE_SUMMARY_SCHEMA
            )
