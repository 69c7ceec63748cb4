"""Render the field as Web-Mercator rasters: gap filling, resampling, coastline antialiasing and colour mapping.

A *tile* is one month of the field, or 'mean' for the all-time mean. The work is partitioned in two stages. Gaps are
filled in square chunks of the grid. The cells that the raster samples are then shuffled to the bands of pixel rows
that need them, so task size depends on the chunk size and the image width, never on the grid size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.colours import CHANNELS, COLOUR_RAMP, ramp_channel
from nichegrid.operators.chunks import assign_chunks_with_halo
from nichegrid.operators.field import Field, create_months_df
from nichegrid.operators.resampling import Band, MercatorRaster
from nichegrid.session import get_shuffle_partitions
from nichegrid.sinks.png import BAND_SCHEMA, compress_band

MEAN_TILE = "mean"
FILL_PASSES = 6
CHUNK_SIZE = 256


@dataclass(frozen=True)
class _Chunk:
    """A gap-filled chunk of a tile, with its origin at grid cell (``top``, ``left``)."""

    top: int
    left: int
    sst: np.ndarray
    fill_pass: np.ndarray


def get_tile_values(field: Field) -> DataFrame:
    """Return the temperatures of every tile, keyed by ``tile``, ``yi`` and ``xi``."""
    means_df = field.ocean_cells().selectExpr(
        f"'{MEAN_TILE}' AS tile", "yi", "xi", "sst_mean AS sst"
    )
    return field.values.selectExpr("ym AS tile", "yi", "xi", "sst").unionByName(
        means_df
    )


def fill_gaps(
    field: Field, passes: int = FILL_PASSES, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Impute the missing temperatures of every tile, so that resampling near a coast has values to interpolate.

    Each pass fills a missing cell with the mean of its non-null 4-connected neighbours, wrapping on both axes. Cells
    still missing afterwards get the tile mean. ``fill_pass`` is 0 for measured cells and ``passes + 1`` for cells
    filled with the tile mean. In a tile with no data, both ``sst`` and ``fill_pass`` are null.
    """

    def to_cell_columns(chunk: _Chunk) -> dict:
        rows, columns = np.indices(chunk.sst.shape, "int32").reshape(2, -1)
        is_missing = np.isnan(chunk.sst.ravel())
        return {
            "yi": rows + chunk.top,
            "xi": columns + chunk.left,
            "sst": pa.array(chunk.sst.ravel(), mask=is_missing),
            "fill_pass": pa.array(chunk.fill_pass.ravel(), mask=is_missing),
        }

    return _map_filled_chunks(
        field,
        passes,
        chunk_size,
        to_cell_columns,
        "yi int, xi int, sst double, fill_pass int",
    )


def reproject(
    field: Field, width: int, height: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the gap-filled temperature at each pixel (``py``, ``px``) of every tile, using bilinear resampling."""

    def to_pixel_columns(band: Band) -> dict:
        return {
            **band.pixel_indices(),
            "sst": pa.array(band.temperature().ravel(), from_pandas=True),
        }

    raster = MercatorRaster(field.grid, width, height)
    return _map_bands(
        field,
        raster,
        FILL_PASSES,
        chunk_size,
        to_pixel_columns,
        "py int, px int, sst double",
    )


def ocean_coverage(
    field: Field, width: int, height: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the ocean fraction of each pixel, both as ``coverage`` and as an ``alpha`` byte."""

    def to_pixel_columns(band: Band) -> dict:
        coverage = band.coverage().ravel()
        return {
            **band.pixel_indices(),
            "coverage": coverage,
            "alpha": np.rint(coverage * 255).astype("int32"),
        }

    raster = MercatorRaster(field.grid, width, height)
    return _map_bands(
        field,
        raster,
        0,
        chunk_size,
        to_pixel_columns,
        "py int, px int, coverage double, alpha int",
    )


def render_bands(
    field: Field,
    width: int,
    height: int,
    chunk_size: int = CHUNK_SIZE,
    tiles: Sequence[str] | None = None,
) -> DataFrame:
    """Render ``tiles`` (all by default) as compressed bands of RGBA pixel rows, with transparent land."""

    def render_band(band: Band) -> dict:
        coverage = band.coverage()
        is_visible = coverage > 0
        temperature = band.temperature()[is_visible]
        colours = np.empty((len(temperature), 4), "uint8")
        for channel, levels in enumerate(zip(*COLOUR_RAMP.values())):
            colours[:, channel] = np.interp(temperature, list(COLOUR_RAMP), levels)
        colours[:, 3] = np.rint(coverage[is_visible] * 255)
        image = np.zeros(is_visible.shape, "uint32")
        image[is_visible] = colours.view("uint32")[:, 0]
        return {
            name: [value]
            for name, value in {
                "band": band.top,
                **compress_band(image.view("uint8")),
            }.items()
        }

    raster = MercatorRaster(field.grid, width, height)
    return _map_bands(
        field,
        raster,
        FILL_PASSES,
        chunk_size,
        render_band,
        f"band bigint, {BAND_SCHEMA}",
        tiles,
    )


def colorize(cells_df: DataFrame) -> DataFrame:
    """Add ``red``, ``green``, ``blue`` and ``alpha`` from the colour ramp; all are 0 where ``sst`` is null."""
    colours = {
        channel: F.coalesce(ramp_channel("sst", channel), F.lit(0))
        for channel in CHANNELS
    }
    return cells_df.withColumns({**colours, "alpha": F.expr("if(sst IS NULL, 0, 255)")})


def _apply_per_tile(
    df: DataFrame, keys: list[str], func: Callable[..., dict], schema: str
) -> DataFrame:
    """Group by ``tile`` and ``keys`` and apply ``func(table, *keys)``, which must return the columns of ``schema``."""

    def apply_to_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        result = pa.table(func(table, *(scalar.as_py() for scalar in key[1:])))
        return result.add_column(0, "tile", pa.repeat(key[0], len(result)))

    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), "tile", *keys
    )
    return partitioned_df.groupBy("tile", *keys).applyInArrow(
        apply_to_group, f"tile string, {schema}"
    )


def _map_filled_chunks(
    field: Field,
    passes: int,
    chunk_size: int,
    func: Callable[[_Chunk], dict],
    schema: str,
    tiles: Sequence[str] | None = None,
) -> DataFrame:
    """Gap-fill each chunk and apply ``func`` to it. A halo of ``passes`` cells keeps results exact at chunk edges."""
    height, width = field.grid.shape

    def fill_chunk(table: pa.Table, chunk_row: int, chunk_column: int) -> dict:
        top = chunk_row * chunk_size
        left = chunk_column * chunk_size
        n_rows = min(chunk_size, height - top)
        n_columns = min(chunk_size, width - left)
        is_seed = table["yi_at"].is_null()
        cells = table.drop_null()
        window = np.full((n_rows + 2 * passes, n_columns + 2 * passes), np.nan)
        window[cells["yi_at"].to_numpy(), cells["xi_at"].to_numpy()] = cells[
            "sst"
        ].to_numpy()
        fill_pass = _fill_window_gaps(window, passes)
        window[np.isnan(window)] = table["sst"].filter(is_seed).to_numpy()[0]
        interior = np.s_[passes : passes + n_rows, passes : passes + n_columns]
        return func(_Chunk(top, left, window[interior], fill_pass[interior]))

    values_df = get_tile_values(field)
    tiles_df = create_months_df(field.spark, [*field.months, MEAN_TILE]).toDF("tile")
    if tiles is not None:
        values_df, tiles_df = (
            df.where(F.col("tile").isin(*tiles)) for df in (values_df, tiles_df)
        )
    # Add one seed row with the tile mean to every chunk, so that land-only chunks are filled as well.
    seeds_df = (
        values_df.unionByName(tiles_df, allowMissingColumns=True)
        .groupBy("tile")
        .agg(F.expr("avg(sst) AS sst"))
        .selectExpr(
            "*", f"explode(sequence(0L, {(height - 1) // chunk_size})) AS yi_chunk"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, {(width - 1) // chunk_size})) AS xi_chunk"
        )
    )
    chunked_df = assign_chunks_with_halo(
        values_df, {"yi": height, "xi": width}, chunk_size, passes
    ).drop("yi", "xi", "home", "copied")
    return _apply_per_tile(
        chunked_df.unionByName(seeds_df, allowMissingColumns=True),
        ["yi_chunk", "xi_chunk"],
        fill_chunk,
        schema,
    )


def _fill_window_gaps(window: np.ndarray, passes: int) -> np.ndarray:
    """Fill the interior NaN cells of ``window`` in place and return the pass in which each cell was filled."""
    fill_pass = np.where(np.isnan(window), passes + 1, 0).astype("int32")
    y, x = (index + 1 for index in np.nonzero(np.isnan(window[1:-1, 1:-1])))
    for pass_number in range(1, passes + 1):
        neighbours = np.stack(
            [window[y - 1, x], window[y + 1, x], window[y, x - 1], window[y, x + 1]]
        )
        is_fillable = ~np.isnan(neighbours).all(axis=0)
        window[y[is_fillable], x[is_fillable]] = np.nanmean(
            neighbours[:, is_fillable], axis=0
        )
        fill_pass[y[is_fillable], x[is_fillable]] = pass_number
        y, x = y[~is_fillable], x[~is_fillable]
    return fill_pass


def _map_bands(
    field: Field,
    raster: MercatorRaster,
    passes: int,
    chunk_size: int,
    func: Callable[[Band], dict],
    schema: str,
    tiles: Sequence[str] | None = None,
) -> DataFrame:
    """Assemble each tile's bands of pixel rows from their source grid cells and apply ``func`` to each band."""

    def extract_patches(chunk: _Chunk) -> dict:
        left, right = np.searchsorted(
            raster.source_columns, [chunk.left, chunk.left + chunk.sst.shape[1]]
        )
        patches = []
        for band_index, source_rows in enumerate(raster.source_rows):
            top, bottom = np.searchsorted(
                source_rows, [chunk.top, chunk.top + chunk.sst.shape[0]]
            )
            if top < bottom and left < right:
                indices = np.ix_(
                    source_rows[top:bottom] - chunk.top,
                    raster.source_columns[left:right] - chunk.left,
                )
                is_ocean = chunk.fill_pass[indices] == 0
                patches.append(
                    (
                        band_index,
                        [top, bottom, left, right],
                        chunk.sst[indices].tobytes(),
                        is_ocean.tobytes(),
                    )
                )
        types = {
            "band": pa.int32(),
            "box": pa.list_(pa.int64()),
            "sst": pa.binary(),
            "ocean": pa.binary(),
        }
        return {
            name: pa.array([patch[i] for patch in patches], dtype)
            for i, (name, dtype) in enumerate(types.items())
        }

    def assemble_band(table: pa.Table, band_index: int) -> dict:
        shape = len(raster.source_rows[band_index]), len(raster.source_columns)
        layers = {"sst": np.empty(shape), "ocean": np.empty(shape, bool)}
        for patch in table.to_pylist():
            top, bottom, left, right = patch["box"]
            for name, layer in layers.items():
                layer[top:bottom, left:right] = np.frombuffer(
                    patch[name], layer.dtype
                ).reshape(bottom - top, -1)
        return func(raster.band(band_index, **layers))

    patch_schema = "band int, box array<bigint>, sst binary, ocean binary"
    patches_df = _map_filled_chunks(
        field, passes, chunk_size, extract_patches, patch_schema, tiles
    )
    return _apply_per_tile(patches_df, ["band"], assemble_band, schema)
