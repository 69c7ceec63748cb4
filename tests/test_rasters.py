"""Test raster operators against a whole-image NumPy reference that uses interpolation matrices."""

import zlib
from datetime import date

import numpy as np
import pytest

from nichegrid.errors import MissingInputError
from nichegrid.functions.colours import COLOUR_RAMP
from nichegrid.operators import raster
from nichegrid.plans.field import store_field
from nichegrid.plans.tiles import render_tiles
from nichegrid.queries import inputs, rasters
from nichegrid.sinks.png import decode_image
from tests.builders import make_field, load_json_documents, rows
from tests.comparison import assert_same_rows, compute_reference_field


def make_tiles(months, sst):
    masked_sst = np.ma.masked_invalid(sst)
    return dict(zip(months, sst)) | {"mean": masked_sst.mean(axis=0).filled(np.nan)}


def filled(tile):
    """Fill gaps cell by cell, returning the filled tile and the pass in which each cell was filled."""
    height, width = tile.shape
    known = {
        cell: (value, 0) for cell, value in np.ndenumerate(tile) if not np.isnan(value)
    }
    fallback = (np.nanmean(tile), 7) if known else (np.nan, np.nan)
    for fill_pass in range(1, 7):
        previous = dict(known)
        for y, x in set(np.ndindex(height, width)) - previous.keys():
            neighbours = [
                ((y - 1) % height, x),
                ((y + 1) % height, x),
                (y, (x - 1) % width),
                (y, (x + 1) % width),
            ]
            if neighbour_values := [
                previous[neighbour][0]
                for neighbour in neighbours
                if neighbour in previous
            ]:
                known[y, x] = sum(neighbour_values) / len(neighbour_values), fill_pass
    return np.array(
        [known.get(cell, fallback) for cell in np.ndindex(height, width)]
    ).T.reshape(2, height, width)


def resample_tile(tile, lats, width, height):
    def linear_weights(positions, size):
        return np.maximum(0, 1 - np.abs(positions[:, None] - np.arange(size)))

    max_mercator_y = np.log(np.tan(np.radians(45 + 85.05112878 / 2)))
    latitudes = (
        np.degrees(
            2
            * np.arctan(
                np.exp(max_mercator_y * (1 - 2 * np.arange(height) / (height - 1)))
            )
        )
        - 90
    )
    row_weights = linear_weights(
        np.interp(latitudes, lats, range(len(lats))), len(lats)
    )
    return row_weights @ (
        tile
        @ linear_weights(
            np.arange(width) * (tile.shape[1] - 1) / (width - 1), tile.shape[1]
        ).T
    )


def coverage(tile, lats, width, height):
    ocean_mask = resample_tile(1.0 - np.isnan(tile), lats, 4 * width, 4 * height) >= 0.5
    return sum(ocean_mask[dy::4, dx::4] / 16 for dy, dx in np.ndindex(4, 4))


def image(tile, lats, width, height):
    temperature = np.nan_to_num(resample_tile(filled(tile)[0], lats, width, height))
    alpha = np.floor(coverage(tile, lats, width, height) * 255 + 0.5)
    channels = [
        np.interp(temperature, list(COLOUR_RAMP), levels) * (alpha > 0)
        for levels in zip(*COLOUR_RAMP.values())
    ]
    return np.floor(np.dstack([*channels, alpha])).astype(int)


def layers_to_rows(layers_by_tile):
    return [
        (
            name,
            *cell,
            *(
                None if np.isnan(layer[cell]) else layer[cell].item()
                for layer in layers
            ),
        )
        for name, layers in layers_by_tile.items()
        for cell in np.ndindex(layers[0].shape)
    ]


def check_rasters(tiles, lats, size, filled_df, reprojected_df, coverage_df):
    filled_tiles = {name: filled(tile) for name, tile in tiles.items()}
    ocean_fractions = {
        name: coverage(tile, lats, *size) for name, tile in tiles.items()
    }
    assert_same_rows(filled_df.toArrow(), layers_to_rows(filled_tiles))
    assert_same_rows(
        reprojected_df.toArrow(),
        layers_to_rows(
            {
                name: [resample_tile(layers[0], lats, *size)]
                for name, layers in filled_tiles.items()
            }
        ),
    )
    assert_same_rows(
        coverage_df.toArrow(),
        layers_to_rows(
            {
                name: [fraction, np.floor(fraction * 255 + 0.5)]
                for name, fraction in ocean_fractions.items()
            }
        ),
    )


def test_raster_queries_match_reference(spark, data_dir):
    months, lats, _, sst = compute_reference_field(data_dir)
    results = (
        query(spark, data_dir)
        for query in (
            rasters.fill_land_gaps,
            rasters.mercator_field,
            rasters.coastline_alpha,
        )
    )
    check_rasters(make_tiles(months, sst), lats, (96, 64), *results)


@pytest.mark.parametrize(
    "shape, chunk_size, size",
    [((23, 41), 5, (9, 150)), ((30, 33), 16, (2, 2)), ((1, 2), 256, (5, 3))],
)
def test_rasters_match_reference_across_chunk_and_band_boundaries(
    spark, shape, chunk_size, size
):
    rng = np.random.default_rng(3)
    sst = np.where(
        rng.random((3, *shape)) < 0.4, np.nan, rng.normal(15, 8, (3, *shape))
    )
    sst[:, 3:21, 8:30] = sst[1] = np.nan
    months = ["2015-01", "2015-02", "2015-04"]
    lats = np.sort(rng.uniform(-88, 80, shape[0]))
    field = make_field(spark, months, lats, range(shape[1]), sst)
    results = (
        function(field, *size, chunk_size)
        for function in (raster.reproject, raster.ocean_coverage)
    )
    check_rasters(
        make_tiles(months, sst),
        lats,
        size,
        raster.fill_gaps(field, chunk_size=chunk_size),
        *results,
    )


def test_fill_gaps_wraps_around_both_axes(spark):
    sst = np.full((1, 3, 3), np.nan)
    sst[0, 0, 0], sst[0, 1, 1] = 4, 8
    cells = rows(
        raster.fill_gaps(
            make_field(spark, ["2015-01"], range(3), range(3), sst)
        ).filter("tile = '2015-01'")
    )
    assert [cell[3] for cell in cells] == [4, 6, 4, 6, 8, 8, 4, 8, 6]
    assert cells[-1][4] == 2


def test_render_tiles_writes_valid_pngs_with_expected_pixels(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(MissingInputError, match="temperature field"):
        render_tiles(spark, f"{tmp_path}/field", f"{tmp_path}/sst")
    store_field(
        *inputs.grids(spark, awkward_dir), f"{tmp_path}/field", date(2018, 12, 31)
    )
    render_tiles(spark, f"{tmp_path}/field", f"{tmp_path}/sst", width=70, height=200)
    months, lats, _, sst = compute_reference_field(awkward_dir)
    for name, tile in make_tiles(months, sst).items():
        content = (tmp_path / "sst" / f"{name}.png").read_bytes()
        assert np.array_equal(decode_image(content), image(tile, lats, 70, 200))
        remaining = content[8:]
        while remaining:
            crc_offset = 8 + int.from_bytes(remaining[:4])
            assert zlib.crc32(remaining[4:crc_offset]) == int.from_bytes(
                remaining[crc_offset : crc_offset + 4]
            )
            remaining = remaining[crc_offset + 4 :]
    assert load_json_documents(tmp_path / "sst")["field.json"] == {
        "months": months,
        "bounds": [[-85.05112878, -180], [85.05112878, 180]],
        "projection": "epsg3857",
        "temp_min": -2,
        "temp_max": 30,
        "width": 70,
        "height": 200,
    }


def test_full_size_tile_statistics_match_reference(spark, sample_dir):
    months, lats, _, sst = compute_reference_field(sample_dir)
    tile_stats = {
        row[0]: row[1:] for row in rows(rasters.render_sst_tiles(spark, sample_dir))
    }
    assert list(tile_stats) == [*months, "mean"]
    for name in (months[0], "mean"):
        pixels = image(make_tiles(months, sst)[name], lats, 1536, 1536)
        alpha = pixels[:, :, 3]
        assert tile_stats[name][:5] == (
            f"sst/{name}.png",
            1536,
            1536,
            (alpha == 255).sum(),
            (alpha == 0).sum(),
        )
        assert tile_stats[name][5:] == pytest.approx(
            [*pixels.mean(axis=(0, 1)), alpha[:768, :768].mean()], rel=1e-7
        )
