"""Tests for the SST field, field sampling and thermal niches, using cases small enough to verify by hand."""

import math
from datetime import date

import numpy as np
import pytest

from nichegrid.functions.dates import month_range
from nichegrid.operators import grid
from nichegrid.operators.field import build_field, select_grid_files
from nichegrid.operators.niche import (
    compute_niche_statistics,
    sst_series,
    thermal_niche,
)
from nichegrid.queries.directory import get_all_queries
from nichegrid.sources.landing import SCHEMAS
from tests.builders import FOOTPRINT_SCHEMA, make_field, frame, rows
from tests.comparison import assert_same_rows


@pytest.fixture
def small_field(spark):
    january = np.arange(5.0, 11.0).reshape(3, 2)
    return make_field(
        spark, ["2015-01", "2015-07"], [0, 1, 2], [10, 11], [january, january + 10]
    )


def test_files_are_sampled_by_position_not_by_day(spark):
    listing_df = frame(
        spark,
        "file_key string",
        [(f"daily/201501/t.2015010{day}.nc",) for day in (1, 3, 4, 5, 6, 7, 8)],
    )
    assert [
        key[-4]
        for key, *_ in rows(
            select_grid_files(listing_df, ["2015-01"]).filter("sampled")
        )
    ] == ["1", "5", "8"]


def test_range_check_applies_to_monthly_mean_not_individual_readings(spark):
    keys = ["daily/201501/a.nc", "daily/201501/b.nc"]
    blocks = [
        (0, keys[0], 0, [0], [1, 2, 3], [10, 39, 10]),
        (1, keys[1], None, [0], [1, 2, 3], [50, 45, math.nan]),
    ]
    listing_df = frame(spark, "file_key string", [(key,) for key in keys])
    field = build_field(
        listing_df,
        frame(spark, SCHEMAS["sst_blocks"], blocks),
        ["2015-01", "2015-02"],
        stride=1,
    )
    assert field.months == ("2015-01",)
    assert rows(field.dense().select("xi", "sst")) == [(0, 30), (1, None), (2, 10)]


@pytest.mark.parametrize(
    "points",
    [
        [0, 1, 2],
        [4.5],
        [-3, 8],
        np.arange(1440) / 4 - 179.875,
        [-170, -0.1, 0.1, 0.5, 33],
        np.float32(np.arange(-50, 50) / 3),
    ],
    ids=["even", "one point", "two points", "quarter degree", "uneven", "nearly even"],
)
@pytest.mark.parametrize("limit", [grid.MAX_AXIS_POINTS, 2], ids=["held", "stored"])
def test_nearest_point_lookup_breaks_ties_low_and_clamps_out_of_range(
    spark, monkeypatch, points, limit
):
    monkeypatch.setattr(grid, "MAX_AXIS_POINTS", limit)
    axis = grid.build_axis(
        frame(spark, "point double", [(float(point),) for point in points])
    )
    values = np.r_[np.arange(-1900, 1901) / 10, -1e9, 1e9]
    located_df = axis.locate(
        frame(spark, "x double", [(value,) for value in values]), "x", "index"
    )
    expected_indices = np.abs(values[:, None] - np.asarray(points, float)).argmin(
        axis=1
    )
    assert rows(located_df) == sorted(zip(values.tolist(), expected_indices.tolist()))


@pytest.mark.parametrize("name", ["build_sst_field", "footprint_sst", "mercator_field"])
def test_axes_exceeding_in_memory_limit_give_same_results(
    spark, awkward_dir, monkeypatch, name
):
    in_memory_result = get_all_queries()[name](spark, awkward_dir).toArrow()
    monkeypatch.setattr(grid, "MAX_AXIS_POINTS", 3)
    assert_same_rows(
        get_all_queries()[name](spark, awkward_dir).toArrow(), in_memory_result
    )


def test_sample_maps_points_to_nearest_grid_cell(spark, small_field):
    points_df = frame(spark, "lng double, lat double", [(10.2, 0.4), (10.9, 1.6)])
    assert rows(small_field.sample(points_df).select("yi", "xi", "sst_mean")) == [
        (0, 0, 10),
        (2, 1, 15),
    ]


@pytest.mark.parametrize("step", [1 / 64, 0.03], ids=["even", "nearly even"])
def test_pruning_high_resolution_field_preserves_sampled_values(spark, step):
    lats, lons = (np.float32(np.arange(size) * step - 0.22) for size in (30, 40))
    field = make_field(
        spark, ["2015-01"], lats, lons, np.arange(1200).reshape(1, 30, 40) / 100
    )
    cells_df = frame(
        spark,
        "lng double, lat double",
        [(x / 10, y / 10) for x in range(-5, 13) for y in range(-5, 13)],
    )
    for pruned_field in (field.for_footprints(), field.for_points(cells_df)):
        assert pruned_field.values.count() < 200
        assert rows(pruned_field.sample(cells_df)) == rows(field.sample(cells_df))


def test_series_and_niche_are_weighted_by_count(spark, small_field):
    footprints_df = frame(
        spark, FOOTPRINT_SCHEMA, [(1, 10, 0, 1), (2, 10, 0, 3), (2, 10, 2, 1)]
    )
    expected_series = [
        (1, "2015-01", 1, 5),
        (1, "2015-07", 1, 15),
        (2, "2015-01", 4, 6),
        (2, "2015-07", 4, 16),
    ]
    assert rows(sst_series(footprints_df, small_field)) == expected_series
    assert rows(thermal_niche(footprints_df, small_field))[0] == (
        1,
        1,
        10,
        10,
        10,
        10,
        [5, 15],
    )


def test_sst_series_supports_multi_decade_ranges(spark):
    months = month_range("2000-01", date(2024, 12, 31))
    field = make_field(
        spark,
        months,
        [0],
        [0, 1],
        [[[month_idx / 10, month_idx / 10 + 4]] for month_idx in range(len(months))],
    )
    series = rows(
        sst_series(frame(spark, FOOTPRINT_SCHEMA, [(1, 0, 0, 3), (1, 1, 0, 1)]), field)
    )
    assert [row[1:3] for row in series] == [(ym, 4) for ym in months]
    assert [row[3] for row in series] == pytest.approx(
        [month_idx / 10 + 1 for month_idx in range(len(months))]
    )


def test_niche_mean_averages_cells_not_series_and_is_null_on_land(spark):
    field = make_field(
        spark,
        ["2015-01", "2015-02"],
        [0],
        [0, 1, 2],
        [[[10, 30, math.nan]], [[20, math.nan, math.nan]]],
    )
    niches_df = thermal_niche(
        frame(spark, FOOTPRINT_SCHEMA, [(1, 0, 0, 1), (1, 1, 0, 1), (2, 2, 0, 5)]),
        field,
    )
    assert rows(niches_df) == [
        (1, 2, 22.5, 15, 30, 0, [20, 20]),
        (2, 0, None, None, None, None, [None, None]),
    ]


def test_weighted_quantiles_interpolate_between_weight_midpoints(spark):
    cases = {
        1: ([1, 2, 3, 4, 5], [1] * 5, [1, 3, 5]),
        2: ([0, 10], [9, 1], [0, 1, 9]),
        3: ([0, 0, 10], [1, 8, 1], [0, 0, 80 / 9]),
        4: ([0, 0, 10], [8, 1, 1], [0, 0, 5]),
    }
    cells = [
        (key, lng, 0, n, sst)
        for key, (ssts, weights, _) in cases.items()
        for lng, (sst, n) in enumerate(zip(ssts, weights))
    ]
    stats_df = compute_niche_statistics(
        frame(spark, f"{FOOTPRINT_SCHEMA}, sst_mean double", cells),
        {"low": 0.1, "mid": 0.5, "high": 0.9},
    )
    for key, *quantiles in rows(stats_df.select("aphia_id", "low", "mid", "high")):
        assert quantiles == pytest.approx(cases[key][2])
