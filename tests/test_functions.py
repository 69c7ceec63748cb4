"""Tests for scalar column functions."""

import json
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from nichegrid.functions.dates import (
    format_year_month,
    month_index,
    month_range,
    try_make_date,
    to_utc_date,
)
from nichegrid.functions.geo import wrap_longitude
from nichegrid.functions.jsontext import (
    to_json_string,
    to_json_number_array,
    parse_json_strict,
    replace_non_finite,
)
from nichegrid.functions.numbers import try_cast_int, round_finite, snap_to_grid
from nichegrid.operators.raster import colorize
from nichegrid.sources.grids import extract_file_date, extract_folder_month
from tests.builders import frame, settings


def apply(spark, data_type, values, column):
    indexed_df = frame(spark, f"i int, x {data_type}", list(enumerate(values)))
    return (
        indexed_df.select("i", column.alias("y"))
        .toArrow()
        .sort_by("i")["y"]
        .to_pylist()
    )


def test_snap_to_grid_rounds_scaled_value_half_away_from_zero(spark):
    values = [
        0.25,
        -0.25,
        0.35,
        179.96,
        -180.0,
        0.049999999999999996,
        *(np.arange(-4000, 4000) / 200).tolist(),
    ]
    expected = [
        float(Decimal(value * 10).quantize(1, ROUND_HALF_UP)) / 10 for value in values
    ]
    assert expected[:5] == [0.3, -0.3, 0.4, 180.0, -180.0]
    assert apply(spark, "double", values, snap_to_grid("x")) == expected


def test_snap_to_grid_normalizes_negative_zero(spark):
    assert [
        str(value) for value in apply(spark, "double", [-0.04, -0.0], snap_to_grid("x"))
    ] == ["0.0", "0.0"]


@pytest.mark.parametrize("decimals", [0, 1, 2, 4])
def test_round_finite_matches_python_round(spark, decimals):
    ties = (np.arange(-5000, 5000) + 0.5) / 10**decimals
    values = [
        12.345,
        0.25,
        0.35,
        1.15,
        1e300,
        *np.r_[ties, np.nextafter(ties, 99), np.nextafter(ties, -99)].tolist(),
    ]
    assert apply(spark, "double", values, round_finite("x", decimals)) == [
        round(value, decimals) for value in values
    ]


def test_round_finite_returns_null_for_non_finite_values(spark):
    assert (
        apply(spark, "double", [None, math.nan, math.inf, -math.inf], round_finite("x"))
        == [None] * 4
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_cast_int_parses_date_parts_leniently(spark, ansi):
    cases = {
        "2015": 2015,
        "2015.6": 2016,
        "2014.5": 2015,
        "-2.5": -3,
        " 2017 ": 2017,
        "07": 7,
        "+12": 12,
        "20160": 20160,
    }
    cases |= {"2147483647": 2**31 - 1}
    cases |= dict.fromkeys(
        [
            None,
            "",
            " ",
            "7d",
            "NaN",
            "1e3",
            "2147483648",
            "9" * 400,
            "7\n",
            "\t7",
            "1 2",
            "٢",
            ".",
        ]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, "string", list(cases), try_cast_int("x")) == list(
            cases.values()
        )
        numbers = [6.6, 2.5, math.nan, math.inf, 1e12, None]
        assert apply(spark, "double", numbers, try_cast_int("x", from_text=False)) == [
            7,
            3,
            None,
            None,
            None,
            None,
        ]


def test_month_range_format_and_index(spark):
    assert month_range("2015-11", date(2016, 2, 1)) == [
        "2015-11",
        "2015-12",
        "2016-01",
        "2016-02",
    ]
    assert month_range("2016-03", date(2016, 2, 29)) == []
    assert apply(spark, "int", [2016, 20160], format_year_month("x", "7")) == [
        "2016-07",
        "20160-07",
    ]
    december, january, invalid = apply(
        spark, "string", ["2015-12", "2016-01", "soon"], month_index("x")
    )
    assert (january - december, invalid) == (1, None)


def test_try_make_date_returns_null_for_invalid_dates(spark):
    parts = [
        [2016, 2, 29],
        [2015, 2, 29],
        [2015, 13, 1],
        [2015, 1, 0],
        [2**31 - 1, 1, 1],
        [2015, 1, 2**31 - 1],
    ]
    assert apply(spark, "array<int>", parts, try_make_date("x[0]", "x[1]", "x[2]")) == [
        date(2016, 2, 29),
        *[None] * 5,
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = ["2016-12-31 23:59:59Z", "1969-12-31 23:59:59.5Z"]
    assert apply(spark, "string", timestamps, to_utc_date("timestamp(x)")) == [
        date(2016, 12, 31),
        date(1969, 12, 31),
    ]


def test_longitudes_above_180_wrap(spark):
    assert apply(spark, "float", [0, 180, 180.125], wrap_longitude("x")) == [
        0,
        180,
        -179.875,
    ]


def test_extracts_month_and_date_from_grid_file_key(spark):
    keys = [
        "daily/201502/t.20150203_early.nc",
        "daily/201502/t.20150230.nc",
        "daily/201502/t.nc",
        "other/t.20150203.nc",
    ]
    assert apply(spark, "string", keys, extract_folder_month("x")) == [
        "2015-02",
        "2015-02",
        "2015-02",
        None,
    ]
    assert apply(spark, "string", keys, extract_file_date("x")) == [
        date(2015, 2, 3),
        None,
        None,
        date(2015, 2, 3),
    ]


def test_parse_json_strict_accepts_only_a_single_valid_object(spark):
    # Intentionally malformed inputs.
    malformed = [
        None,
        "",
        '{"a":[1]',
        '{"a":[1]}x',
        '{"a":[1]}}',
        '{"a":[1]}{}',
        '[{"a":[1]}]',
        "{'a':[1]}",
        '{"b":NaN}',
    ]
    malformed += [
        '{"a":[1]},"total":5',
        '{"a":[1]},"closed":true}<html>',
        '{"a":[1]},{}',
        '{"a":[1]},{}]}',
        '{}],"x":[1',
    ]
    parsed = apply(
        spark,
        "string",
        ['{\n "a": [1],\n "b": "}"\n}\n', "{}", *malformed],
        parse_json_strict("x", "a: array<int>"),
    )
    assert parsed == [{"a": [1]}, {"a": None}, *[None] * len(malformed)]


def test_serializes_number_arrays_and_strings_to_json(spark):
    json_arrays = apply(
        spark,
        "double",
        [-6.0, 0.0001, math.nan, None],
        to_json_number_array("x", "40L"),
    )
    assert json_arrays[0] == "[-6.0,40]"
    assert list(map(json.loads, json_arrays[1:])) == [
        [0.0001, 40],
        [None, 40],
        [None, 40],
    ]
    strings = ['[a "b"\\]', "\n\U0001f40b"]
    assert (
        list(map(json.loads, apply(spark, "string", strings, to_json_string("x"))))
        == strings
    )


def test_replace_non_finite_handles_nested_types(spark):
    data_type = (
        "struct<name: string, series: array<double>, by: map<string, struct<v: float>>>"
    )
    value = {
        "name": "a",
        "series": [1.0, math.nan],
        "by": [("k", {"v": -math.inf}), ("none", None)],
    }
    cleaned = apply(
        spark,
        data_type,
        [value],
        replace_non_finite(
            F.col("x"), frame(spark, f"x {data_type}", []).schema["x"].dataType
        ),
    )
    assert cleaned == [
        {"name": "a", "series": [1.0, None], "by": [("k", {"v": None}), ("none", None)]}
    ]


def test_colorize_truncates_and_clamps_colors(spark):
    rgba_df = colorize(
        frame(spark, "sst double", [(7.0,), (35.0,), (-9.0,), (15.0,), (None,)])
    )
    assert {row[0]: row[1:] for row in rgba_df.collect()} == {
        7.0: (92, 145, 194, 255),
        35.0: (165, 0, 38, 255),
        -9.0: (49, 54, 149, 255),
        15.0: (171, 217, 233, 255),
        None: (0, 0, 0, 0),
    }
