"""Test point-in-polygon joins against exact ray casting and checklists against hand-computed rows, on synthetic shapes."""

import json
import math
import random
import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from nichegrid.cli import main
from nichegrid.operators import joins
from nichegrid.operators.polygons import locate_in_regions
from nichegrid.plans.regions import build_region_checklists, write_checklists
from nichegrid.queries import inputs
from nichegrid.session import materialize
from tests.builders import frame, rows, force_many_partitions, collect_stage_metrics
from tests.small_landing import make_sightings, taxon, write_landing

POINTS = "lng double, lat double"
REGIONS = "feature_no bigint, polygons array<array<array<array<double>>>>"


def make_square_ring(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def feature(coordinates, geometry_type="Polygon"):
    return json.dumps(
        {
            "properties": [],
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
    )


def holds(rings, point):
    (x, y), inside = map(Fraction, point), []
    for ring in rings:
        vertices = [tuple(map(Fraction, vertex)) for vertex in ring]
        crossings = 0
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:] + vertices[:1]):
            dx, dy = x2 - x1, y2 - y1
            projection = min(
                max(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy or 1), 0), 1
            )
            if (x - x1 - projection * dx) ** 2 + (
                y - y1 - projection * dy
            ) ** 2 <= 1e-18:
                return True
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) / dy * dx
        inside.append(crossings % 2)
    return inside[0] and not any(inside[1:])


@pytest.fixture(scope="module")
def cases():
    """Cover self-intersecting rings, overlapping or protruding holes, and vertices and points on tile boundaries."""
    rng = random.Random(0)

    def random_ring(num_vertices):
        return [
            [rng.randint(-8, 8) / 2, rng.randint(-8, 8) / 2]
            for _ in range(num_vertices)
        ]

    regions = [
        [
            [
                random_ring(rng.choice([1, 2, 3, 5, 9])),
                *(random_ring(4) for _ in range(rng.randrange(3))),
            ]
        ]
        for _ in range(14)
    ]
    regions += [
        [
            [
                make_square_ring(-4, -4, 8),
                make_square_ring(-2, -2, 3),
                make_square_ring(0, 0, 3),
                [],
            ],
            [make_square_ring(-1, -1, 1)],
            [make_square_ring(3, 3, 2)],
        ]
    ]
    regions += [
        [[[[-1e4, -1], [1e4, -1], [1e4, 0.25]]]],
        [[[[-1, -1e4], [-1, 1e4], [0.25, 1e4]]]],
    ]
    points = {(rng.randint(-18, 18) / 4, rng.randint(-18, 18) / 4) for _ in range(250)}
    points |= {
        (x + rng.choice([-5e-10, 3e-9]), y + rng.choice([0, 5e-10, -3e-9]))
        for x, y in sorted(points)[::2]
    }
    points |= {(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(100)} | {
        (999, -0.9),
        (-0.9, 999),
        (1e300, 0),
    }
    expected = [
        (*point, key)
        for key, parts in enumerate(regions)
        for point in points
        if any(holds(part, point) for part in parts)
    ]
    return regions, sorted(points), sorted(expected)


@pytest.mark.parametrize("tile_degrees", [None, 0.5, 0.7, 1000])
def test_point_in_polygon_matches_reference_for_any_tile_size(
    spark, cases, tile_degrees
):
    regions, points, expected = cases
    input_dfs = frame(spark, POINTS, points), frame(
        spark, REGIONS, [*enumerate(regions)]
    )
    located_df = locate_in_regions(*input_dfs, tile_degrees)
    assert rows(located_df) == expected


def test_point_in_polygon_matches_reference_with_reordered_rings_and_no_broadcast(
    spark, cases, monkeypatch
):
    regions, points, expected = cases
    reordered = [
        [[(ring[2:] + ring[:2])[::-1] for ring in rings] for rings in polygons]
        for polygons in regions
    ]
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with force_many_partitions(spark):
        located_df = locate_in_regions(
            frame(spark, POINTS, points),
            frame(spark, REGIONS, [*enumerate(reordered)] * 2),
            1,
        )
        assert rows(located_df) == expected
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow",
        located_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_point_in_polygon_handles_ring_with_many_edges(spark):
    angles = [2 * math.pi * step / 20_000 for step in range(20_000)]
    circle_df = frame(
        spark,
        REGIONS,
        [(1, [[[[10 * math.cos(angle), 10 * math.sin(angle)] for angle in angles]]])],
    )
    points_df = spark.range(300**2).selectExpr(
        "(id % 300 - 149.5D) / 10 AS lng", "(id DIV 300 - 149.5D) / 10 AS lat"
    )
    assert rows(locate_in_regions(points_df, circle_df).drop("feature_no")) == rows(
        points_df.filter("hypot(lng, lat) < 10")
    )


def test_checklists_use_exact_coordinates_and_report_unreadable_features(
    spark, tmp_path, monkeypatch
):
    included = [
        make_sightings(1, 1.01, 1, times=2),
        make_sightings(1, 1.04, 1, dataset=2),
        make_sightings(1, 10, 5),
        make_sightings(2, 4, 5),
    ]
    excluded = [
        make_sightings(1, 10.04, 5),
        make_sightings(1, 5, 5, times=3),
        make_sightings(1, 1, 1, dropped=True),
        make_sightings(1, None),
        make_sightings(None, 1, 1),
    ]
    landing_dir = write_landing(
        tmp_path / "landing", included + excluded, [taxon(1, scientific_name=" Prima ")]
    )
    ring = make_square_ring(0, 0, 10)
    valid_features = [
        feature([ring, make_square_ring(4, 4, 2)]),
        feature([[[*vertex, 9] for vertex in make_square_ring(10, 0, 10)]]),
    ]
    # These features are intentionally not valid polygons.
    invalid_features = [
        feature([[ring]], "MultiPolygon"),
        feature([ring], "MultiLineString"),
        feature([ring])[:-1],
        None,
    ]
    invalid_features += [
        feature([]),
        feature([[], ring]),
        feature([[[0, 0], [9], [9, 9]]]),
        feature([ring, None]),
    ]
    features_df = frame(
        spark,
        "feature_no bigint, feature string",
        [*enumerate(valid_features + invalid_features)],
    )
    records_df = inputs.records(spark, landing_dir)
    taxa_df = inputs.table(spark, landing_dir, "taxa")
    result_df = write_checklists(
        records_df, features_df, taxa_df, f"{tmp_path}/regions"
    )
    assert rows(result_df) == [
        (0, 1, " Prima ", 4, 2, 2, 0.5),
        (0, 2, None, 1, 1, 1, 1),
        (1, 1, " Prima ", 2, 1, 1, 0.25),
    ]
    errors = [
        error
        for _, error in rows(
            pq.read_table(tmp_path / "regions" / "unreadable_features")
        )
    ]
    assert (
        errors
        == ["no readable polygon"] * 4 + ["no outer ring"] * 2 + ["a bad position"] * 2
    )

    multipolygon = feature(
        [[make_square_ring(0, 0, 2)], [make_square_ring(1, 0, 4)]], "MultiPolygon"
    )
    (tmp_path / "waters.json").write_text(f'{{"features": [{multipolygon}]}}')
    monkeypatch.setattr("nichegrid.cli.build_session", lambda: spark)
    assert (
        main(
            [
                "checklists",
                f"--input={landing_dir}",
                f"--regions={tmp_path}/waters.json",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert rows(pq.read_table(tmp_path / "regions" / "checklists")) == [
        (0, 1, " Prima ", 3, 2, 1, 0.375)
    ]


@pytest.mark.parametrize("in_one_cell", [0, 50_000])
def test_checklist_task_size_is_bounded_with_overlapping_regions_and_skewed_cells(
    spark, monkeypatch, in_one_cell
):
    monkeypatch.setattr("nichegrid.plans.regions.TASK_RECORDS", 1_000, raising=False)
    # 5,000 cells have two records each, and any extra records go to cell 0. A third of the records have a null dataset_id.
    records_df = (
        spark.range(10_000 + in_one_cell)
        .selectExpr("id", "if(id < 10000, id % 5000, 0) AS cell")
        .selectExpr(
            "false AS dropped",
            "1L AS aphia_id",
            "nullif(id % 3, 0) AS dataset_id",
            "cell % 100 / 10 AS lng",
            "cell DIV 100 / 10 AS lat",
        )
    )
    regions_df = frame(
        spark, REGIONS, [(key, [[make_square_ring(-1, -1, 12)]]) for key in range(4)]
    )
    taxa_df = frame(spark, "aphia_id bigint, scientific_name string", [])
    actual = []
    checklists_df = build_region_checklists(
        materialize(records_df), regions_df, taxa_df
    )
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(checklists_df.collect())
    )
    assert sorted(actual) == [
        (key, 1, None, 10_000 + in_one_cell, 2, 5_000, 1) for key in range(4)
    ]
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 1_500
    )
    assert max(stage.shuffleReadRecords() for stage in stages) < 41_000


def test_point_in_polygon_returns_no_rows_without_regions(spark):
    assert locate_in_regions(
        frame(spark, POINTS, [(0, 0)]), frame(spark, REGIONS, [])
    ).isEmpty()
