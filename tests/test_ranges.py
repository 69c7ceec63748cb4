"""Test spatial neighbourhood and cross-taxon operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from nichegrid.operators import climate, ranges, similarity
from nichegrid.queries import climate as climate_queries
from nichegrid.queries import inputs
from nichegrid.queries import ranges as range_queries
from tests.builders import (
    FOOTPRINT_SCHEMA,
    MONTHLY_SCHEMA,
    make_field,
    frame,
    rows,
    force_many_partitions,
)
from tests.comparison import assert_same_rows, run_reference_sql


def regions(cells, get_neighbours):
    unvisited = set(cells)
    while unvisited:
        component = [unvisited.pop()]
        for cell in component:
            neighbours = unvisited.intersection(get_neighbours(*cell))
            unvisited -= neighbours
            component += neighbours
        yield sorted(component)


def touching(taxon, x, y):
    return [(taxon, x + dx, y + dy) for dx, dy in product((-1, 0, 1), repeat=2)]


def index_by_grid_cell(footprints):
    return {
        (taxon, round(lng * 10), round(lat * 10)): n
        for taxon, lng, lat, n in footprints
    }


def compute_reference_patches(footprints):
    cells = index_by_grid_cell(footprints)
    patches = []
    for patch in regions(cells, touching):
        (taxon, *_), xs, ys = zip(*patch)
        extent = max(xs) / 10, min(ys) / 10, max(ys) / 10
        patches.append(
            (
                taxon,
                xs[0] / 10,
                ys[0] / 10,
                len(patch),
                sum(map(cells.get, patch)),
                *extent,
            )
        )
    return patches


def thin_footprints(footprints):
    cells = index_by_grid_cell(footprints)
    selected = set()
    for cell in sorted(cells, key=lambda cell: (-cells[cell], cell)):
        if selected.isdisjoint(touching(*cell)):
            selected.add(cell)
    return [(taxon, x / 10, y / 10, cells[taxon, x, y]) for taxon, x, y in selected]


def compute_reference_events(data_dir):
    width = len(run_reference_sql("lon_axis", data_dir))
    anomalies = rows(run_reference_sql("sst_anomalies", data_dir))
    warm_cells = {
        (int(ym[:4]) * 12 + int(ym[5:]), y, x): (ym, anomaly)
        for ym, y, x, _, _, anomaly, is_warm in anomalies
        if is_warm
    }

    def get_neighbours(t, y, x):
        return [
            cell
            for d in (-1, 1)
            for cell in ((t + d, y, x), (t, y + d, x), (t, y, (x + d) % width))
        ]

    events = []
    for event in regions(warm_cells, get_neighbours):
        months, anomalies = zip(*map(warm_cells.get, event))
        events.append(
            (
                months[0],
                *event[0][1:],
                months[-1],
                len(event),
                len({cell[1:] for cell in event}),
                max(anomalies),
            )
        )
    return events


@pytest.fixture
def tangled_footprints():
    """Return dense cells around the origin, a long row of tied counts, and two non-adjacent cells at +/-180 degrees."""
    rng = random.Random(5)
    cells = [
        (taxon, x, y, rng.randint(1, 3))
        for taxon, x, y in product((1, 2), range(-14, 14), range(-9, 9))
    ]
    cells = (
        rng.sample(cells, 480)
        + [(3, x, 0, 1) for x in range(-20, 20)]
        + [(3, 1800, 0, 1), (3, -1800, 0, 1)]
    )
    return [(taxon, x / 10, y / 10, n) for taxon, x, y, n in cells]


def test_range_patches_match_reference(spark, data_dir):
    expected = compute_reference_patches(
        rows(run_reference_sql("all_footprints", data_dir))
    )
    assert_same_rows(range_queries.range_patches(spark, data_dir).toArrow(), expected)


def test_range_patches_merge_across_chunks(spark, tangled_footprints):
    with force_many_partitions(spark):
        result_df = ranges.find_range_patches(
            frame(spark, FOOTPRINT_SCHEMA, tangled_footprints), chunk_size=4
        )
        assert_same_rows(
            result_df.toArrow(), compute_reference_patches(tangled_footprints)
        )


def test_thinning_matches_reference(spark, data_dir):
    expected = thin_footprints(rows(run_reference_sql("build_footprints", data_dir)))
    assert_same_rows(range_queries.thin_footprints(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("halo", [1, 3])
def test_thinning_resolves_dependency_chains_across_chunks(
    spark, tangled_footprints, halo
):
    with force_many_partitions(spark):
        result_df = ranges.thin_footprints(
            frame(spark, FOOTPRINT_SCHEMA, tangled_footprints), chunk_size=6, halo=halo
        )
        assert_same_rows(result_df.toArrow(), thin_footprints(tangled_footprints))


def test_warm_events_match_reference(spark, data_dir):
    assert_same_rows(
        climate_queries.warm_events(spark, data_dir).toArrow(),
        compute_reference_events(data_dir),
    )


def test_warm_events_merge_across_chunks(spark, awkward_dir):
    field = inputs.field(spark, awkward_dir)
    result_df = climate.find_warm_events(
        climate.sst_anomalies(field), field.grid, chunk_size=2
    )
    assert_same_rows(result_df.toArrow(), compute_reference_events(awkward_dir))


def test_nearest_ocean_cell_is_null_for_all_land_field(spark):
    field = make_field(spark, ["2015-01"], [0], [0, 1], np.full((1, 1, 2), np.nan))
    assert rows(climate.find_nearest_ocean_cells(field)) == [
        (0, xi, None, None, None, None) for xi in (0, 1)
    ]


def test_range_centre_is_null_for_antipodal_points(spark):
    cells = [
        (1, "2015-01", 0, 0, 2),
        (1, "2015-01", 180, 0, 2),
        (1, "2015-03", 179, 0, 1),
        (1, "2016-01", -179, 0, 1),
    ]
    first, second, third = rows(
        ranges.monthly_range_centre(frame(spark, MONTHLY_SCHEMA, cells))
    )
    assert first[3:] == (None, None, None, None)
    assert second[5:] == ("2015-01", None)
    assert third[6] == pytest.approx(6371 * np.radians(2))


def test_range_overlap_aggregates_across_batches(spark, tangled_footprints):
    shares = defaultdict(dict)
    for taxon, lng, lat, n in tangled_footprints:
        shares[taxon][lng, lat] = n / sum(
            cell[3] for cell in tangled_footprints if cell[0] == taxon
        )
    expected = [
        (
            a,
            b,
            len(common),
            len(common) / len(shares[a] | shares[b]),
            sum(min(shares[a][c], shares[b][c]) for c in common),
        )
        for a, b in combinations(sorted(shares), 2)
        if (common := shares[a].keys() & shares[b].keys())
    ]
    with force_many_partitions(spark):
        assert_same_rows(
            similarity.compute_range_overlap(
                frame(spark, FOOTPRINT_SCHEMA, tangled_footprints)
            ).toArrow(),
            expected,
        )


@pytest.mark.parametrize(("panel_size", "per_pass"), [(7, 1000), (70, 1000), (7, 40)])
def test_similar_ranges_match_reference_across_panels_and_passes(
    spark, monkeypatch, panel_size, per_pass
):
    monkeypatch.setattr(similarity, "TARGETS_PER_PASS", per_pass)
    rng = random.Random(2)
    squares = {
        taxon: {0, *rng.sample(range(25), rng.randint(1, 9))} for taxon in range(100)
    }
    expected = []
    for taxon in range(80):
        candidates = [
            other for other in squares if other != taxon and len(squares[other]) >= 5
        ]
        top_k = sorted(
            (
                -len(squares[taxon] & squares[other])
                / len(squares[taxon] | squares[other]),
                other,
            )
            for other in candidates
        )[:3]
        expected += [
            (taxon, other, -score, rank) for rank, (score, other) in enumerate(top_k, 1)
        ]
    cells = [(taxon, square, 0) for taxon in squares for square in squares[taxon]]
    squares_df = frame(spark, "aphia_id bigint, square_lng int, square_lat int", cells)
    targets_df = frame(
        spark,
        "aphia_id bigint, squares bigint",
        [(taxon, len(squares[taxon])) for taxon in range(80)],
    )
    with force_many_partitions(spark):
        assert_same_rows(
            similarity.find_similar_ranges(
                squares_df, targets_df, k=3, panel_size=panel_size
            ).toArrow(),
            expected,
        )
