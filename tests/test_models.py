"""Validate models against NumPy solutions, estimates against error bounds, and predictions against a holdout year."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from nichegrid.operators.clustering import fit_k_means
from nichegrid.operators.models import compute_anomaly_modes
from nichegrid.operators.similarity import predict_unrecorded_squares
from nichegrid.operators.sketches import find_heavy_hitter_cells
from nichegrid.queries import models, sketches
from tests.builders import frame, rows
from tests.comparison import (
    assert_same_rows,
    run_reference_sql,
    compute_reference_field,
)


def test_sst_trends_match_numpy_least_squares(spark, data_dir):
    months, _, _, sst = compute_reference_field(data_dir)
    t = np.array([int(ym[:4]) - 2015 + (int(ym[5:]) - 1) / 12 for ym in months])
    design = np.column_stack([t**0, t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)])
    expected = []
    for y, x in np.ndindex(sst.shape[1:]):
        valid_mask = ~np.isnan(sst[:, y, x])
        if valid_mask.sum() >= 24:
            coefs = np.linalg.lstsq(design[valid_mask], sst[valid_mask, y, x])[0]
            rmse = np.sqrt(
                np.mean((design[valid_mask] @ coefs - sst[valid_mask, y, x]) ** 2)
            )
            expected.append(
                (y, x, valid_mask.sum(), *coefs[:2], np.hypot(*coefs[2:]), rmse)
            )
    assert_same_rows(
        models.sst_trend_model(spark, data_dir).toArrow(), expected, tolerance=1e-8
    )


def test_anomaly_modes_match_leading_singular_vectors(spark, data_dir):
    matrix = (
        run_reference_sql("sst_anomalies", data_dir)
        .to_pandas()
        .pivot(index="ym", columns=["yi", "xi"], values="anomaly")
    )
    _, singular_values, components = np.linalg.svd(
        matrix.fillna(0), full_matrices=False
    )
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    expected = [
        (
            index + 1,
            *cell,
            loading * np.sign(component[np.abs(component).argmax()]),
            variance_ratios[index],
        )
        for index, component in enumerate(components[:2])
        for cell, loading in zip(matrix.columns, component)
    ]
    assert_same_rows(models.sst_anomaly_modes(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("rank", [0, 1])
def test_modes_beyond_matrix_rank_are_orthonormal_with_zero_explained_variance(
    spark, rank
):
    months = {"2015-01": rank, "2016-01": -rank}
    values = [
        (ym, 0, xi, sign * amplitude)
        for ym, sign in months.items()
        for xi, amplitude in enumerate([1, -2, 2])
    ]
    modes = compute_anomaly_modes(
        frame(spark, "ym string, yi int, xi int, anomaly double", values), list(months)
    )
    loadings, variance_ratios = np.array([row[3:] for row in rows(modes)]).T.reshape(
        2, 2, 3
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(2))
    assert (
        variance_ratios[:, 0] == pytest.approx([rank, 0])
        and (loadings.max(axis=1) >= -loadings.min(axis=1)).all()
    )


def test_habitat_suitability_minimizes_l2_regularized_log_loss(spark, data_dir):
    cells = run_reference_sql("sampled_footprints", data_dir).to_pandas().dropna()
    z = (cells.groupby(["yi", "xi"]).sst_mean.first() - 15) / 10
    design = np.vander(z, 3, increasing=True)
    curated_ids = run_reference_sql("curate_species", data_dir)["aphia_id"]
    expected = []
    for taxon, taxon_cells in cells[
        cells.aphia_id.isin(curated_ids.to_pylist())
    ].groupby("aphia_id"):
        present = z.index.isin(list(zip(taxon_cells.yi, taxon_cells.xi)))
        coefs = np.zeros(3)
        for _ in range(40):
            prob = 1 / (1 + np.exp(-design @ coefs))
            coefs -= np.linalg.solve(
                design.T * (prob - prob**2) @ design + np.eye(3),
                design.T @ (prob - present) + coefs,
            )
        if present.sum() >= 3:
            expected.append(
                (
                    taxon,
                    len(z),
                    present.sum(),
                    *coefs,
                    -np.log(np.where(present, prob, 1 - prob)).mean(),
                )
            )
    assert_same_rows(
        models.habitat_suitability(spark, data_dir).toArrow(), expected, tolerance=1e-7
    )


def check_clusters(points, labels, distances, k, max_unexplained_ratio):
    """Check distances, nearest-centroid assignment and unexplained variance, then return the centroids."""
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    inertia = np.sum((points - centroids[labels]) ** 2)
    assert inertia * (1 - 1e-9) <= np.sum(distances**2) <= inertia * 1.02
    assert np.all(
        distances
        <= np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1) + 0.5
    )
    assert np.sum(distances**2) <= max_unexplained_ratio * points.var(
        axis=0
    ).sum() * len(points)
    return centroids


def test_thermal_guilds_are_valid_clusters_ordered_by_temperature(spark, sample_dir):
    guilds = models.thermal_guilds(spark, sample_dir).toArrow()
    niches = (
        run_reference_sql("thermal_niche", sample_dir)
        .drop_null()
        .drop_columns("ocean_cells")
    )
    assert_same_rows(guilds.select(niches.column_names), niches)
    points = np.column_stack(guilds.columns[1:5])
    centroids = check_clusters(
        points, guilds["guild"].to_numpy(), guilds["distance"].to_numpy(), 6, 0.2
    )
    assert np.all(np.diff(centroids[:, 0]) > 0)


def test_ocean_provinces_are_valid_clusters_ordered_by_temperature(spark, data_dir):
    months, _, _, sst = compute_reference_field(data_dir)
    sst_by_month = [
        np.ma.masked_invalid(sst[[int(ym[5:]) == month for ym in months]])
        for month in range(1, 13)
    ]
    climatology = np.dstack(
        [month_sst.mean(axis=0).filled(np.nan) for month_sst in sst_by_month]
    )
    yi, xi, curve_mean, labels, distances = map(
        np.array, zip(*rows(models.ocean_provinces(spark, data_dir)))
    )
    assert np.array_equal([yi, xi], np.nonzero(~np.isnan(climatology).any(axis=2)))
    assert curve_mean == pytest.approx(climatology[yi, xi].mean(axis=1))
    assert np.all(
        np.diff(
            check_clusters(climatology[yi, xi], labels, distances, 8, 0.08).mean(axis=1)
        )
        > 0
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([], []),
        ([0.3, 0.1, 0.1, 0.1], [1, 0, 0, 0]),
        ([5] * 40 + [1, 9], [1] * 40 + [0, 2]),
    ],
)
def test_k_means_returns_fewer_clusters_only_with_too_few_distinct_points(
    spark, values, expected
):
    points_df = frame(
        spark,
        "i int, point array<double>",
        [(i, [value]) for i, value in enumerate(values)],
    )
    clusters = fit_k_means(points_df, 3, "label", sum, good_fit=0.2)
    assert [row[1] for row in rows(clusters.members)] == expected
    assert [centroid[0] for _, centroid in rows(clusters.centres)] == pytest.approx(
        sorted(set(values))
    )


def test_predicted_squares_beat_richness_baseline_on_holdout_year(spark, sample_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    sightings = (
        run_reference_sql("sightings", sample_dir)
        .select(["aphia_id", "year", "square_lng", "square_lat"])
        .drop_null()
    )
    for taxon, year, *square in rows(sightings):
        if year <= 2018:
            (holdout if year == 2018 else train)[taxon].add(tuple(square))
    richness = Counter(square for squares in train.values() for square in squares)
    richest_squares = sorted(richness, key=lambda square: (-richness[square], square))
    predictions = defaultdict(list)
    for taxon, rank, lng, lat, score in rows(
        models.predict_unrecorded_range(spark, sample_dir)
    ):
        predictions[taxon].append((-score, (lng, lat)))
        assert (
            rank == len(predictions[taxon])
            and (lng, lat) in richness
            and (lng, lat) not in train[taxon]
        )
    curated_ids = run_reference_sql("curate_species", sample_dir)[
        "aphia_id"
    ].to_pylist()
    assert set(predictions) == {
        taxon for taxon in curated_ids if len(train[taxon]) >= 5
    }
    assert all(
        len(squares) == 10 and squares == sorted(squares)
        for squares in predictions.values()
    )
    hits = sum(
        square in holdout[taxon]
        for taxon, squares in predictions.items()
        for _, square in squares
    )
    baseline_hits = sum(
        len(
            holdout[taxon].intersection(
                [s for s in richest_squares if s not in train[taxon]][:10]
            )
        )
        for taxon in predictions
    )
    assert hits >= max(4 * baseline_hits, 1)


def test_prediction_falls_back_to_richest_squares_without_similar_species(spark):
    cells = [(1, lng, 0) for lng in range(5)] + [
        (2, 7, 0),
        (2, 8, 0),
        (3, 8, 0),
        (3, 9, 0),
    ]
    ranges_df = frame(spark, "aphia_id bigint, square_lng int, square_lat int", cells)
    predictions = rows(
        predict_unrecorded_squares(
            ranges_df, frame(spark, "aphia_id bigint", [(1,), (2,)])
        )
    )
    assert [row[:3] for row in predictions] == [(1, 1, 8), (1, 2, 7), (1, 3, 9)]


def test_approx_distinct_cell_counts_are_within_five_percent(spark, data_dir):
    sightings = run_reference_sql("sightings", data_dir).select(
        ["load_day", "lng", "lat"]
    )
    cells_by_month = defaultdict(list)
    cumulative_cells = set()
    for day, *cell in rows(sightings):
        cells_by_month[f"{day:%Y-%m}"].append(tuple(cell))
    estimates = rows(sketches.approx_cell_universe(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (month, len(cells)) for month, cells in cells_by_month.items()
    ]
    for month, _, *estimated in estimates:
        cumulative_cells.update(cells_by_month[month])
        assert estimated == pytest.approx(
            [len(set(cells_by_month[month])), len(cumulative_cells)], rel=0.05, abs=2
        )


def test_approx_square_richness_is_within_five_percent(spark, data_dir):
    squares = (
        run_reference_sql("sightings", data_dir)
        .to_pandas()
        .groupby(["square_lng", "square_lat"])
    )
    exact = np.column_stack(
        [squares.size().reset_index(), squares[["aphia_id", "dataset_id"]].nunique()]
    )
    estimated = np.array(rows(sketches.approx_square_richness(spark, data_dir)))
    assert np.array_equal(estimated[:, :3], exact[:, :3])
    assert estimated[:, 3:] == pytest.approx(exact[:, 3:], rel=0.05, abs=1)


def check_heavy_cells(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {row[:2] for row in heavy_hitters} >= {
        cell for cell, n in exact_counts.items() if n >= 0.001 * total
    }
    for lng, lat, estimate, total_records in heavy_hitters:
        assert total_records == total
        assert (
            exact_counts[lng, lat]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[lng, lat])
        )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        rows(run_reference_sql("sightings", data_dir).select(["lng", "lat"]))
    )
    check_heavy_cells(rows(sketches.approx_heavy_cells(spark, data_dir)), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    lng_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN floor(sqrt(id)) ELSE id END / 10 AS lng"
    cells_df = spark.range(300_000, numPartitions=5).selectExpr(
        lng_expr, "-0.5D AS lat"
    )
    check_heavy_cells(rows(find_heavy_hitter_cells(cells_df)), Counter(rows(cells_df)))
    assert rows(find_heavy_hitter_cells(cells_df.where("lng < 0"))) == []
