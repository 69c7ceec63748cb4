"""K-means clustering of thermal niches and seasonal temperature curves."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.operators.catalog import NICHE_COLUMNS
from nichegrid.session import materialize

Point = Sequence[float]

_MAX_INITIALIZATIONS = 8


@dataclass(frozen=True)
class ClusteringResult:
    members: DataFrame
    centres: DataFrame


def thermal_guilds(
    niches: DataFrame, k: int = 6, good_fit: float = 0.2
) -> ClusteringResult:
    """Cluster taxa by temperature mean, percentiles and amplitude. Guild 0 is the coldest."""
    taxa = niches.filter("ocean_cells > 0")
    points = taxa.selectExpr(
        "aphia_id", *NICHE_COLUMNS, f"array({', '.join(NICHE_COLUMNS)}) AS point"
    )
    return fit_k_means(points, k, "guild", lambda centre: centre[0], good_fit)


def cluster_ocean_provinces(
    curves: DataFrame, k: int = 8, good_fit: float = 0.08
) -> ClusteringResult:
    """Cluster grid cells by their twelve monthly normals. Province 0 is the coldest."""
    mean_expr = "aggregate(curve, 0D, (sum, normal) -> sum + normal) / size(curve) AS curve_mean"
    return fit_k_means(
        curves.selectExpr("yi", "xi", mean_expr, "curve AS point"),
        k,
        "province",
        np.mean,
        good_fit,
    )


def fit_k_means(
    df: DataFrame,
    k: int,
    label_col: str,
    sort_key: Callable[[Point], float],
    good_fit: float,
) -> ClusteringResult:
    """Cluster the array column ``point``, adding each row's nearest centre as ``label_col`` and its ``distance``.

    Centres are numbered in ``sort_key`` order. No cluster is empty, and there are fewer than ``k`` only if there are
    too few distinct points. Fitting restarts with a new seed, up to ``_MAX_INITIALIZATIONS`` runs in total, while the
    fraction of unexplained variance exceeds ``good_fit``.
    """
    df = materialize(df)
    sums_of_squares = (
        df.selectExpr("posexplode(point)")
        .groupBy("pos")
        .agg(F.expr("var_pop(col) * count(*)"))
        .collect()
    )
    vectors = df.select(array_to_vector("point").alias("features"))
    total_sum_of_squares = sum(value for _, value in sums_of_squares)
    # Skip fitting if all points are identical, because Spark's k-means fails on such input.
    best_cost = np.inf
    best_centres = [] if total_sum_of_squares else [row.point for row in df.take(1)]
    for seed in range(_MAX_INITIALIZATIONS if total_sum_of_squares else 0):
        model = KMeans(k=k, seed=seed, maxIter=20, tol=0.02).fit(vectors)
        cost, centres = _fill_empty_clusters(
            df, [centre.tolist() for centre in model.clusterCenters()], k, sort_key
        )
        if cost < best_cost:
            best_cost, best_centres = cost, centres
        if best_cost <= good_fit * total_sum_of_squares:
            break
    centre_data = {
        label_col: pa.array(range(len(best_centres)), pa.int32()),
        "centre": pa.array(best_centres, pa.list_(pa.float64())),
    }
    members = (
        _assign_clusters(df, best_centres)
        .withColumnRenamed("cluster", label_col)
        .drop("point")
    )
    return ClusteringResult(
        members, df.sparkSession.createDataFrame(pa.table(centre_data))
    )


def _assign_clusters(df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"pow(point[{axis}] - ({coord}D), 2)" for axis, coord in enumerate(centre)
        )
        for centre in centres
    )
    return df.selectExpr(
        "*", f"CAST(array({', '.join(squared_distances)}) AS array<double>) AS squared"
    ).selectExpr(
        *df.columns,
        "int(array_position(squared, array_min(squared))) - 1 AS cluster",
        "sqrt(array_min(squared)) AS distance",
    )


def _fill_empty_clusters(
    df: DataFrame, centres: list[Point], k: int, sort_key: Callable[[Point], float]
) -> tuple[float, list[Point]]:
    """Drop empty clusters and reseed from the farthest point until there are ``k``. Return the cost and centres."""
    while True:
        centres = sorted(centres, key=sort_key)
        cluster_stats = (
            _assign_clusters(df, centres)
            .groupBy("cluster")
            .agg(
                F.expr("sum(distance * distance) AS cost"),
                F.expr("max(struct(distance, point)) AS farthest"),
            )
        )
        non_empty_clusters = cluster_stats.collect()
        max_distance, farthest_point = max(row.farthest for row in non_empty_clusters)
        if len(non_empty_clusters) == len(centres) and (
            len(centres) == k or max_distance == 0
        ):
            return sum(row.cost for row in non_empty_clusters), centres
        centres = [centres[row.cluster] for row in non_empty_clusters] + (
            [farthest_point] if max_distance else []
        )
