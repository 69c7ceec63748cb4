"""Models fitted to the SST field and to sightings, using aggregations to reduce the data to sufficient statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import month_index
from nichegrid.functions.numbers import array_literal
from nichegrid.operators.chunks import map_groups
from nichegrid.operators.counts import filter_dated_counts, filter_by_species
from nichegrid.operators.field import Field, build_month_array
from nichegrid.operators.joins import broadcast_if_small, lookup
from nichegrid.operators.niche import compute_ocean_weights
from nichegrid.session import materialize
from nichegrid.settings import START_MONTH

# Surveyed cell temperatures are aggregated into 0.02-degree bins. The valid SST range spans 2,126 bins.
_BINS_PER_DEGREE = 50
_SPECIES_PER_FIT = 64


def fit_sst_trends(
    field: Field, start_month: str = START_MONTH, min_months: int = 24
) -> DataFrame:
    """Fit a baseline, a yearly trend since ``start_month`` and an annual harmonic per grid cell by least squares."""
    elapsed_years = (month_index("ym") - month_index(f"'{start_month}'")) / 12
    terms_df = field.values.withColumn("t", elapsed_years).selectExpr(
        "yi", "xi", "sst AS y", "t", "cos(2 * pi() * t) AS c", "sin(2 * pi() * t) AS s"
    )
    moments_df = terms_df.groupBy("yi", "xi").agg(
        F.expr("count(*) AS n_months"),
        *(F.expr(f"avg({term}) AS mean_{term}") for term in "tcsy"),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
            for a, b in combinations_with_replacement("tcsy", 2)
        ),
    )

    def build_det_expr(columns: str) -> str:
        """Build SQL for the determinant of the covariance matrix of t, c and s against ``columns``."""
        (a, b, c), (d, e, f), (g, h, i) = (
            ["".join(sorted(row + column, key="tcsy".index)) for column in columns]
            for row in "tcs"
        )
        return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"

    cramer_exprs = (
        f"try_divide({build_det_expr('tcs'.replace(x, 'y'))}, {build_det_expr('tcs')}) AS per_{x}"
        for x in "tcs"
    )
    return (
        moments_df.filter(f"n_months >= {min_months}")
        .selectExpr("*", *cramer_exprs)
        .selectExpr(
            "yi",
            "xi",
            "n_months",
            "mean_y - per_t * mean_t - per_c * mean_c - per_s * mean_s AS baseline",
            "per_t AS trend",
            "hypot(per_c, per_s) AS seasonal_amplitude",
            "sqrt(abs(yy - per_t * ty - per_c * cy - per_s * sy)) AS rmse",
        )
    )


def fit_range_shift_trends(
    sightings_df: DataFrame, start_year: int, end_year: int, min_records: int = 30
) -> DataFrame:
    """Estimate each taxon's poleward ``shift`` in degrees per year, with a separate intercept per calendar month."""
    records_df = filter_dated_counts(sightings_df, start_year, end_year).filter(
        "abs(lat) <= 90"
    )
    monthly_moments_df = records_df.groupBy("aphia_id", "month").agg(
        F.expr("count(*) AS n"),
        F.expr("var_pop(year) * count(*) AS xx"),
        F.expr("covar_pop(year, abs(lat)) * count(*) AS xy"),
        F.expr("var_pop(abs(lat)) * count(*) AS yy"),
    )
    pooled_df = monthly_moments_df.groupBy("aphia_id").agg(
        F.expr("sum(n) AS n_records"),
        F.expr("sum(n) - count(*) - 1 AS freedom"),
        *(F.expr(f"sum({moment}) AS {moment}") for moment in ("xx", "xy", "yy")),
    )
    return pooled_df.filter(f"n_records >= {min_records} AND xx > 0").selectExpr(
        "aphia_id",
        "n_records",
        "xy / xx AS shift",
        "sqrt(try_divide(greatest(yy - xy * xy / xx, 0), freedom * xx)) AS std_error",
    )


def compute_anomaly_modes(
    anomalies_df: DataFrame, months: Sequence[str], patterns: int = 2
) -> DataFrame:
    """Compute the leading spatial modes (right singular vectors) of the months-by-cells anomaly matrix.

    There are far fewer months than cells, so the tasks accumulate the months-by-months Gram matrix, whose
    eigenvectors are the modes' time series. Projecting each cell onto these gives its ``loading``. Modes beyond the
    rank of the matrix explain no variance and are arbitrary unit vectors orthogonal to the others, or null if there
    are too few cells.
    """
    n_months = len(months)

    def compute_partial_gram(table: pa.Table, cell_indices: np.ndarray) -> pa.Table:
        block = np.zeros((cell_indices[-1] + 1, n_months))
        block[cell_indices, table["slot"].to_numpy()] = table["anomaly"].to_numpy()
        return pa.table({"gram": [np.einsum("ci,cj->ij", block, block).tobytes()]})

    def sum_partition_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        grams = (
            np.frombuffer(gram)
            for batch in batches
            for gram in batch["gram"].to_pylist()
        )
        yield pa.record_batch(
            {
                "entry": np.arange(n_months * n_months),
                "product": sum(grams, np.zeros(n_months * n_months)),
            }
        )

    slot = (F.array_position(build_month_array(months), F.col("ym")) - 1).cast("int")
    entries_df = materialize(
        anomalies_df.select("yi", "xi", slot.alias("slot"), "anomaly")
    )
    gram = np.zeros((n_months, n_months))
    partial_grams_df = map_groups(
        entries_df, ["yi", "xi"], compute_partial_gram, "gram binary"
    )
    products_df = partial_grams_df.mapInArrow(
        sum_partition_grams, "entry bigint, product double"
    )
    for entry, product in products_df.groupBy("entry").sum("product").collect():
        gram.flat[entry] = product
    eigenvalues, eigenvectors = (
        np.flip(array, axis=-1) for array in np.linalg.eigh(gram)
    )
    rank = int((eigenvalues[:patterns] > 1e-12 * eigenvalues[0]).sum())

    def build_mode(index: int) -> Column:
        weight = array_literal(
            eigenvectors[:, index] / np.sqrt(eigenvalues[index]), "double"
        )[F.col("slot")]
        return _build_mode_struct(
            F.sum(weight * F.col("anomaly")), float(eigenvalues[index] / gram.trace())
        )

    modes = F.array(*map(build_mode, range(rank))).cast(
        "array<struct<loading: double, variance_share: double>>"
    )
    cell_modes_df = entries_df.groupBy("yi", "xi").agg(modes.alias("modes"))
    if rank < patterns:
        cell_modes_df = _pad_orthonormal_modes(cell_modes_df, rank, patterns)
    loadings_df = cell_modes_df.selectExpr(
        "yi", "xi", "posexplode(modes) AS (index, mode)"
    ).selectExpr("index + 1 AS pattern_no", "yi", "xi", "mode.*")
    signs_df = loadings_df.groupBy("pattern_no").agg(
        F.expr("if(max(loading) >= -min(loading), 1, -1) AS sign")
    )
    signed_df = lookup(
        loadings_df, broadcast_if_small(signs_df, at_most=patterns), ["pattern_no"]
    )
    return signed_df.withColumn("loading", F.expr("loading * sign")).drop("sign")


def _build_mode_struct(loading: Column, variance_share: float) -> Column:
    return F.struct(
        loading.cast("double").alias("loading"),
        F.lit(variance_share).alias("variance_share"),
    )


def _pad_orthonormal_modes(
    cell_modes_df: DataFrame, rank: int, patterns: int
) -> DataFrame:
    """Pad ``modes`` with unit vectors that are zero outside the first few cells and orthogonal to all earlier modes."""
    first_cells = cell_modes_df.orderBy("yi", "xi").take(patterns)
    loadings = np.array(
        [[mode.loading for mode in cell.modes] for cell in first_cells]
    ).reshape(len(first_cells), rank)
    padding_modes = []
    for vector in np.linalg.svd(loadings).U.T[rank:].tolist():
        terms = [
            f"if(yi = {cell.yi} AND xi = {cell.xi}, {value}D, 0D)"
            for cell, value in zip(first_cells, vector)
        ]
        padding_modes.append(_build_mode_struct(F.expr(" + ".join(terms)), 0.0))
    padding_modes += [_build_mode_struct(F.lit(None), 0.0)] * (
        patterns - rank - len(padding_modes)
    )
    return cell_modes_df.withColumn("modes", F.concat("modes", F.array(*padding_modes)))


def fit_habitat_suitability(
    counts_df: DataFrame, species_df: DataFrame, field: Field, min_cells: int = 3
) -> DataFrame:
    """Fit a ridge logistic regression of presence on z and z^2 per listed species, where z = (temperature - 15) / 10.

    Each fit uses all surveyed ocean cells (those with a record of any taxon) without cross joining species and cells.
    The loss depends on a species only through the sums of 1, z and z^2 over its presence cells. The remaining term is
    a smooth function summed over all surveyed cells, which are the same for every species. That sum is approximated
    to about nine digits using two points per temperature bin that preserve the bin's mean and variance.
    """
    cells_df = compute_ocean_weights(counts_df, field)
    presence_df = materialize(
        cells_df.selectExpr("aphia_id", "yi", "xi", "(sst_mean - 15) / 10 AS z")
    )
    surveyed_df = presence_df.groupBy("yi", "xi").agg(F.expr("max(z) AS z"))
    bins = surveyed_df.groupBy(F.expr(f"floor(z * {10 * _BINS_PER_DEGREE})"))
    bin_stats = sorted(bins.agg(F.count("z"), F.avg("z"), F.stddev_pop("z")).collect())
    _, bin_sizes, means, stddevs = np.array(bin_stats, "float64").reshape(-1, 4).T
    design = np.vander(np.r_[means - stddevs, means + stddevs], 3, increasing=True)
    weights = np.r_[bin_sizes, bin_sizes] / 2

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SPECIES_PER_FIT):
                chunk = batch.slice(start, _SPECIES_PER_FIT)
                presence_sums = np.column_stack(
                    [chunk[column] for column in ("n_present", "sum_z", "sum_zz")]
                )
                coefs, loss = _fit_logistic(design, weights, presence_sums)
                coef_cols = {f"b{power}": coefs[:, power] for power in range(3)}
                passthrough_cols = {
                    column: chunk[column] for column in ("aphia_id", "n_present")
                }
                yield pa.record_batch(
                    {**passthrough_cols, **coef_cols, "log_loss": loss / weights.sum()}
                )

    sums_df = (
        filter_by_species(presence_df, species_df)
        .groupBy("aphia_id")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr("sum(z) AS sum_z"),
            F.expr("sum(z * z) AS sum_zz"),
        )
    )
    schema = "aphia_id bigint, n_present bigint, b0 double, b1 double, b2 double, log_loss double"
    fits_df = sums_df.filter(f"n_present >= {min_cells}").mapInArrow(
        fit_partition, schema
    )
    return fits_df.selectExpr(
        "aphia_id", f"{int(bin_sizes.sum())}L AS n_surveyed", *fits_df.columns[1:]
    )


def _fit_logistic(
    design: np.ndarray, weights: np.ndarray, presence_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a batch of species with damped Newton's method and return their coefficients and unpenalized losses."""

    def compute_loss(coefs: np.ndarray, penalty: float = 0.5) -> np.ndarray:
        return np.logaddexp(0, coefs @ design.T) @ weights + (
            coefs * (penalty * coefs - presence_sums)
        ).sum(axis=1)

    outer_products = (design[:, :, None] * design[:, None, :]).reshape(-1, 9)
    coefs = np.zeros_like(presence_sums)
    coefs[:, 0] = np.log(presence_sums[:, 0] / weights.sum())
    current_loss = compute_loss(coefs)
    for _ in range(200):
        probs = (1 + np.tanh(coefs @ design.T / 2)) / 2
        gradient = (probs * weights) @ design - presence_sums + coefs
        hessian = ((probs * (1 - probs) * weights) @ outer_products).reshape(
            -1, 3, 3
        ) + np.eye(3)
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        while (
            loss_increased := (new_loss := compute_loss(coefs - step))
            > current_loss * (1 + 1e-9)
        ).any():
            step[loss_increased] /= 2
        coefs, current_loss = coefs - step, new_loss
        if np.abs(step).max() < 1e-6:
            return coefs, compute_loss(coefs, penalty=0)
    raise ArithmeticError("the habitat model did not converge")
