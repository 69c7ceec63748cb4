"""Raking (iterative proportional fitting) of a cell table, on the driver if it is small and in Spark otherwise.

Each cell has a ``tokens`` count and, for each dimension ``i``, a nullable ``level_i`` and that level's ``weight_i``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.models.raking import LOG_LIMIT, rake, run_sweeps
from nichegrid.llm.tables import stored
from nichegrid.operators.joins import broadcast_if_small, lookup
from nichegrid.session import new_scratch_path, scratch_scope


def rake_cells(
    cells: DataFrame,
    n_dimensions: int,
    token_share: float,
    max_collected: int,
    tolerance: float,
) -> DataFrame:
    """Return each cell's levels and sampling ``probability``, raked to a budget of ``token_share`` of all tokens."""
    cells = stored(cells, "cells")
    levels = [f"level_{i}" for i in range(n_dimensions)]
    n_cells, budget = cells.agg(
        F.count("*"), F.coalesce(F.sum("tokens") * float(token_share), F.lit(0.0))
    ).first()
    raked = (_rake_on_driver if n_cells <= max_collected else _rake_distributed)(
        cells, levels, budget, tolerance
    )
    return broadcast_if_small(raked, n_cells)


def _rake_on_driver(
    cells: DataFrame, levels: list[str], budget: float, tolerance: float
) -> DataFrame:
    table = cells.toArrow().sort_by([(level, "ascending") for level in levels])
    codes = []
    weights = []
    for i, level in enumerate(levels):
        codes.append(
            table[level]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
            .astype(np.intp)
        )
        weights.append(np.zeros(codes[i].max(initial=0) + 1))
        weights[i][codes[i]] = table[f"weight_{i}"].to_numpy()
    probs = rake(
        table["tokens"].to_numpy().astype(np.float64), codes, weights, budget, tolerance
    )
    return cells.sparkSession.createDataFrame(
        table.select(levels).append_column("probability", pa.array(probs))
    )


def _rake_distributed(
    cells: DataFrame, levels: list[str], budget: float, tolerance: float
) -> DataFrame:
    """Run the same algorithm in Spark. Each step reads the cells but writes only one updated factor per level."""
    spark = cells.sparkSession
    output_path = new_scratch_path(cells.sparkSession, "probabilities")
    is_eligible = F.expr(
        " AND ".join(f"weight_{i} > 0" for i in range(len(levels)))
    ).cast("double")
    cells, margins, factors = (
        cells.withColumn("tokens", F.col("tokens") * is_eligible),
        [],
        {},
    )

    def compute_probs() -> DataFrame:
        df = cells.withColumns(
            {
                f"factor_{i}": F.lit(0.0)
                for i in range(len(levels) + 1)
                if i not in factors
            }
        )
        for i, level_factors in factors.items():
            df = lookup(df, level_factors, [levels[i % len(levels)]])
        factor_sum = " + ".join(f"factor_{i}" for i in range(len(levels)))
        return df.withColumn(
            "chance",
            F.expr(f"exp(least(least({factor_sum}, 0) + factor_{len(levels)}, 0))"),
        )

    def update_factors(i: int) -> float:
        level, targets, n_levels = margins[i % len(levels)]
        sums = (
            compute_probs()
            .groupBy(level)
            .agg(
                F.expr("sum(tokens * chance) AS expected"),
                F.expr("sum(if(chance < 1, tokens * chance, 0)) AS free"),
                F.max(f"factor_{i}").alias("factor"),
            )
        )
        ratio = "if(goal > expected, 1 + try_divide(goal - expected, free), try_divide(goal, expected))"
        clamped = f"greatest(least(factor + coalesce(ln({ratio}), 0), {LOG_LIMIT}D), {-LOG_LIMIT}D)"
        factor_expr = f"if(goal >= available, {len(levels) * LOG_LIMIT}D, {clamped}) AS factor_{i}"
        updated = lookup(sums, broadcast_if_small(targets, n_levels), [level])
        updated = stored(
            updated.selectExpr(level, factor_expr, "abs(goal - expected) AS missed"),
            "factors",
        )
        factors[i] = broadcast_if_small(updated.drop("missed"), n_levels)
        return updated.agg(F.sum("missed")).first()[0]

    with scratch_scope(spark):
        for i, level in enumerate(levels):
            stats = cells.groupBy(level).agg(
                F.max(f"weight_{i}").alias("weight"), F.sum("tokens").alias("available")
            )
            stats = stored(stats, "levels")
            margins.append(
                (
                    level,
                    stats.withColumn("goal", _allocate_budget(stats, budget)),
                    stats.count(),
                )
            )
        run_sweeps(update_factors, len(levels), tolerance * budget)
        compute_probs().select(
            *levels, (F.col("chance") * is_eligible).alias("probability")
        ).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _allocate_budget(stats: DataFrame, budget: float) -> Column:
    """Split ``budget`` across levels in proportion to ``weight``, capping each level at its ``available`` tokens."""
    rate, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = F.col("available") >= rate * F.col("weight")
        totals = F.sum(F.when(is_uncapped, F.col("weight"))), F.sum(
            F.when(~is_uncapped, F.col("available"))
        )
        n_uncapped, weight, capped_tokens = (
            stats.filter("available > 0").agg(F.count_if(is_uncapped), *totals).first()
        )
        if n_uncapped in (0, prev_n_uncapped):
            return F.when(
                F.col("available") > 0, F.least("available", rate * F.col("weight"))
            ).otherwise(0.0)
        rate = max(rate, (budget - (capped_tokens or 0)) / weight)
        prev_n_uncapped = n_uncapped
