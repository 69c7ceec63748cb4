"""Measure the similarity of species ranges and use it to predict where a species occurs but is not yet recorded.

These are products of sparse occupancy matrices. A self-join on cell would shuffle every pair of co-occurring taxa.
Instead, each task multiplies its own slice of the matrix and emits only partial sums or its local top k.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.geo import to_whole_degrees
from nichegrid.operators.chunks import map_groups
from nichegrid.operators.counts import filter_by_species
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.operators.ranking import with_row_number, top_k_per_group
from nichegrid.session import materialize

SQUARE_KEYS = ("square_lng", "square_lat")

# Target species per panel (one bitmap, with one bit per species). This bounds the width of every row and matrix.
PANEL_SIZE = 512

# Target species per pass. Their ids and range sizes are collected to the driver and serialized with the tasks.
TARGETS_PER_PASS = 65_536


def compute_range_overlap(footprints: DataFrame) -> DataFrame:
    """Return the shared cell count, Jaccard index and record-weighted overlap of each co-occurring species pair."""
    footprints = materialize(footprints)
    sizes_df = materialize_with_broadcast_hint(
        footprints.groupBy("aphia_id").agg(
            F.expr("count(*) AS cells"), F.expr("sum(n) AS total")
        )
    )
    shares_df = lookup(footprints, sizes_df, ["aphia_id"]).selectExpr(
        "aphia_id", "lng", "lat", "cells", "n / total AS share"
    )
    schema = "aphia_id_a bigint, aphia_id_b bigint, both_sizes bigint, shared bigint, overlap double"
    return (
        map_groups(shares_df, ["lng", "lat"], _compute_overlap_sums, schema)
        .groupBy("aphia_id_a", "aphia_id_b")
        .agg(
            F.expr("sum(shared) AS shared_cells"),
            F.expr("sum(shared) / (max(both_sizes) - sum(shared)) AS jaccard"),
            F.expr("least(sum(overlap), 1D) AS weighted_overlap"),
        )
    )


def _compute_overlap_sums(table: pa.Table, cells: np.ndarray) -> pa.Table:
    species, first_rows, species_indices = np.unique(
        table["aphia_id"].to_numpy(), return_index=True, return_inverse=True
    )
    is_shared = np.bincount(cells)[cells] > 1
    shared_cells, columns = np.unique(cells[is_shared], return_inverse=True)
    shares = np.zeros((len(species), len(shared_cells)))
    shares[species_indices[is_shared], columns] = table["share"].to_numpy()[is_shared]
    pair_sums = []
    for a, shares_a in enumerate(shares):
        occupied = np.flatnonzero(shares_a)
        min_shares = np.minimum(shares[a + 1 :, occupied], shares_a[occupied])
        matches = np.flatnonzero(min_shares.any(axis=1))
        pair_sums.append(
            (
                np.full(len(matches), a),
                matches + a + 1,
                np.count_nonzero(min_shares[matches], axis=1),
                min_shares[matches].sum(axis=1),
            )
        )
    a, b, n_shared, overlap = map(np.concatenate, zip(*pair_sums))
    sizes = table["cells"].to_numpy()[first_rows]
    pairs = {
        "aphia_id_a": species[a],
        "aphia_id_b": species[b],
        "both_sizes": sizes[a] + sizes[b],
    }
    return pa.table({**pairs, "shared": n_shared, "overlap": overlap})


def compute_square_ranges(counts_df: DataFrame) -> DataFrame:
    """Return each taxon's range as the distinct whole-degree squares that contain its cells."""
    square_cols = (
        to_whole_degrees(axis).alias(name)
        for axis, name in zip(("lng", "lat"), SQUARE_KEYS)
    )
    return counts_df.select("aphia_id", *square_cols).distinct()


def compute_range_sizes(
    ranges_df: DataFrame, species: DataFrame, min_squares: int
) -> DataFrame:
    """Count the ``squares`` of each listed species, keeping those with at least ``min_squares``."""
    sizes_df = (
        filter_by_species(ranges_df, species)
        .groupBy("aphia_id")
        .agg(F.expr("count(*) AS squares"))
    )
    return sizes_df.filter(f"squares >= {min_squares}")


def find_similar_ranges(
    ranges_df: DataFrame,
    targets_df: DataFrame,
    k: int = 5,
    min_squares: int = 5,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Return each target's top ``k`` other taxa by Jaccard ``similarity``, among those with at least ``min_squares``.

    Each square gets a bitmap of the targets found in it. Summing the bitmaps of a taxon's squares intersects its
    range with all targets at once, so the search is exact and linear in the size of the ranges. ``ranges_df`` should
    be materialized; ``targets_df`` is a result of ``compute_range_sizes``. Targets are processed in batches of
    ``TARGETS_PER_PASS``.
    """
    batch_results = []
    while (
        len(batch := targets_df.orderBy("aphia_id").limit(TARGETS_PER_PASS).toArrow())
        == TARGETS_PER_PASS
    ):
        batch_results.append(
            materialize(
                _search_similar_ranges(ranges_df, batch, k, min_squares, panel_size)
            )
        )
        targets_df = targets_df.filter(f"aphia_id > {batch['aphia_id'][-1]}")
    return reduce(
        DataFrame.union,
        batch_results,
        _search_similar_ranges(ranges_df, batch, k, min_squares, panel_size),
    )


def _search_similar_ranges(
    ranges_df: DataFrame, listed: pa.Table, k: int, min_squares: int, panel_size: int
) -> DataFrame:
    ids = listed["aphia_id"].to_numpy()
    sizes = listed["squares"].to_numpy()
    panel, bit = np.divmod(np.arange(len(ids)), panel_size)
    bit_positions_df = ranges_df.sparkSession.createDataFrame(
        pa.table({"aphia_id": ids, "panel": panel, "bit": bit})
    )
    word_exprs = (
        f"bit_or(if(bit DIV 64 = {word}, shiftleft(1L, int(bit % 64)), 0)) AS word_{word}"
        for word in range(bit.max(initial=0) // 64 + 1)
    )
    bitmaps_df = (
        lookup(ranges_df, bit_positions_df, ["aphia_id"])
        .groupBy("panel", *SQUARE_KEYS)
        .agg(*map(F.expr, word_exprs))
    )
    panel_ranges_df = ranges_df.selectExpr(
        "*", f"explode(sequence(0L, {panel.max(initial=0)})) AS panel"
    )
    candidates_df = map_groups(
        lookup(panel_ranges_df, bitmaps_df, ["panel", *SQUARE_KEYS], "left").drop(
            *SQUARE_KEYS
        ),
        ["panel", "aphia_id"],
        partial(_top_k_per_target, ids, sizes, panel_size, k, min_squares),
        "aphia_id bigint, other_aphia_id bigint, similarity double",
    )
    top_k_df = top_k_per_group(
        candidates_df, ["aphia_id"], [F.desc("similarity"), "other_aphia_id"], k
    )
    return top_k_df.withColumnRenamed("rank", "place")


def _top_k_per_target(
    ids: np.ndarray,
    sizes: np.ndarray,
    panel_size: int,
    k: int,
    min_squares: int,
    table: pa.Table,
    groups: np.ndarray,
) -> pa.Table:
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    panels = table["panel"].to_numpy()[group_starts]
    taxa = table["aphia_id"].to_numpy()[group_starts]
    n_squares = np.bincount(groups)
    words = [
        table[name].fill_null(0).to_numpy()
        for name in table.column_names
        if name.startswith("word_")
    ]
    rows, bits = (
        np.unpackbits(np.column_stack(words).view("uint8"), axis=1, bitorder="little")
        .view(bool)
        .nonzero()
    )
    pair_keys, n_shared = np.unique(
        groups[rows] * panel_size + bits, return_counts=True
    )
    candidate, bit = np.divmod(pair_keys, panel_size)
    target = panels[candidate] * panel_size + bit
    jaccard = n_shared / (sizes[target] + n_squares[candidate] - n_shared)
    order = np.lexsort((taxa[candidate], -jaccard, target))
    order = order[
        ((n_squares[candidate] >= min_squares) & (taxa[candidate] != ids[target]))[
            order
        ]
    ]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(target[order], target[order]) < k
    ]
    return pa.table(
        {
            "aphia_id": ids[target[top_k]],
            "other_aphia_id": taxa[candidate[top_k]],
            "similarity": jaccard[top_k],
        }
    )


def predict_unrecorded_squares(
    ranges_df: DataFrame,
    species: DataFrame,
    k: int = 10,
    min_squares: int = 5,
    n_neighbours: int = 25,
) -> DataFrame:
    """Predict the ``k`` likeliest squares outside the known range of each listed species with at least ``min_squares``.

    This is a nearest-neighbour model: the taxa with the most similar ranges vote for their squares, weighted by
    squared similarity. Richness (the number of taxa in a square) breaks ties and ranks squares with no votes.
    """
    ranges_df = materialize(ranges_df)
    targets_df = materialize(compute_range_sizes(ranges_df, species, min_squares))
    neighbours_df = materialize_with_broadcast_hint(
        find_similar_ranges(ranges_df, targets_df, n_neighbours, min_squares=1)
    )
    votes_df = lookup(
        ranges_df.withColumnRenamed("aphia_id", "other_aphia_id"),
        neighbours_df,
        ["other_aphia_id"],
    )

    richness_df = ranges_df.groupBy(*SQUARE_KEYS).agg(F.expr("count(*) AS taxa"))
    ranked_squares_df = with_row_number(
        richness_df, [F.desc("taxa"), *SQUARE_KEYS], "standing"
    )
    # Fall back on the top (range size + k) squares by richness: at least k of them are outside the known range.
    fallback_ranks_df = targets_df.selectExpr(
        "aphia_id", f"explode(sequence(0L, squares + {k - 1})) AS standing"
    )
    candidates_df = (
        votes_df.selectExpr("aphia_id", *SQUARE_KEYS, "similarity * similarity AS vote")
        .unionByName(
            lookup(fallback_ranks_df, ranked_squares_df, ["standing"]).selectExpr(
                "aphia_id", *SQUARE_KEYS, "0D AS vote"
            )
        )
        .groupBy("aphia_id", *SQUARE_KEYS)
        .agg(
            F.expr("sum(bigint(vote * 1e12)) / 1e12 AS votes")
        )  # Fixed-point sums are order-independent
    )
    unrecorded_df = lookup(
        candidates_df.join(ranges_df, ["aphia_id", *SQUARE_KEYS], "left_anti"),
        ranked_squares_df,
        SQUARE_KEYS,
    )
    scored_df = unrecorded_df.selectExpr(
        "aphia_id", *SQUARE_KEYS, "votes + 1e-9 * ln(1 + taxa) AS score"
    )
    top_k_df = top_k_per_group(
        scored_df, ["aphia_id"], [F.desc("score"), *SQUARE_KEYS], k
    )
    return top_k_df.selectExpr("aphia_id", "rank AS place", *SQUARE_KEYS, "score")
