"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH and exact rescoring.

Every vector is indexed in a shard with nearby vectors. A query first searches its home shard to get a search radius,
then probes, at that radius, only the other shards that could contain a closer match. Within a cell, vectors and queries
are assigned to shards by a hash that includes their id, so identical embeddings do not cause skew.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.numbers import array_literal
from nichegrid.llm.models.collision_index import CollisionIndex, LshConfig, l2_normalize
from nichegrid.llm.models.routing import Router, fit_centroids, nearest_centroids
from nichegrid.llm.tables import bounded_sample, with_struct_fields
from nichegrid.operators.joins import broadcast_if_small, lookup
from nichegrid.operators.ranking import top_k_per_group
from nichegrid.session import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MIN_SHARD_ROWS = 2_048
_MIN_SHARDS = 8
_CELLS_PER_SHARD = 16
_SAMPLES_PER_CELL = 16


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    shard_rows: int = 65_536,
    block_rows: int = 65_536,
    max_cells: int = 1_024,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id``, cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, gets all
    candidates if there are fewer than ``k``, and is compared only with vectors of the same dimension. Ties are broken
    by the smaller id. Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite value. Duplicate ids count once, with their best score. If either input is empty, so is the result.

    Each task indexes one shard and processes one block of queries, so it holds at most about
    ``shard_rows + block_rows`` vectors. Up to ``max_cells`` centroids are fitted on a sample of 16 vectors per cell;
    they only determine which shards can be pruned.
    """
    queries, vectors = materialize(_usable(queries)), materialize(_usable(vectors))
    matches = [
        vectors.limit(0).selectExpr("vec_id AS query_id", "vec_id", "0D AS score")
    ]
    for dimension, n_vectors in vectors.groupBy(F.size("embedding")).count().collect():
        query_df, index_df = (
            df.filter(F.size("embedding") == dimension) for df in (queries, vectors)
        )
        # Larger shards mean fewer probes, but keep enough shards for a modest table to use all of a machine's cores.
        n_shards = math.ceil(
            max(n_vectors / shard_rows, min(n_vectors / _MIN_SHARD_ROWS, _MIN_SHARDS))
        )
        n_cells = min(n_shards * _CELLS_PER_SHARD, max_cells)
        router, sharded = _partition_vectors(
            index_df, n_cells, math.ceil(n_vectors / n_shards)
        )
        sharded_queries = materialize(
            _with_shard(
                with_struct_fields(query_df, _assign_cell(router.centres)), router
            )
        )
        home_matches = materialize(
            _top_k_matches(_search(sharded_queries, sharded, k, hashing, block_rows), k)
        )
        other_matches = _search(
            _route_to_other_shards(sharded_queries, home_matches, router, k),
            sharded,
            k,
            hashing,
            block_rows,
        )
        matches += [home_matches.drop("rank"), other_matches]
    return _top_k_matches(reduce(DataFrame.union, matches), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _usable(rows: DataFrame) -> DataFrame:
    return (
        rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('Infinity'))")
        .distinct()
    )


def _partition_vectors(
    vectors: DataFrame, n_cells: int, shard_rows: int
) -> tuple[Router, DataFrame]:
    sample = bounded_sample(
        vectors, ["vec_id", "embedding"], n_cells * _SAMPLES_PER_CELL
    ).toArrow()
    centroids = fit_centroids(l2_normalize(_to_matrix(sample["embedding"])), n_cells)
    clustered = materialize(with_struct_fields(vectors, _assign_cell(centroids)))
    sizes = np.zeros(len(centroids), np.int64)
    radii = np.zeros(len(centroids))
    for cell, size, radius in (
        clustered.groupBy("cell").agg(F.count("*"), F.max("angle")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    router = Router(centroids, sizes, radii, shard_rows)
    return router, _with_shard(clustered, router)


def _assign_cell(centroids: np.ndarray) -> Column:
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            nearest_centroids(l2_normalize(_to_matrix(embeddings)), centroids),
            ["cell", "angle"],
        )

    return F.arrow_udf(find_nearest_cell, "cell bigint, angle double")("embedding")


def _with_shard(clustered: DataFrame, router: Router) -> DataFrame:
    starts = np.cumsum(router.sizes) - router.sizes
    start, size = (
        array_literal(values, "bigint")[F.col("cell")]
        for values in (starts, np.maximum(router.sizes, 1))
    )
    shard = F.floor(
        (start + F.pmod(F.xxhash64("vec_id", "embedding"), size)) / router.shard_rows
    )
    return clustered.select("vec_id", "embedding", shard.alias("shard"))


def _route_to_other_shards(
    sharded_queries: DataFrame, home_matches: DataFrame, router: Router, k: int
) -> DataFrame:
    """Return one row per query and other ``shard`` to probe, with the k-th best home shard score as ``floor``."""

    def find_candidate_shards(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        return pa.array(
            router.shards_in_reach(
                l2_normalize(_to_matrix(embeddings)), np.asarray(min_scores)
            ),
            pa.list_(pa.int64()),
        )

    min_scores = home_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    other_shards = F.array_remove(
        F.arrow_udf(find_candidate_shards, "array<bigint>")("embedding", "floor"),
        F.col("shard"),
    )
    routed = materialize(
        lookup(sharded_queries, min_scores, ["vec_id"], "left").withColumn(
            "others", other_shards
        )
    )
    return routed.withColumn("shard", F.explode("others"))


def _search(
    visits: DataFrame, sharded: DataFrame, k: int, hashing: LshConfig, block_rows: int
) -> DataFrame:
    """Return the top ``k`` matches for each (query, shard) row in ``visits``.

    A shard is replicated once per block of its queries, and skipped if it has none.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        block = tile.filter(tile["asks"].is_valid())
        shard = tile.filter(tile["asks"].is_null())
        if not (len(block) and len(shard)):
            return tile.select(["vec_id", "vec_id", "floor"]).rename_columns(
                ["query_id", "vec_id", "score"]
            )[:0]
        index = CollisionIndex(
            shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"]), hashing
        )
        query_ids = block["vec_id"]
        matches = index.nearest(
            query_ids.to_numpy(),
            _to_matrix(block["embedding"]),
            k,
            block["floor"].to_numpy(),
        )
        return pa.table(
            {
                "query_id": query_ids.take(matches.queries),
                "vec_id": matches.ids,
                "score": matches.cosines,
            }
        )

    block_counts = materialize(
        visits.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    n_shards, n_tiles = block_counts.selectExpr(
        "coalesce(max(shard), 0) + 1", "coalesce(sum(blocks), 0)"
    ).first()
    query_df, index_df = (
        lookup(df, broadcast_if_small(block_counts, n_shards), ["shard"])
        for df in (visits, sharded)
    )
    query_df = query_df.selectExpr(
        "*", "pmod(xxhash64(embedding, vec_id), blocks) AS block", "true AS asks"
    )
    index_df = index_df.selectExpr(
        "*", "explode(sequence(0L, blocks - 1)) AS block", "double(NULL) AS floor"
    )
    tiled = query_df.unionByName(index_df, allowMissingColumns=True).selectExpr(
        f"int(block * {n_shards} + shard) AS tile",
        "vec_id",
        "embedding",
        "asks",
        "floor",
    )
    return (
        tiled.repartitionById(max(n_shards, n_tiles), "tile")
        .groupBy("tile")
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k_per_group(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
