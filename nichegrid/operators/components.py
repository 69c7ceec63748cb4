"""Connected components for graphs and lattice cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.operators.chunks import (
    map_groups,
    find_neighbour_pairs,
    assign_chunks_with_halo,
)
from nichegrid.operators.joins import lookup
from nichegrid.session import materialize

# Graphs with up to this many edges (16 MB) are processed in a single task to avoid repeated shuffles.
MAX_SINGLE_TASK_EDGES = 1_000_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in the connected component of each node from 0 to ``num_nodes - 1``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def connected_components(
    edges: DataFrame, single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root`` (smallest node), given bigint edges ``a`` to ``b``.

    Large graphs are reduced to stars by alternating the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converges in few iterations even with long paths.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    if edges.count() <= single_task_edges:
        return edges.coalesce(1).mapInArrow(
            _find_components_in_partition, "node bigint, root bigint"
        )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_components_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(F.col("node").alias("root"))
        .agg(F.expr("min(least(node, neighbour)) AS low"))
    )
    return (
        lookup(edges, min_neighbours, ["root"])
        .selectExpr("node", "low AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.expr("min(root) AS low"))
    return (
        lookup(edges, min_neighbours, ["node"])
        .selectExpr("if(root = low, node, root) AS node", "low AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) > 1 AND bool_or(neighbour < node) AS in_between"))
    )
    return nodes.filter("in_between").isEmpty()


def label_regions(
    cells: DataFrame,
    group_keys: Sequence[str],
    axes: dict[str, int | None],
    offsets: Sequence[Sequence[int]],
    chunk_size: int,
) -> DataFrame:
    """Add ``region``, a connected component id within each group, with adjacency given by ``offsets`` in either direction.

    Components are first labelled locally in each chunk, then merged through the border cells that appear in several
    chunks. The remaining graph therefore scales with the number of border cells only.
    """
    row_offset = 0

    def label_local_components(table: pa.Table, chunk_ids: np.ndarray) -> pa.Table:
        nonlocal row_offset
        pairs = find_neighbour_pairs(
            chunk_ids, [table[f"{axis}_at"].to_numpy() for axis in axes], offsets
        )
        # A component id combines the partition id with the index of the component's first row in that partition.
        component_ids = (
            (TaskContext.get().partitionId() << 40)
            + row_offset
            + find_component_roots(len(table), *pairs)
        )
        row_offset += len(table)
        return table.select(passthrough_cols).append_column(
            "node", pa.array(component_ids)
        )

    passthrough_cols = [*cells.columns, "home", "copied"]
    replicas = assign_chunks_with_halo(cells, axes, chunk_size, halo=1)
    schema = replicas.selectExpr(*passthrough_cols, "bigint(NULL) AS node").schema
    labelled = materialize(
        map_groups(
            replicas,
            [*group_keys, *(f"{axis}_chunk" for axis in axes)],
            label_local_components,
            schema,
        )
    )
    border_cells = (
        labelled.filter("copied")
        .groupBy(*group_keys, *axes)
        .agg(F.expr("collect_set(node) AS nodes"))
    )
    roots = connected_components(
        border_cells.selectExpr("array_min(nodes) AS a", "explode(nodes) AS b")
    )
    with_roots = lookup(labelled.filter("home"), roots, ["node"], "left")
    return with_roots.selectExpr(*cells.columns, "coalesce(root, node) AS region")
