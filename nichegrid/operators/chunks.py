"""Partition a lattice into overlapping chunks of bounded size for neighbourhood operations.

A single shuffle co-locates each chunk with a halo of surrounding cells. Steps that would each need a self-join then
run within the task, and no task holds more than one chunk and one batch, regardless of taxon or grid size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


def assign_chunks_with_halo(
    cells: DataFrame, axes: dict[str, int | None], chunk_size: int, halo: int
) -> DataFrame:
    """Replicate each cell to every chunk of ``chunk_size`` cells per axis that lies within ``halo`` of it.

    ``axes`` maps integer columns to their wraparound period, or to ``None`` if they do not wrap. Each replica gets
    ``<axis>_chunk`` and ``<axis>_at``, its index in the chunk's window of ``chunk_size + 2 * halo``. ``home`` flags
    the replica in the cell's own chunk, and ``copied`` flags all replicas of a cell that has more than one.
    """
    cells = cells.selectExpr("*", "true AS home", "false AS copied")
    for axis, period in axes.items():
        passthrough_cols = [
            column for column in cells.columns if column not in ("home", "copied")
        ]
        first_chunk, last_chunk = (
            f"((image {sign} {halo}) - pmod(image {sign} {halo}, {chunk_size})) DIV {chunk_size}"
            for sign in "-+"
        )
        images_expr = f"array({axis})"
        if period is not None:
            images_expr = f"sequence(pmod({axis} + {halo}, {period}) - {halo}, {period + halo - 1}, {period})"
            first_chunk = f"greatest({first_chunk}, 0)"
            last_chunk = f"least({last_chunk}, {(period - 1) // chunk_size})"
        offset = f"image - chunk * {chunk_size}"
        cells = (
            cells.selectExpr(
                "*",
                f"size({images_expr}) AS images",
                f"explode({images_expr}) AS image",
            )
            .selectExpr("*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk")
            .selectExpr(
                *passthrough_cols,
                f"chunk AS {axis}_chunk",
                f"int({offset} + {halo}) AS {axis}_at",
                f"home AND image = {axis} AND {offset} >= 0 AND {offset} < {chunk_size} AS home",
                f"copied OR images > 1 OR {first_chunk} < {last_chunk} AS copied",
            )
        )
    return cells


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing each row's zero-based group id.

    For many small groups of bounded size, this makes one Python call per Arrow batch instead of one per group.
    The keys must be numeric and non-null.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            group_ids = _compute_group_ids(table, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield from func(
                    table.slice(0, last_group_start), group_ids[:last_group_start]
                ).to_batches()
            pending_batches = table.slice(last_group_start).to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from func(table, np.zeros(len(table), "int64")).to_batches()

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return partitioned.mapInArrow(process_partition, schema)


def _compute_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(table), bool)
    for key in keys:
        values = table[key].to_numpy()
        key_changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(key_changed)


def find_neighbour_pairs(
    chunk_ids: np.ndarray,
    positions: Sequence[np.ndarray],
    offsets: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices (a, b) where b is at one of ``offsets`` from a in the same chunk.

    Each offset is -1, 0 or 1 per axis.
    """
    axis_size = (
        max(int(axis.max()) for axis in positions) + 2
    )  # padding keeps an offset from wrapping to the next row
    strides = axis_size ** np.arange(len(positions), -1, -1)
    codes = strides @ np.stack([chunk_ids, *positions])
    sort_order = np.argsort(codes)
    sorted_codes = codes[sort_order]
    pairs = []
    for offset in offsets:
        neighbour_codes = sorted_codes + strides[1:] @ offset
        match_indices = np.minimum(
            np.searchsorted(sorted_codes, neighbour_codes), len(codes) - 1
        )
        has_match = sorted_codes[match_indices] == neighbour_codes
        pairs.append((sort_order[has_match], sort_order[match_indices[has_match]]))
    src, dst = np.concatenate(pairs, axis=1)
    return src, dst
