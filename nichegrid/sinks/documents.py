"""Streaming writer for JSON documents of any size. No document is ever held in memory in full.

A document is defined by ordered *sections*: DataFrames of text fragments, one per array element, each with its
output ``path`` and its sort key (``place``) within the section. Fragments are range-partitioned and sorted, so a
species with millions of cells spans many tasks. Each task streams its fragments to part files, which are then
concatenated.

Every element is serialized with a leading comma, which is dropped where it would follow an opening bracket.
This avoids having to identify the first element of each array.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.functions.jsontext import to_json_string
from nichegrid.session import materialize
from nichegrid.sinks.files import FileSink, file_sink, for_each_file

_OPENING_BRACKETS = (b"[", b"{")
_COPY_BUFFER_BYTES = 8 << 20


def single_file_df(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-row DataFrame containing ``path``, for writing literal text to that file."""
    return spark.range(1, numPartitions=1).select(F.lit(path).alias("path"))


def unclosed_json_object(members: Mapping[str, Any]) -> str:
    """Serialize ``members`` as a JSON object without the closing brace, so that more members can be appended."""
    return json.dumps(
        members, ensure_ascii=False, allow_nan=False, separators=(",", ":")
    )[:-1]


def text(df: DataFrame, *parts: Column | str, order: Sequence[str] = ()) -> DataFrame:
    """Build a section with one fragment per row by concatenating columns and string literals.

    ``df`` must have a ``path`` column. ``order`` lists the SQL expressions that sort each file's fragments, ascending.
    """
    fragment = F.concat(
        *(F.lit(part) if isinstance(part, str) else part for part in parts)
    )
    sort_fields = ", ".join(
        f"{key} AS key_{index}" for index, key in enumerate(order or ["0"])
    )
    return df.select(
        "path", F.expr(f"struct({sort_fields}) AS place"), fragment.alias("piece")
    )


def build_array_section(
    df: DataFrame, element: Column, order: Sequence[str]
) -> DataFrame:
    """Build a section containing the elements of a JSON array, without the enclosing brackets."""
    return text(df, ",", element, order=order)


def build_keyed_array_section(
    df: DataFrame,
    key_col: str,
    element: Column,
    order: Sequence[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Build a section for a JSON object of arrays, without the braces, sorted by the string column ``key_col``.

    Pass the distinct (path, key) pairs as ``keys`` when that is cheaper than deriving them from ``df``.
    """
    keys = df.select("path", key_col).distinct() if keys is None else keys
    brackets_df = keys.selectExpr("*", "explode(array(0, 2)) AS step")
    bracket = F.when(
        F.expr("step = 0"), F.concat(F.lit(","), to_json_string(key_col), F.lit(":["))
    ).otherwise("]")
    return build_array_section(df, element, [key_col, "1", *order]).unionByName(
        text(brackets_df, bracket, order=[key_col, "step", *["NULL"] * len(order)])
    )


def write_documents(folder: str, sections: Sequence[DataFrame]) -> None:
    """Write the files defined by ``sections`` to ``folder``, concatenating each file's fragments in section order."""
    position_cols = [f"place_{index}" for index in range(len(sections))]
    indexed_sections = [
        section.selectExpr(
            "path", f"{index} AS section", f"place AS {position_cols[index]}", "piece"
        )
        for index, section in enumerate(sections)
    ]
    # Range partitioning samples its input in a separate pass, so materialize to avoid recomputing the sections.
    fragments = materialize(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), indexed_sections
        )
    )
    sort_cols = ["path", "section", *position_cols]
    sorted_df = (
        fragments.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("path", "piece")
    )
    with file_sink(fragments.sparkSession, folder) as sink:
        parts = sorted_df.mapInArrow(
            partial(_write_parts, sink), "path string, task int, part string"
        )
        # A file has at most one part per task.
        files = parts.groupBy("path").agg(
            F.expr("sort_array(collect_list(struct(task, part))).part AS parts")
        )
        for_each_file(files, partial(_join_parts, sink))


def _write_parts(
    sink: FileSink, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = {}
    for path, chunks in groupby(_concat_by_file(batches), key=itemgetter(0)):
        parts[path] = uuid.uuid4().hex
        with sink.drafts.create(parts[path]) as stream:
            _write_json_fragments(stream, ([content] for _, content in chunks))
    if parts:
        partition_ids = pa.array(
            [TaskContext.get().partitionId()] * len(parts), pa.int32()
        )
        yield pa.record_batch(
            {"path": list(parts), "task": partition_ids, "part": list(parts.values())}
        )


def _join_parts(sink: FileSink, path: str, parts: list[str]) -> None:
    def read_blocks(part: str) -> Iterator[bytes]:
        with sink.drafts.open(part) as stream:
            yield from iter(partial(stream.read, _COPY_BUFFER_BYTES), b"")

    if len(parts) > 1:
        with sink.create(path) as stream:
            _write_json_fragments(stream, map(read_blocks, parts))
    elif sink.drafts.has(parts[0]) or not sink.folder.has(
        path
    ):  # a previous task attempt may have moved the part
        sink.drafts.move(parts[0], sink.folder, path)


def _concat_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated fragments for each run of rows in a batch that share a path."""
    for batch in batches:
        fragments = batch["piece"].cast(pa.large_binary())
        offsets = np.frombuffer(
            fragments.buffers()[1], np.int64, len(fragments) + 1, fragments.offset * 8
        )
        content = np.frombuffer(fragments.buffers()[2], "S1")
        path_runs = pc.run_end_encode(batch["path"])
        start = 0
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            boundaries = offsets[start + 1 : end]
            commas = boundaries[
                (content[boundaries] == b",")
                & np.isin(content[boundaries - 1], _OPENING_BRACKETS)
            ]
            yield path, np.delete(
                content[offsets[start] : offsets[end]], commas - offsets[start]
            ).tobytes()
            start = end


def _write_json_fragments(
    stream: pa.NativeFile, segments: Iterable[Iterable[bytes]]
) -> None:
    """Write segments of complete fragments in order, dropping a segment's leading comma after an opening bracket."""
    last_byte = b""
    for segment in segments:
        for index, block in enumerate(segment):
            stream.write(
                block.removeprefix(b",")
                if index == 0 and last_byte in _OPENING_BRACKETS
                else block
            )
            last_byte = block[-1:]
