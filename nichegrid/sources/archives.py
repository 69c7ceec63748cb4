"""Read NumPy archives of regional or global monthly grids, each with its own coordinate axes.

An archive is a single compressed stream, so one task decompresses it, one chunk at a time to bound memory use. The
chunks are repartitioned while they are still compact arrays, so that the much more expensive step of exploding them
into rows runs in parallel.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy
from numpy.lib.npyio import NpzFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nichegrid import storage
from nichegrid.errors import StorageError
from nichegrid.functions.numbers import finite_or_null, is_finite
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.session import get_shuffle_partitions

VALUES_PER_CHUNK = 250_000

_DECODED_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("problem", pa.string()),
        ("months", pa.list_(pa.string())),
        ("slot", pa.int32()),
        ("ym", pa.string()),
        ("rows", pa.list_(pa.int32())),
        ("columns", pa.list_(pa.int32())),
        ("lats", pa.list_(pa.float64())),
        ("lons", pa.list_(pa.float64())),
        ("sst", pa.list_(pa.float64())),
    ]
)
_VALUES_PER_BATCH = 1_000_000
_READ_BUFFER_BYTES = 1 << 20


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``.npz`` file, or a folder of them, as ``archive_id`` (file name hash), ``path`` and ``payload``."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.npz").load(folder)
    )
    return files.selectExpr(
        "xxhash64(_metadata.file_name) AS archive_id", "path", "content AS payload"
    )


def decode_archives(
    archives: DataFrame, values_per_piece: int = VALUES_PER_CHUNK
) -> DataFrame:
    """Decode archives into error, header and chunk rows.

    If the input has a ``path`` column, archives are streamed from that path and ``payload`` is not loaded.

    - Error row: one per unreadable archive, with the error message in ``problem``.
    - Header row: one per readable archive, with its ``months`` and its ``lats`` and ``lons`` in ascending order.
    - Chunk row: one per rectangular chunk of each month, with ``slot``, ``ym``, ``rows`` and ``columns`` (indices into
      the sorted axes), the matching ``lats`` and ``lons``, and ``sst`` in row-major order.
    """
    source_col, open_source = (
        ("path", storage.open_file)
        if "path" in archives.columns
        else ("payload", io.BytesIO)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, value_count = [], 0
            for archive_id, archive in zip(
                batch["archive_id"].to_pylist(), batch[source_col]
            ):
                with open_source(archive.as_py()) as file:
                    for row in decode_archive(file, values_per_piece):
                        buffer.append({"archive_id": archive_id, **row})
                        value_count += len(row.get("sst", ()))
                        if value_count >= _VALUES_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)
                            buffer, value_count = [], 0
            yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)

    decoded = archives.select("archive_id", source_col).mapInArrow(
        decode_batches, from_arrow_schema(_DECODED_SCHEMA)
    )
    chunk_origin = F.expr("get(rows, 0)"), F.expr("get(columns, 0)")
    return decoded.repartition(
        get_shuffle_partitions(archives.sparkSession),
        "archive_id",
        "slot",
        *chunk_origin,
    )


def decode_archive(file: BinaryIO, values_per_piece: int) -> Iterator[dict]:
    """Yield the decoded rows of one archive.

    The values are read twice because corruption may only be detected by the trailing checksum. Only invalid content
    is reported as a ``problem``; I/O failures are raised so that Spark retries the task.
    """
    try:
        # Disable pickle so that loading an archive cannot execute code.
        arrays = NpzFile(_ArchiveFile(file), allow_pickle=False)
        months = arrays["months"].astype(str)
        lats = arrays["lats"].astype("float64")
        lons = arrays["lons"].astype("float64")
        _validate_sst_values(arrays, months, lats, lons)
    except (StorageError, MemoryError):
        raise
    except (
        Exception
    ) as error:  # corrupt zip, zlib and array headers each raise different exception types
        yield {"problem": f"{type(error).__name__}: {error}"}
        return
    yield {
        "months": months.tolist(),
        "lats": np.sort(lats, kind="stable"),
        "lons": np.sort(lons, kind="stable"),
    }
    rows, columns = (
        np.argsort(np.argsort(axis, kind="stable")).astype("int32")
        for axis in (lats, lons)
    )
    for slot, y, x, values in _iter_value_chunks(arrays, values_per_piece):
        chunk_axes = {
            "rows": rows[y],
            "columns": columns[x],
            "lats": lats[y],
            "lons": lons[x],
        }
        yield {
            "slot": slot,
            "ym": str(months[slot]),
            **chunk_axes,
            "sst": values.astype("float64").ravel(),
        }


class _ArchiveFile:
    """File wrapper that raises ``StorageError`` on failed reads, as the zip reader treats ``OSError`` as corruption."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.seek = file.seek
        self.seekable = file.seekable
        self.tell = file.tell

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(f"an archive could not be read: {error}") from error


@contextmanager
def _open_sst_stream(
    arrays: NpzFile,
) -> Iterator[tuple[BinaryIO, tuple[int, ...], bool, np.dtype]]:
    """Open the ``sst`` array and yield its data stream, shape, Fortran-order flag and dtype."""
    with arrays.zip.open("sst.npy") as stream:
        read_header = (
            npy.read_array_header_1_0
            if npy.read_magic(stream) == (1, 0)
            else npy.read_array_header_2_0
        )
        yield stream, *read_header(stream)


def _validate_sst_values(arrays: NpzFile, *axes: np.ndarray) -> None:
    with _open_sst_stream(arrays) as (stream, shape, _, dtype):
        if dtype.kind not in "fiu" or [axis.shape for axis in axes] != [
            (size,) for size in shape
        ]:
            raise ValueError(
                f"{dtype} values of shape {shape} do not fit axes of {[axis.shape for axis in axes]}"
            )
        if (
            sum(map(len, iter(lambda: stream.read(_READ_BUFFER_BYTES), b"")))
            < math.prod(shape) * dtype.itemsize
        ):
            raise EOFError("the values end early")


def _iter_value_chunks(
    arrays: NpzFile, chunk_size: int
) -> Iterator[tuple[int, slice, slice, np.ndarray]]:
    """Yield (month slot, row slice, column slice, values) in storage order, reading about ``chunk_size`` at a time."""
    with _open_sst_stream(arrays) as (
        stream,
        (n_months, height, width),
        fortran_order,
        dtype,
    ):

        def read_array(*shape: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(math.prod(shape) * dtype.itemsize), dtype
            ).reshape(shape)

        def split_axis(length: int, values_per_index: int) -> list[slice]:
            step = max(1, chunk_size // values_per_index)
            return [
                slice(start, min(start + step, length))
                for start in range(0, length, step)
            ]

        if not n_months * height * width:
            return
        if fortran_order:
            for x in split_axis(width, height * n_months):
                for slot, values in enumerate(
                    read_array(x.stop - x.start, height, n_months).T
                ):
                    yield slot, slice(None), x, values
        else:
            for slot in range(n_months):
                for y in split_axis(height, width):
                    yield slot, y, slice(None), read_array(y.stop - y.start, width)


def unreadable_archives(decoded: DataFrame) -> DataFrame:
    return decoded.where("problem IS NOT NULL").select("archive_id", "problem")


def get_archive_headers(decoded: DataFrame) -> DataFrame:
    """Return one row per readable archive, with ``months`` in storage order and ascending ``lats`` and ``lons``."""
    return decoded.where("months IS NOT NULL").select(
        "archive_id", "months", "lats", "lons"
    )


def get_archive_months(decoded: DataFrame) -> DataFrame:
    return get_archive_headers(decoded).selectExpr(
        "archive_id", "posexplode(months) AS (slot, ym)"
    )


def get_archive_axes(decoded: DataFrame) -> DataFrame:
    """Return one row per archive, ``axis`` ('lat' or 'lon') and index ``idx``, with its ``coord``."""
    axes = get_archive_headers(decoded).selectExpr(
        "archive_id", "explode(map('lat', lats, 'lon', lons)) AS (axis, points)"
    )
    return axes.selectExpr("archive_id", "axis", "posexplode(points) AS (idx, coord)")


def get_archive_values(decoded: DataFrame) -> DataFrame:
    """Return one row per archive, month and grid point. ``sst`` is null where the value is missing or non-finite."""
    exploded = decoded.selectExpr("*", "posexplode(sst) AS (pos, value)")
    grid_points = exploded.selectExpr(
        "*", "int(pos DIV size(lons)) AS y", "pos % size(lons) AS x"
    ).selectExpr(
        "archive_id",
        "slot",
        "rows[y] AS yi",
        "columns[x] AS xi",
        "ym",
        "lats[y] AS lat",
        "lons[x] AS lon",
        "value AS sst",
    )
    return grid_points.withColumn("sst", finite_or_null("sst"))


def month_axes(headers: DataFrame) -> DataFrame:
    """Return the distinct axis coordinates of each month ``ym`` in the output of ``get_archive_headers``.

    Each month has one row per finite ``lat``, one per finite ``lon`` and a placeholder row in which both are null.
    """
    months = headers.selectExpr("explode(months) AS ym", "lats", "lons")
    points = months.selectExpr(
        "ym",
        "size(lats) AS height",
        "posexplode(concat(array(NULL), lats, lons)) AS (pos, at)",
    )
    finite = points.withColumn("at", finite_or_null("at") + 0.0)
    return finite.selectExpr(
        "ym", "if(pos <= height, at, NULL) AS lat", "if(pos > height, at, NULL) AS lon"
    ).distinct()


def compute_archive_means(decoded: DataFrame, headers: DataFrame) -> DataFrame:
    """Average the finite ``sst`` values per ``ym`` and finite ``lat`` and ``lon``, giving null if there are none.

    Coordinates of -0.0 are normalized to 0.0. A month is aggregated only if ``headers`` (from ``get_archive_headers``)
    shows that it may have duplicate grid points. All other months skip the shuffle.
    """
    dup_checks = (
        f"size(array_distinct(transform({axis}, at -> at + 0D))) < size({axis})"
        for axis in ("lats", "lons")
    )
    flagged = headers.selectExpr("months", f"{' OR '.join(dup_checks)} AS repeats")
    months = flagged.selectExpr("explode(months) AS ym", "repeats")
    dup_months = materialize_with_broadcast_hint(
        months.groupBy("ym")
        .agg(F.expr("count(*) > 1 OR bool_or(repeats) AS shared"))
        .where("shared")
    )

    def select_cells(how: str) -> DataFrame:
        values = get_archive_values(lookup(decoded, dup_months, ["ym"], how)).where(
            is_finite("lat") & is_finite("lon")
        )
        return values.selectExpr("ym", "lat + 0D AS lat", "lon + 0D AS lon", "sst")

    averaged = (
        select_cells("left_semi")
        .groupBy("ym", "lat", "lon")
        .agg(F.expr("avg(sst) AS sst"))
    )
    return select_cells("left_anti").union(averaged.hint("rebalance", "ym"))
