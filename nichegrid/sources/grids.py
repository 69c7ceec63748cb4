"""List daily temperature grid files and decode them into rectangular blocks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nichegrid.errors import NicheGridError
from nichegrid.functions.geo import wrap_longitude
from nichegrid.functions.numbers import finite_or_null

IS_SURFACE = "zlev IS NULL OR zlev = 0"
HAS_VALID_SHAPE = "size(sst) = bigint(size(lat)) * size(lon)"

# Decodes file bytes into (latitudes, longitudes, values). The last two axes of the values are latitude and longitude.
GridDecoder = Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


def extract_folder_month(file_key: str = "file_key") -> Column:
    """Extract the month from a key under ``daily/YYYYMM/``, or null for any other key."""
    month = f"concat(substring({file_key}, 7, 4), '-', substring({file_key}, 11, 2))"
    return F.expr(f"if({file_key} RLIKE '^daily/[0-9]{{6}}/', {month}, NULL)")


def extract_file_date(file_key: str = "file_key") -> Column:
    """Extract the ``YYYYMMDD`` date from a file name, or null if there is none."""
    digits = f"regexp_extract(substring_index({file_key}, '/', -1), '(?<![0-9])[0-9]{{8}}(?![0-9])', 0)"
    return F.expr(
        f"try_cast(regexp_replace({digits}, '(....)(..)(..)', '$1-$2-$3') AS date)"
    )


def filter_grid_files(listing: DataFrame) -> DataFrame:
    """Filter a file listing to ``.nc`` grid files and add their folder's month ``ym``."""
    return listing.where("endswith(file_key, '.nc')").select(
        "file_key", extract_folder_month().alias("ym")
    )


def filter_surface_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the sea surface blocks with a valid shape and add their folder's month ``ym``."""
    return blocks.where(f"({IS_SURFACE}) AND {HAS_VALID_SHAPE}").withColumn(
        "ym", extract_folder_month()
    )


def damaged_blocks(blocks: DataFrame) -> DataFrame:
    """Return the blocks whose number of readings does not match the size of their axes."""
    return blocks.where(f"NOT ({HAS_VALID_SHAPE})").selectExpr(
        "block_id",
        "file_key",
        "bigint(size(lat)) * size(lon) AS expected",
        "size(sst) AS found",
    )


def explode_block_readings(blocks: DataFrame, *carry_cols: str) -> DataFrame:
    """Explode blocks into rows of ``pos``, ``lat``, ``lon`` (-180 to 180) and ``sst`` (null unless finite)."""
    exploded = blocks.selectExpr(
        *carry_cols, "lat", "lon", "posexplode(sst) AS (pos, reading)"
    )
    return exploded.select(
        *carry_cols,
        "pos",
        F.expr("double(lat[int(pos DIV size(lon))]) AS lat"),
        wrap_longitude("lon[pos % size(lon)]").alias("lon"),
        finite_or_null("reading").alias("sst"),
    )


def decode_npz(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a daily grid from a NumPy archive of ``lat``, ``lon`` and ``sst``."""
    with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
        return arrays["lat"], arrays["lon"], arrays["sst"]


def decode_netcdf(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a daily grid from NetCDF. Requires the optional ``netCDF4`` package on the executors."""
    try:
        import netCDF4
    except ImportError as error:
        raise NicheGridError(
            "decoding NetCDF needs the netCDF4 package on every executor"
        ) from error
    with netCDF4.Dataset("grid.nc", memory=content) as dataset:
        lat, lon, sst = (
            np.ma.filled(dataset[name][:].astype("float32"), np.nan)
            for name in ("lat", "lon", "sst")
        )
    return lat, lon, sst


def read_grid_files(spark: SparkSession, root: str) -> DataFrame:
    """Read files under ``<root>/daily`` as ``file_key``, ``modified_at`` and ``content`` (loaded only if selected)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{root}/daily")
    )
    return files.selectExpr(
        "substring_index(path, '/', -3) AS file_key",
        "modificationTime AS modified_at",
        "content",
    )


def decode_grid_files(
    files: DataFrame, decoder: GridDecoder = decode_netcdf, block_size: int = 128
) -> DataFrame:
    """Decode each grid file and split its surface level into blocks.

    A file that cannot be decoded produces one row with the error message in ``problem``.
    """
    array_type = pa.list_(pa.float32())
    schema = pa.schema(
        {
            "file_key": pa.string(),
            "lat": array_type,
            "lon": array_type,
            "sst": array_type,
            "problem": pa.string(),
        }
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(batch["file_key"].to_pylist(), batch["content"]):
                try:
                    lat, lon, sst = (
                        np.asarray(array, "float32")
                        for array in decoder(content.as_py())
                    )
                    surface = _extract_first_level(sst, (lat.size, lon.size))
                except (NicheGridError, MemoryError):
                    raise
                except Exception as error:
                    error_message = f"{type(error).__name__}: {error}"
                    yield pa.RecordBatch.from_pylist(
                        [{"file_key": key, "problem": error_message}], schema
                    )
                    continue
                for y in range(0, lat.size, block_size):
                    rows = slice(y, y + block_size)
                    col_slices = [
                        slice(x, x + block_size) for x in range(0, lon.size, block_size)
                    ]
                    blocks = [
                        (key, lat[rows], lon[cols], surface[rows, cols].ravel(), None)
                        for cols in col_slices
                    ]
                    yield pa.record_batch(list(zip(*blocks)), schema=schema)

    grids = files.where("endswith(file_key, '.nc')").select("file_key", "content")
    return grids.mapInArrow(decode_batches, from_arrow_schema(schema)).selectExpr(
        "xxhash64(file_key, lat, lon) AS block_id",
        "file_key",
        "0 AS zlev",
        "lat",
        "lon",
        "sst",
        "problem",
    )


def _extract_first_level(values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    if values.shape[-2:] != shape:
        raise ValueError(f"values of shape {values.shape} do not fit axes of {shape}")
    return values.reshape(-1, *shape)[0]
