"""Assemble PNG files from horizontal bands that are compressed in separate tasks."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.sinks.files import file_sink, for_each_file

# PNG and zlib format constants.
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_RGBA_8_BIT = bytes([8, 6, 0, 0, 0])
_ZLIB_HEADER = b"\x78\x01"
_LAST_DEFLATE_BLOCK = b"\x03\x00"
_ADLER_MODULUS = 65521

BAND_SCHEMA = "deflated binary, checksum bigint, raw_size bigint"


def compress_band(rgba: np.ndarray, level: int = 1) -> dict[str, bytes | int]:
    """Compress a band of pixel rows into raw deflate blocks that can be concatenated with the next band's."""
    scanlines = np.pad(
        rgba.reshape(len(rgba), -1), ((0, 0), (1, 0))
    )  # prepend filter type 0 (none) to each row
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(scanlines) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return {
        "deflated": deflated,
        "checksum": zlib.adler32(scanlines),
        "raw_size": scanlines.size,
    }


def write_images(bands: DataFrame, folder: str, width: int, height: int) -> None:
    """Write ``<tile>.png`` from each ``tile``'s compressed bands. The data per tile is bounded by the image size."""
    images = bands.groupBy("tile").agg(
        F.expr("sort_array(collect_list(struct(band, deflated, checksum, raw_size)))")
    )
    with file_sink(bands.sparkSession, folder) as sink:

        def write_tile(tile: str, tile_bands: list[dict]) -> None:
            with sink.create(f"{tile}.png") as stream:
                stream.write(PNG_SIGNATURE)
                for tag, data in _iter_png_chunks(tile_bands, width, height):
                    stream.write(
                        len(data).to_bytes(4)
                        + tag
                        + data
                        + zlib.crc32(data, zlib.crc32(tag)).to_bytes(4)
                    )

        for_each_file(images, write_tile)


def _iter_png_chunks(
    bands: Iterable[Mapping], width: int, height: int
) -> Iterator[tuple[bytes, bytes]]:
    yield b"IHDR", width.to_bytes(4) + height.to_bytes(4) + _RGBA_8_BIT
    yield b"IDAT", _ZLIB_HEADER
    high, low = (
        0,
        1,
    )  # Adler-32 sums for the full stream, combined from the per-band checksums
    for band in bands:
        yield b"IDAT", band["deflated"]
        band_high, band_low = divmod(band["checksum"], 1 << 16)
        high = (high + band_high + band["raw_size"] * (low - 1)) % _ADLER_MODULUS
        low = (low + band_low - 1) % _ADLER_MODULUS
    yield b"IDAT", _LAST_DEFLATE_BLOCK + high.to_bytes(2) + low.to_bytes(2)
    yield b"IEND", b""


def decode_image(content: bytes) -> np.ndarray:
    """Decode an unfiltered 8-bit RGBA PNG, as written by this module, into an array of shape (height, width, 4)."""
    if not content.startswith(PNG_SIGNATURE) or content[24:29] != _RGBA_8_BIT:
        raise ValueError("not an 8-bit RGBA PNG")
    width, height = struct.unpack_from(">II", content, 16)
    idat_chunks, offset = [], len(PNG_SIGNATURE)
    while offset < len(content):
        size, tag = struct.unpack_from(">I4s", content, offset)
        if tag == b"IDAT":
            idat_chunks.append(content[offset + 8 : offset + 8 + size])
        offset += size + 12
    raw = zlib.decompress(b"".join(idat_chunks), bufsize=height * (1 + 4 * width))
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    if scanlines[:, 0].any():
        raise ValueError("the image has filtered rows")
    return scanlines[:, 1:].reshape(height, width, 4)
