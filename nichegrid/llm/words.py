"""Tokenize texts into word arrays within a task, a few megabytes at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are roughly 20x the size of the input text, so batches are processed in chunks of about this size.
CHUNK_BYTES = 4 << 20

_HASH_CHAIN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes``. A single text is never split, regardless of its length."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def map_texts(
    func: Callable[[pa.Array], Mapping[str, Any]],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` and return a struct column of ``fields``.

    Null texts are passed to ``func`` as empty strings.
    """
    schema = DataType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                values = func(texts[chunk].fill_null(""))
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)("text")


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its ``len(values) + 1`` zero-based offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(
    data: bytes | np.ndarray | pa.Buffer, end_offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Split ``data`` at ``end_offsets`` into a large string or large binary array."""
    return pa.Array.from_buffers(
        kind,
        len(end_offsets),
        [None, pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(data)],
    )


def joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive offsets in ``bounds``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(bounds, values), pa.scalar("", values.type)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded tokens of a batch of texts.

    Computations that depend only on a token's string value run on the vocabulary, ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray  # index into ``distinct`` for each token
    counts: np.ndarray  # number of tokens in each text

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        counts = pc.list_value_length(tokens).fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def bounds(self) -> np.ndarray:
        """The offset of each text's first token, followed by the end offset of the last text."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-token values into one value per text. Texts without tokens get 0."""
        totals = np.zeros(len(self.counts))
        has_tokens = self.counts > 0
        totals[has_tokens] = reducer.reduceat(
            values, self.bounds[:-1][has_tokens], dtype=np.float64
        )
        return totals

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.distinct)[self.codes]

    def ngrams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram hashes and the n-gram count per text.

        A non-empty text with fewer than ``n`` tokens counts as a single n-gram.
        """
        remaining = np.repeat(self.bounds[1:], self.counts) - np.arange(len(hashes))
        ngram_hashes = hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= _HASH_CHAIN_MULTIPLIER
            ngram_hashes[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        is_start = remaining >= np.repeat(np.minimum(self.counts, n), self.counts)
        return ngram_hashes[is_start], np.maximum(self.counts - n + 1, self.counts > 0)
