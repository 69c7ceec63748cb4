"""Token alignment between two tokenizers, A and B, over the same texts, for cross-tokenizer distillation.

A *group* is a minimal byte span that starts and ends on token boundaries of both tokenizers. A *link* connects an A
token and a B token whose byte ranges overlap. A *pair* is a link's two token ids, packed as ``a_id << 32 | b_id``.
Texts are aligned within their partitions; only pair counts, pre-aggregated per task, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.llm.byte_tokens import ByteTokenizer, JointEncoder, TokenBatch
from nichegrid.llm.models.intervals import coalesce
from nichegrid.llm.tables import stored, with_struct_fields
from nichegrid.llm.words import joined, map_texts
from nichegrid.operators.joins import lookup

# Columns that ``align_documents`` can add, with their types. Token positions are zero-based within each text.
OUTPUT_TYPES = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "bigint"),
    **dict.fromkeys(["a_ids", "b_ids"], "array<int>"),
    **dict.fromkeys(
        ["group_a_sizes", "group_b_sizes"], "array<int>"
    ),  # token count per group for each tokenizer
    **dict.fromkeys(
        ["link_a", "link_b"], "array<int>"
    ),  # positions of each link's two tokens
    "groups": "string",  # token ids by group, e.g. 'a1,a2|b1;a3|b2,b3'
    "pairs": "array<bigint>",  # distinct pairs in ascending order
    "times": "array<int>",  # link count for each pair
}

# Broadcast the counts for up to this many pairs (17 bytes each). Larger tables use a join, with identical results.
MAX_BROADCAST_PAIRS = 4_000_000

# Intermediate arrays take about 100 times the memory of the input text.
_CHUNK_BYTES = 512 << 10
_SEPARATORS = (",", "|", ";", "")
_SUPPORT_SCHEMA = "n_best bigint, count_sum bigint"


def align_documents(
    docs: DataFrame,
    a: ByteTokenizer,
    b: ByteTokenizer,
    outputs: Sequence[str] = tuple(OUTPUT_TYPES),
) -> DataFrame:
    """Align both tokenizations of each ``text``, prefixed with a space, computing and adding only the given ``outputs``.

    A text that is null, empty or not tokenized losslessly by both tokenizers has no tokens: its counts are 0 and its
    arrays and ``groups`` are empty. Texts are never truncated. Rows are aligned independently, so duplicates get the
    same result and empty input produces empty output. Existing columns with an output's name are overwritten.
    """
    aligner = _Aligner(a, b)

    def align_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        alignment = _Alignment(aligner, *aligner.encoder.encode(texts))
        return {name: getattr(alignment, name) for name in outputs}

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_struct_fields(docs, map_texts(align_batch, schema, _CHUNK_BYTES))


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return a materialized table of each linked ``a_id`` and ``b_id`` with the number of ``documents`` that link them.

    ``is_best`` flags the pairs with the highest document count for their A id, which map one vocabulary to the other.
    Every row of ``aligned_df`` counts as a document, including duplicates. Empty input produces empty output.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                pc.value_counts(batch["pairs"].flatten()).flatten(),
                names=["pair", "documents"],
            )

    partial_counts_df = aligned_df.select("pairs").mapInArrow(
        count_batch_pairs, "pair bigint, documents bigint"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(
        F.sum("documents").alias("documents")
    )
    unpacked_df = counts_df.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        f"int(pair % {2**32}) AS b_id",
        "documents",
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    is_best = F.col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    return stored(unpacked_df.withColumn("is_best", is_best), "pairs")


def add_link_support(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_best``, the number of a row's links whose pair ``is_best``, and ``count_sum``, the sum of its links' counts.

    ``aligned_df`` must have ``pairs`` and ``times``. Pairs missing from ``counts_df`` contribute 0, so the counts can
    come from another corpus. All rows are kept regardless of id, and existing result columns are overwritten.
    """
    if counts_df.count() <= max_broadcast:
        return with_struct_fields(aligned_df, _lookup_link_support(counts_df))
    nested_df = aligned_df.drop("n_best", "count_sum").select(
        F.struct("*").alias("doc")
    )
    # Ids may be null or duplicated, so add a surrogate key and materialize the rows to keep it stable.
    keyed_df = stored(
        nested_df.withColumn("row", F.monotonically_increasing_id()), "aligned"
    )
    exploded_df = keyed_df.select(
        "row", F.inline(F.arrays_zip("doc.pairs", "doc.times")).alias("pair", "times")
    )
    support_df = (
        lookup(exploded_df, counts_df, ["pair"])
        .groupBy("row")
        .agg(
            F.expr("sum(if(is_best, times, 0)) AS n_best"),
            F.expr("sum(times * documents) AS count_sum"),
        )
    )
    result_cols = ["n_best", "count_sum"]
    return (
        keyed_df.join(support_df, "row", "left")
        .fillna(0, result_cols)
        .select("doc.*", *result_cols)
    )


def _lookup_link_support(counts_df: DataFrame) -> Column:
    table = counts_df.select("pair", "is_best", "documents").toArrow().sort_by("pair")
    sentinel_row = (np.iinfo(np.int64).max, False, 0)
    columns = [
        np.append(column.to_numpy(), sentinel)
        for column, sentinel in zip(table.columns, sentinel_row, strict=True)
    ]
    broadcast_counts = counts_df.sparkSession.sparkContext.broadcast(columns)

    def compute_support(pairs: pa.Array, link_counts: pa.Array) -> pa.Array:
        (pair_keys, *value_columns), encoded_pairs = (
            broadcast_counts.value,
            pairs.flatten().dictionary_encode(),
        )
        distinct_pairs = encoded_pairs.dictionary.to_numpy()
        offsets = np.append(0, np.cumsum(pairs.value_lengths()))
        positions = np.searchsorted(pair_keys, distinct_pairs)
        sums = []
        for values in value_columns:
            weighted = (values[positions] * (pair_keys[positions] == distinct_pairs))[
                encoded_pairs.indices
            ] * link_counts.flatten().to_numpy()
            sums.append(
                np.add.reduceat(np.append(weighted, 0), offsets[:-1])
                * (np.diff(offsets) > 0)
            )
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return F.arrow_udf(compute_support, _SUPPORT_SCHEMA)("pairs", "times")


class _Aligner:
    """Per-task state that is reused across chunks of texts."""

    def __init__(self, a: ByteTokenizer, b: ByteTokenizer) -> None:
        self._sides = (a, b)
        self.encoder = JointEncoder(a, b)

    @cached_property
    def id_bits(self) -> int:
        return max(len(tokenizer.spellings) for tokenizer in self._sides).bit_length()

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, suffixed with each separator."""
        return pa.array(
            (
                f"{token_id}{sep}"
                for token_id in range(2**self.id_bits)
                for sep in _SEPARATORS
            ),
            pa.string(),
        )


class _Alignment:
    """Alignment result for a chunk of texts, with one attribute per key of ``OUTPUT_TYPES``."""

    def __init__(self, aligner: _Aligner, a: TokenBatch, b: TokenBatch) -> None:
        self._aligner = aligner
        self._a = a
        self._b = b
        self._found = coalesce(a.ranges(), b.ranges())
        self._group_bounds = np.searchsorted(self._found.a_bounds, a.bounds)
        self._link_bounds = np.searchsorted(self._found.link_a, a.bounds)
        self.n_a = np.diff(a.bounds)
        self.n_b = np.diff(b.bounds)
        self.n_groups, self.n_links = np.diff(self._group_bounds), np.diff(
            self._link_bounds
        )
        self.a_ids = _to_list_array(a.bounds, a.ids)
        self.b_ids = _to_list_array(b.bounds, b.ids)

    @property
    def group_a_sizes(self) -> pa.Array:
        return _to_list_array(self._group_bounds, np.diff(self._found.a_bounds))

    @property
    def group_b_sizes(self) -> pa.Array:
        return _to_list_array(self._group_bounds, np.diff(self._found.b_bounds))

    @property
    def link_a(self) -> pa.Array:
        return _to_list_array(
            self._link_bounds,
            self._found.link_a - np.repeat(self._a.bounds[:-1], self.n_links),
        )

    @property
    def link_b(self) -> pa.Array:
        return _to_list_array(
            self._link_bounds,
            self._found.link_b - np.repeat(self._b.bounds[:-1], self.n_links),
        )

    @property
    def groups(self) -> pa.Array:
        a_bounds = self._found.a_bounds
        b_bounds = self._found.b_bounds
        run_lengths = np.column_stack([np.diff(a_bounds), np.diff(b_bounds)]).ravel()
        is_a = np.repeat(np.tile([True, False], len(run_lengths) // 2), run_lengths)
        token_ids = np.empty(len(is_a), np.intc)
        offsets = self._a.bounds + self._b.bounds
        token_ids[is_a], token_ids[~is_a] = self._a.ids, self._b.ids
        sep_indices = np.zeros(len(token_ids), np.intc)
        sep_indices[a_bounds[1:] + b_bounds[:-1] - 1] = _SEPARATORS.index("|")
        sep_indices[a_bounds[1:] + b_bounds[1:] - 1] = _SEPARATORS.index(";")
        sep_indices[offsets[offsets > 0] - 1] = _SEPARATORS.index("")
        return joined(
            self._aligner.numerals.take(token_ids * len(_SEPARATORS) + sep_indices),
            offsets,
        )

    @property
    def pairs(self) -> pa.Array:
        return self._tally[0]

    @property
    def times(self) -> pa.Array:
        return self._tally[1]

    @cached_property
    def _tally(self) -> tuple[pa.Array, pa.Array]:
        bits = self._aligner.id_bits
        text_indices = np.arange(len(self.n_links) + 1)
        key_prefixes = (
            np.repeat(text_indices[:-1] << bits, self.n_links)
            | self._a.ids[self._found.link_a]
        ) << bits
        keys, link_counts = np.unique(
            key_prefixes | self._b.ids[self._found.link_b], return_counts=True
        )
        a_ids = (keys >> bits) & (2**bits - 1)
        b_ids = keys & (2**bits - 1)
        pairs = a_ids << 32 | b_ids
        offsets = np.searchsorted(keys, text_indices << 2 * bits)
        return _to_list_array(offsets, pairs, np.int64), _to_list_array(
            offsets, link_counts
        )


def _to_list_array(
    offsets: np.ndarray, values: np.ndarray, dtype: type = np.int32
) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(dtype, copy=False)
    )
