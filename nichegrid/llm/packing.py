"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

The histogram of rounded chunk lengths has a few hundred rows regardless of corpus size. Column generation turns it
into packing patterns, and the chunks of each length are ranked and assigned to the slots of those patterns in order.
A document is split only if it is longer than a sequence, or if even the best patterns would leave too much padding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from nichegrid.functions.numbers import array_literal
from nichegrid.llm.models.cutting_stock import (
    Pattern,
    solve_cutting_stock,
    plan_gap_splits,
)
from nichegrid.llm.tables import stored, uniform
from nichegrid.llm.tokenizing import ID_DTYPE, TextEncoder
from nichegrid.llm.words import iter_text_chunks
from nichegrid.operators.ranking import with_running_total

_CHUNK_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)
_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ("size", "first_rank", "end_rank", "first_sequence", "per_sequence"), pa.int64()
    )
)
_MIN_STRIPES = 256
_CHUNKS_PER_STRIPE = 500_000
_MAX_SPLIT_ROUNDS = 4

# Lengths up to this value are not rounded. Above it, the rounding step doubles each time the length doubles.
_EXACT_LENGTHS = 128

# The solver stops once it is provably within one sequence, or this fraction of all sequences, of the optimum.
_PLANNING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens.

    For planning, lengths are rounded up in steps of at most ``grain``. Shorter chunks use finer steps, so that no chunk
    wastes more than 1/64 of its length. If the patterns leave more than the fraction ``max_gaps`` of total capacity
    unused, some chunks are split to fill the gaps. Set it to 1 to never split a document that fits in a sequence.
    """

    capacity: int = 2048
    grain: int = 8
    max_gaps: float = 0.005

    def __post_init__(self) -> None:
        if self.grain.bit_count() != 1 or self.capacity % self.grain:
            raise ValueError("grain must be a power of two that divides capacity")

    def step(self, length: int) -> int:
        """Return the rounding step for ``length``."""
        return min(1 << (length // _EXACT_LENGTHS).bit_length(), self.grain)

    def size(self) -> Column:
        """Return a chunk's ``length`` rounded up to a multiple of its step."""
        bounds = (_EXACT_LENGTHS << shift for shift in range(self.grain.bit_length()))
        cases = " ".join(
            f"WHEN length < {bound} THEN {self.step(bound - 1)}" for bound in bounds
        )
        return F.expr(f"length + pmod(-length, CASE {cases} ELSE {self.grain} END)")

    def plan(self, chunks: DataFrame) -> list[Pattern]:
        histogram = dict(chunks.groupBy(self.size().alias("size")).count().collect())
        if not histogram.keys() <= set(range(1, self.capacity + 1)):
            raise ValueError(
                f"every piece must have a length from 1 to {self.capacity}"
            )
        return _plan_patterns(tuple(sorted(histogram.items())), self.capacity)


@lru_cache(maxsize=1)
def _plan_patterns(
    histogram: tuple[tuple[int, int], ...], capacity: int
) -> list[Pattern]:
    """Solve for the packing patterns. Cached because chunking and packing plan the same histogram back to back."""
    min_bins = sum(size * count for size, count in histogram) / capacity
    return solve_cutting_stock(
        dict(histogram), capacity, spare_bins=max(1, _PLANNING_TOLERANCE * min_bins)
    )


def chunk_documents(
    docs: DataFrame, encoder: TextEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text`` and split it into chunks that can be packed into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids``
    (32-bit little-endian) and a ``chunk`` number that forms a unique key with ``start``. A null or empty text gives one
    chunk containing the end-of-text id. Each row is treated as a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    id_bytes = ID_DTYPE.itemsize
    capacity = config.capacity

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            rows = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                for start in range(0, len(ids) // id_bytes, capacity):
                    chunk = ids[start * id_bytes : (start + capacity) * id_bytes]
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(chunk) // id_bytes,
                            len(ids) // id_bytes,
                            chunk,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHUNK_TYPE))

    chunks = docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_and_split, from_arrow_type(_CHUNK_TYPE)
    )
    return split_chunks_to_fit(
        stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "tokens"),
        config,
    )


def split_chunks_to_fit(chunks: DataFrame, config: PackingConfig) -> DataFrame:
    """Split some chunks while the patterns leave too much padding, e.g. when a third of them have the same length."""
    for attempt in range(_MAX_SPLIT_ROUNDS):
        if not (
            splits := plan_gap_splits(
                config.plan(chunks), config.capacity, config.max_gaps
            )
        ):
            break
        gaps, fractions = zip(
            *(splits.get(size, (0, 0)) for size in range(config.capacity + 1)),
            strict=True,
        )
        step = array_literal((gap - gap % config.step(gap) for gap in gaps), "bigint")[
            config.size()
        ]
        fraction = array_literal(fractions, "double")[config.size()]
        should_split = uniform(f"cut {attempt}", "doc_id", "start") < fraction
        chunks = _split_chunks(
            chunks, F.when(should_split, step).otherwise(F.col("length"))
        )
    return chunks


def _split_chunks(chunks: DataFrame, step: Column) -> DataFrame:
    slices = chunks.withColumn("step", step).selectExpr(
        "*", "explode(sequence(0L, length - 1, step)) AS skip"
    )
    ids = F.expr(
        f"substring(ids, int({ID_DTYPE.itemsize} * skip + 1), int({ID_DTYPE.itemsize} * step))"
    )
    updated_cols = {
        "start": F.expr("start + skip"),
        "length": F.expr("least(step, length - skip)"),
        "ids": ids,
    }
    return slices.withColumns(updated_cols).select(chunks.columns)


def pack_chunks(
    chunks: DataFrame,
    config: PackingConfig = PackingConfig(),
    n_stripes: int | None = None,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    ``chunks`` is the output of ``chunk_documents``. Only ``doc_id``, ``chunk``, ``start`` and ``length`` are required;
    other columns are passed through and shuffled once, unless they share a name with an output column. Chunks of the
    same length are ranked in ``n_stripes`` hash buckets, so a very common length is not sorted by a single task. The
    default grows with the number of chunks. Empty input gives an empty result.
    """
    plan = config.plan(chunks)
    n_chunks = sum(pattern.bins * sum(pattern.slots.values()) for pattern in plan)
    n_stripes = n_stripes or max(_MIN_STRIPES, int(n_chunks) // _CHUNKS_PER_STRIPE)
    join_keys = ["chunk", "start"]
    sort_keys = ["lot", "length", "chunk", "start"]
    sized = chunks.select(
        *join_keys,
        "length",
        F.xxhash64("doc_id", "start").alias("lot"),
        config.size().alias("size"),
    )
    assignments = (
        with_running_total(
            sized, ["size"], F.pmod("lot", F.lit(n_stripes)), sort_keys, weight="1"
        )
        .join(F.broadcast(_build_slot_table(chunks.sparkSession, plan)), "size")
        .where("before >= first_rank AND before < end_rank")
        .select(
            *sort_keys,
            F.expr(
                "first_sequence + (before - first_rank) div per_sequence AS sequence_id"
            ),
        )
        .withColumn(
            "offset",
            F.sum("length").over(Window.partitionBy("sequence_id").orderBy(sort_keys))
            - F.col("length"),
        )
        .select(*join_keys, "sequence_id", "offset")
    )
    payload = chunks.drop("sequence_id", "offset").select(
        *join_keys, F.struct("*").alias("piece")
    )
    # A shuffle hash join built on the narrow side avoids sorting the rows that hold the token ids.
    return (
        payload.join(assignments.hint("shuffle_hash"), join_keys)
        .select("piece.*", "sequence_id", "offset")
        .drop("chunk")
    )


def _build_slot_table(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Map each size in each pattern to the rank range that fills its slots. The number of sizes bounds the row count."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for pattern in plan:
        for size, count in pattern.slots.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + count * pattern.bins,
                    next_sequence,
                    count,
                )
            )
            next_rank[size] += count * pattern.bins
        next_sequence += pattern.bins
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, _SLOT_TYPE)))


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Run ``chunk_documents`` followed by ``pack_chunks``, keeping the token ids."""
    return pack_chunks(chunk_documents(docs, encoder, config), config)


def assemble_sequences(
    packed: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``ids``, ``n_tokens`` before padding, and its chunks' ``doc_ids`` and ``offsets``.

    A sequence is padded to the full capacity unless its length is already a power of two.
    """
    pad_literal = f"X'{pad_id.to_bytes(ID_DTYPE.itemsize, 'little').hex()}'"
    padded_length = f"int(if(bit_count(n_tokens) = 1, n_tokens, {config.capacity}))"
    concatenated_ids = "aggregate(pieces, X'', (so_far, piece) -> so_far || piece.ids)"
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks, F.expr("sum(length) AS n_tokens"))
        .selectExpr(
            "sequence_id",
            f"rpad({concatenated_ids}, {ID_DTYPE.itemsize} * {padded_length}, {pad_literal}) AS ids",
            "n_tokens",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
