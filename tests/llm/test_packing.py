"""Tests for sequence packing: the linear program checked against known optima, and lossless token ID round trips."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nichegrid.llm.models.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    solve_relaxation,
)
from nichegrid.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from nichegrid.llm.queries import load_word_encoder
from nichegrid.llm.tokenizing import TextEncoder
from tests.builders import frame, rows, force_many_partitions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

SEGMENT_SCHEMA = "doc_id bigint, chunk bigint, start bigint, length bigint"


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "word_level"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, word_level):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "it 's it's a\x01b \x01 \u0301e ΟΔΟΣ x<|endoftext|>y \u2003 12,5"
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    encoded = TextEncoder(get_tokenizer_path(name), 1, word_level).encode(
        pa.array(texts)
    )
    assert list(map(ids_of, encoded)) == [[*encoding.ids, 1] for encoding in expected]


def test_word_level_tokenization_is_exact_for_arbitrary_characters():
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = load_word_encoder()
    edge_case_fragments = [
        *"aZstÉİΣß中각'.,!#<|>7 \n\u0301\u0338\u00a0\u1100\u1161\u212a",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(edge_case_fragments, k=rng.randrange(12)))
        for _ in range(5000)
    ]
    texts += [
        " ".join(f"A{chr(code)}, {chr(code)}" for code in range(start, start + 256))
        for start in range(0, 0xD800, 256)
    ]
    for batch in (texts, [""], []):
        expected = [
            [*encoding.ids, 1]
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(batch, pa.string())))) == expected
        )


def test_knapsack_finds_best_pattern_for_each_size():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.2, -0.1, 0.5, 0.62])
    feasible = [
        counts
        for counts in itertools.product(range(7), repeat=4)
        if sizes @ counts <= 20
    ]
    best_values = [
        max(prices @ counts for counts in feasible if counts[item]) for item in range(4)
    ]
    assert find_best_patterns(sizes, prices, 20) @ prices == pytest.approx(best_values)


def test_linear_program_reaches_known_optimum():
    histogram = {14: 211, 31: 395, 36: 610, 45: 97}
    _, bin_counts = solve_relaxation(
        np.array(list(histogram)), np.array(list(histogram.values())), 100
    )
    assert bin_counts.sum() == pytest.approx(452.25, abs=0.05)
    assert sum(pattern.bins for pattern in solve_cutting_stock(histogram, 100)) == 453


def test_cutting_stock_outperforms_greedy_packing_at_scale():
    # On this input, first-fit decreasing needs 11 bins for every 9 in the optimal solution.
    histogram = {
        size: count * 10**9 for size, count in {51: 6, 27: 6, 26: 6, 23: 12}.items()
    }
    assert (
        sum(pattern.bins for pattern in solve_cutting_stock(histogram, 100))
        == 9 * 10**9
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 500)))
def test_packing_plan_has_exactly_one_slot_per_item(histogram):
    slots = Counter()
    for pattern in solve_cutting_stock(histogram, 32):
        assert 0 < sum(size * count for size, count in pattern.slots.items()) <= 32
        slots.update(
            {size: count * pattern.bins for size, count in pattern.slots.items()}
        )
    assert slots == histogram


def test_edge_case_documents_round_trip_through_packing(spark):
    packed_df = pack_documents(
        make_edge_case_documents(spark, "length", "offset", "ids"),
        load_word_encoder(),
        PackingConfig(256),
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, PackingConfig(256), pad_id=7).collect()
    }
    actual = [
        (
            segment.doc_id,
            segment.start,
            ids_of(sequences[segment.sequence_id].ids)[segment.offset :][
                : segment.length
            ],
        )
        for segment in packed_df.collect()
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        assert ids_of(sequence.ids)[sequence.n_tokens :] == [7] * padding


def test_sequences_are_contiguous_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    segments_df = frame(
        spark,
        SEGMENT_SCHEMA,
        [(doc_id, doc_id, 0, rng.randint(1, 1500)) for doc_id in range(3000)],
    )
    with force_many_partitions(spark):
        packed_df = pack_chunks(
            with_conflicting_columns(segments_df, "size", "piece", "offset")
        )
        actual = rows(packed_df.select("sequence_id", "offset", "length", "doc_id"))
    sequence_lengths = Counter()
    for sequence_id, offset, length, _ in actual:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
    assert (
        rows(
            pack_chunks(segments_df.repartition(5)).select(
                "sequence_id", "offset", "length", "doc_id"
            )
        )
        == actual
    )


@pytest.mark.parametrize(
    "sequences",
    [PackingConfig(), PackingConfig(100, grain=1), PackingConfig(8192, grain=32)],
    ids=str,
)
def test_rounding_overhead_is_at_most_one_64th_of_length(spark, sequences):
    lengths_df = spark.range(1, sequences.capacity + 1).toDF("length")
    for length, size in lengths_df.select(
        "length", sequences.size().alias("size")
    ).collect():
        assert (
            length
            <= size
            <= min(length * 65 / 64, length + sequences.grain - 1, sequences.capacity)
        )


def test_empty_and_short_documents_are_packed_densely(spark):
    rng = random.Random(2)
    lengths = [1 if doc_id % 3 == 0 else rng.randint(2, 60) for doc_id in range(20_000)]
    packed_df = pack_chunks(
        frame(
            spark,
            SEGMENT_SCHEMA,
            [(doc_id, doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        )
    )
    sequence_lengths = [
        n_tokens
        for _, n_tokens in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert (
        sum(sequence_lengths) == sum(lengths)
        and max(sequence_lengths) <= 2048
        and len(sequence_lengths) < sum(lengths) / 2048 + 2
    )


@pytest.mark.parametrize(("awkward_length", "one_in"), [(700, 3), (1100, 1), (1900, 1)])
def test_packing_efficiency_stays_high_when_whole_documents_cannot_fill_sequences(
    spark, awkward_length, one_in
):
    rng = random.Random(1)
    lengths = [
        awkward_length if doc_id % one_in == 0 else rng.randint(1, 1500)
        for doc_id in range(900)
    ]
    texts = [" ".join(rng.choices("abcdefgh", k=length - 1)) for length in lengths]
    packed_df = pack_documents(documents(spark, texts), load_word_encoder())
    segments = rows(packed_df.select("doc_id", "start", "ids", "sequence_id"))
    reassembled = [b""] * len(texts)
    for doc_id, start, ids, _ in segments:
        assert 4 * start == len(reassembled[doc_id])
        reassembled[doc_id] += ids
    assert reassembled == load_word_encoder().encode(pa.array(texts))
    assert sum(lengths) > 0.99 * 2048 * len(
        {sequence_id for *_, sequence_id in segments}
    )


def test_empty_input_returns_no_sequences_and_oversized_chunks_are_rejected(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), load_word_encoder())
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 2048"):
        pack_chunks(frame(spark, SEGMENT_SCHEMA, [(1, 1, 0, 2049)]))
