"""Tests for token alignment, checked against full-text tokenization and brute-force byte range comparison."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nichegrid.llm.alignment import (
    OUTPUT_TYPES,
    align_documents,
    count_pairs,
    add_link_support,
)
from nichegrid.llm.byte_tokens import JointEncoder
from nichegrid.llm.models.intervals import coalesce
from nichegrid.llm.queries import (
    load_alignment_tokenizers,
    token_alignment,
    get_tokenizer_path,
)
from nichegrid.llm.tables import stored
from tests.builders import rows, force_many_partitions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    column,
    documents,
    make_edge_case_documents,
    prose,
    write_documents,
)

# Fragments that the two tokenizers handle differently, or that look like their special tokens.
FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\u00a0\u2003\u3000\u180e\ufeff",
    "  ",
    "'s",
    "'",
    "the",
    "Ünï",
    "é",
    "à",
    "12",
    "...",
    "\U0001f40b",
    "日本",
    "e\u0301",
    "ﬁ",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


def make_edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ] + ["a ▁b", " ", None]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )


def tokens_of(text):
    """Return each tokenizer's tokens as (token ID, start byte, exclusive end byte) tuples."""
    if not text:
        return [], []
    tokenizer_a, tokenizer_b = tokenizers()
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if (
        tokenizer_a.decode(encoding.ids) != " " + text
        or b"".join(pieces) != f" {text}".encode()
    ):
        return [], []
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]
        for ids, tokens in ((encoding.ids, encoding.tokens), (b_ids, pieces))
    ]


def get_alignment_links(a, b):
    byte_to_token = [
        [index for index, (_, start, end) in enumerate(side) for _ in range(start, end)]
        for side in (a, b)
    ]
    return sorted(set(zip(*byte_to_token, strict=True)))


def get_alignment_groups(a, b):
    boundaries = {end for *_, end in a} & {end for *_, end in b}
    sides = (
        "".join(
            f"{token_id}{';' if end in boundaries else ','}"
            for token_id, _, end in side
        )
        for side in (a, b)
    )
    return [
        "|".join(halves)
        for halves in zip(*(side.split(";")[:-1] for side in sides), strict=True)
    ]


def brute_force(docs):
    tokens = [tokens_of(text) for _, text in docs]
    links = [
        [(a[i][0], b[j][0]) for i, j in get_alignment_links(a, b)] for a, b in tokens
    ]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    expected = []
    for (doc_id, _), (a, b), pairs in zip(docs, tokens, links):
        groups = get_alignment_groups(a, b)
        support = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append(
            (doc_id, len(a), len(b), len(groups), len(pairs), *support, digest)
        )
    return expected


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_coalesce_finds_shared_boundaries_and_all_overlaps(a_boundaries, b_boundaries):
    a, b = (
        list(pairwise([0, *sorted(boundaries), 30]))
        for boundaries in (a_boundaries, b_boundaries)
    )
    result = coalesce(*(tuple(np.array(side).T) for side in (a, b)))
    overlaps = [
        (i, j)
        for i, x in enumerate(a)
        for j, y in enumerate(b)
        if x[0] < y[1] and y[0] < x[1]
    ]
    assert list(zip(result.link_a, result.link_b)) == overlaps
    for side, bounds in ((a, result.a_bounds), (b, result.b_bounds)):
        assert [side[index - 1][1] for index in bounds[1:]] == [
            *sorted(a_boundaries & b_boundaries),
            30,
        ]


def test_word_level_tokenization_matches_full_text_tokenization():
    texts = make_edge_case_texts(5_000)
    encoder = JointEncoder(*load_alignment_tokenizers())
    reference_tokens = list(map(tokens_of, texts))
    for side, tokens in enumerate(encoder.encode(pa.array(texts))):
        expected = [
            [token_id for token_id, *_ in doc_tokens[side]]
            for doc_tokens in reference_tokens
        ]
        assert [
            tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.bounds)
        ] == expected
    assert encoder._stays_within_words


def test_multi_word_tokens_fall_back_to_full_text_tokenization():
    class MultiWordTokenizer:
        spellings = pa.array([b" a", b" a a"], pa.large_binary())

        def encode(self, text):
            return [1] * (len(text) // 4) + [0] * (len(text) % 4 // 2)

    (tokens,) = JointEncoder(MultiWordTokenizer()).encode(
        pa.array(["a a a", "", "b", "a"])
    )
    assert (tokens.ids.tolist(), tokens.bounds.tolist()) == ([1, 0, 0], [0, 2, 2, 2, 3])


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    texts = [
        *column(sample_dir, "documents", "text")[:60],
        *make_edge_case_texts(200),
        *[prose(1)] * 30,
    ]
    docs = list(enumerate(texts))
    assert rows(token_alignment(spark, write_documents(tmp_path, docs))) == brute_force(
        docs
    )


def test_edge_case_documents_have_expected_ids_groups_and_links(spark):
    aligned_df = align_documents(
        make_edge_case_documents(spark, "n_a", "pairs", "groups"),
        *load_alignment_tokenizers(),
    )
    assert aligned_df.columns[-len(OUTPUT_TYPES) :] == list(OUTPUT_TYPES)
    actual = aligned_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    for row in actual:
        a, b = tokens_of(row.text)
        assert (row.a_ids, row.b_ids) == (
            [token[0] for token in a],
            [token[0] for token in b],
        )
        assert list(zip(row.link_a, row.link_b)) == get_alignment_links(
            a, b
        ) and row.groups == ";".join(get_alignment_groups(a, b))
        sizes = [
            tuple(half.count(",") + 1 for half in group.split("|"))
            for group in get_alignment_groups(a, b)
        ]
        assert list(zip(row.group_a_sizes, row.group_b_sizes)) == sizes
        assert dict(zip(row.pairs, row.times)) == Counter(
            a[i][0] << 32 | b[j][0] for i, j in get_alignment_links(a, b)
        )


def test_link_support_join_fallback_matches_broadcast(spark):
    docs_df = make_edge_case_documents(spark, "n_best", "row", "pair")
    aligned_df = stored(
        align_documents(docs_df, *load_alignment_tokenizers(), ["pairs", "times"]),
        "aligned",
    )
    for counts_df in (
        count_pairs(aligned_df),
        count_pairs(aligned_df.filter("doc_id = 8")),
    ):
        with force_many_partitions(spark):
            assert rows(
                add_link_support(aligned_df, counts_df, max_broadcast=0)
            ) == rows(add_link_support(aligned_df, counts_df))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_has_no_pairs(spark, texts):
    aligned_df = align_documents(documents(spark, texts), *load_alignment_tokenizers())
    counts_df = count_pairs(aligned_df)
    assert counts_df.isEmpty()
    assert rows(
        add_link_support(aligned_df, counts_df).select("n_links", "n_best", "count_sum")
    ) == [(0, 0, 0)] * len(texts)
