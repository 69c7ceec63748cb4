"""Tests for word tokenization inside Spark tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nichegrid.llm import words as word_arrays
from nichegrid.llm.shingles import shingle_sets
from nichegrid.llm.tables import with_struct_fields
from nichegrid.llm.words import TokenizedTexts, map_texts
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_edge_case_documents, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbé \t\n\x0b\x0c\r\x1c\x85\u00a0", max_size=30), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_only_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == [
        word for text in texts for word in split_words(text)
    ]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashing_shingles_preserves_intersection_sizes(texts, n):
    word_lists = [split_words(text and text.replace("A", "a")) for text in texts]
    unhashed = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in word_lists
    ]
    hashed = [
        set(shingles.tolist())
        for shingles in shingle_sets(pa.array(texts, pa.string()), n)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_small_chunks_do_not_drop_rows_or_truncate_texts(spark, monkeypatch):
    monkeypatch.setattr(word_arrays, "CHUNK_BYTES", 100)
    word_counts_df = with_struct_fields(
        make_edge_case_documents(spark, "N"),
        map_texts(lambda texts: {"n": TokenizedTexts.of(texts).counts}, "n bigint"),
    )
    assert sorted(rows(word_counts_df.select("text", "n")), key=str) == sorted(
        ((text, len(split_words(text))) for _, text in EDGE_CASE_ROWS), key=str
    )
