"""An open vocabulary, built from corpus-wide word counts, that maps every word to a token of the window network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nichegrid.llm.models.window_network import shared_symbols
from nichegrid.llm.tables import stored
from nichegrid.llm.words import (
    TokenizedTexts,
    get_bytes_and_offsets,
    hash_strings,
    iter_text_chunks,
)
from nichegrid.operators.joins import lookup

_NUM_BYTE_PAIRS = 256 * 256

# A text's out-of-vocabulary (OOV) words: the hash, the count in that text, and a fallback log-share for unseen words.
OOV_COUNTS_TYPE = "array<struct<key: bigint, times: int, spelt: float>>"


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to symbols: frequent words get their own, rarer words share symbols, and OOV words share the last.

    Each in-vocabulary word has a unique token and an empirical share of its symbol's count, which initializes the
    network. Every task holds only this in-vocabulary data; ``sum_oov_log_shares`` looks up the shares of OOV words in
    the full counts table. Unseen words split one pseudo-count of the last symbol according to their probability under
    a byte bigram model.
    """

    keys: (
        np.ndarray
    )  # sorted hashes of the in-vocabulary words, followed by a max-int64 sentinel
    tokens: np.ndarray
    log_shares: np.ndarray
    frequencies: np.ndarray  # count of each symbol, with add-one smoothing
    spelling: (
        np.ndarray
    )  # byte bigram model: log-probability of the second byte given the first

    @property
    def unlisted_symbol(self) -> int:
        return len(self.frequencies) - 1

    def encode(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the ASCII-lowercased words of the texts, each word's token, and its log-share of its symbol.

        OOV words get the fallback log-share for unseen words, from the byte bigram model.
        """
        words = _split_words(texts)
        hashes = hash_strings(words.distinct).view(np.int64)
        vocab_idx = np.searchsorted(self.keys, hashes)
        oov_idx = np.flatnonzero(self.keys[vocab_idx] != hashes)
        bigrams, word_idx = _byte_bigrams(words.distinct.take(oov_idx))
        tokens = self.tokens[vocab_idx]
        log_shares = self.log_shares[vocab_idx]
        tokens[oov_idx] = self.unlisted_symbol
        log_shares[oov_idx] = np.bincount(
            word_idx, self.spelling[bigrams], len(oov_idx)
        ) - np.log(self.frequencies[-1])
        return words, tokens[words.codes], log_shares[words.codes]

    def shares(self) -> np.ndarray:
        """Return a matrix of word shares, with one row per shared symbol and one column per word slot."""
        slots, symbols = np.divmod(self.tokens, len(self.frequencies))
        shares = np.zeros((len(self.frequencies), slots.max() + 1))
        shares[symbols, slots] = np.exp(self.log_shares)
        return shares[shared_symbols(len(shares))]


def count_oov_words(
    words: TokenizedTexts, is_oov: np.ndarray, log_shares: np.ndarray
) -> pa.Array:
    """Count the words flagged by ``is_oov`` in each text, as an ``OOV_COUNTS_TYPE`` array with one entry per word."""
    _, first_idx, codes = np.unique(
        words.codes[is_oov], return_index=True, return_inverse=True
    )
    positions = np.flatnonzero(is_oov)[first_idx]
    keys = hash_strings(words.distinct.take(words.codes[positions])).view(np.int64)
    text_word_pairs, counts = np.unique(
        words.owners[is_oov] * len(keys) + codes, return_counts=True
    )
    text_idx, codes = np.divmod(text_word_pairs, len(keys))
    fields = [
        keys[codes],
        counts.astype(np.int32),
        log_shares[positions].astype(np.float32)[codes],
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(words.counts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["key", "times", "spelt"])
    )


def sum_oov_log_shares(
    df: DataFrame, vocabulary: Vocabulary, counts: DataFrame
) -> DataFrame:
    """Sum the log-shares of the OOV words (``unlisted``) per ``row`` that has any, using the ``count_words`` table."""
    oov_df = df.select("row", F.inline("unlisted"))
    joined_df = lookup(
        oov_df, counts.filter("is_word").select("key", "n"), ["key"], "left"
    )
    log_share = F.coalesce(
        F.log(F.col("n") / float(vocabulary.frequencies[-1])).cast("float"), "spelt"
    )
    return joined_df.groupBy("row").agg(
        F.sum(F.col("times") * log_share.cast("double")).alias("log_shares")
    )


def _split_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(pc.ascii_lower(texts))


def _byte_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the words, padded with a space at each end, and the word index of each bigram."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.insert(data, offsets, ord(" ")).astype(np.intp)
    return padded[:-1] * 256 + padded[1:], np.repeat(
        np.arange(len(words)), np.diff(offsets) + 1
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of the count ``n`` per ``key``: a word hash if ``is_word``, else a byte bigram."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            words = _split_words(batch["text"])
            yield _tally(
                True,
                hash_strings(words.distinct).view(np.int64),
                np.bincount(words.codes),
            )
            bigrams, word_idx = _byte_bigrams(words.distinct)
            bigram_counts = np.bincount(
                bigrams, np.bincount(words.codes)[word_idx]
            ).astype(np.int64)
            yield _tally(
                False, np.flatnonzero(bigram_counts), bigram_counts[bigram_counts > 0]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "is_word boolean, key bigint, n bigint"
    )
    return stored(
        partial_counts.groupBy("is_word", "key").agg(F.sum("n").alias("n")), "counts"
    )


def build_vocabulary(docs: DataFrame, n_symbols: int, max_words: int) -> Vocabulary:
    """Build a vocabulary directly from the documents, for encoding texts without scoring them."""
    return build_vocabulary_from_counts(count_words(docs), n_symbols, max_words)


def build_vocabulary_from_counts(
    counts: DataFrame, n_symbols: int, max_words: int
) -> Vocabulary:
    """Build a vocabulary of the top ``max_words`` words seen at least twice. OOV words are looked up in ``counts``."""
    top_words, total_count = _most_frequent_words(counts.filter("is_word"), max_words)
    keys = top_words["key"].to_numpy()
    word_counts = top_words["n"].to_numpy()

    shared_range = shared_symbols(n_symbols)
    ranks = np.arange(len(keys))
    slots, symbol_offsets = np.divmod(
        np.maximum(ranks - shared_range.start, 0), len(shared_range)
    )
    symbols = np.minimum(ranks, shared_range.start) + symbol_offsets
    frequencies = np.bincount(symbols, word_counts, n_symbols).astype(np.float64)
    frequencies[-1] = total_count - word_counts.sum()
    order = np.argsort(keys)
    return Vocabulary(
        np.append(keys[order], np.iinfo(np.int64).max),
        np.append((symbols + n_symbols * slots)[order], n_symbols - 1).astype(np.int32),
        np.append(np.log(word_counts / frequencies[symbols])[order], 0).astype(
            np.float32
        ),
        frequencies + 1,
        _fit_byte_bigram_model(counts.filter("NOT is_word").toArrow()),
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> tuple[pa.Table, int]:
    """Return the most frequent words and the sum of all counts, using a histogram to avoid sorting the long tail."""
    by_magnitude = counts.groupBy(F.expr("floor(4 * log2(n))"))
    bins = by_magnitude.agg(
        F.min("n").alias("least"), F.count("*").alias("words"), F.sum("n").alias("n")
    ).collect()
    min_count = max(
        (
            row.least
            for row in bins
            if _count_words_at_least(row.least, bins) >= max_words
        ),
        default=0,
    )
    frequent = counts.filter(F.col("n") >= max(min_count, 2)).orderBy(
        F.desc("n"), "key"
    )
    return frequent.limit(max_words).toArrow(), sum(row.n for row in bins)


def _count_words_at_least(min_count: int, bins: list[Row]) -> int:
    return sum(row.words for row in bins if row.least >= min_count)


def _tally(is_word: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"is_word": np.full(len(keys), is_word), "key": keys, "n": counts}
    )


def _fit_byte_bigram_model(bigrams: pa.Table) -> np.ndarray:
    smoothed = (
        np.bincount(
            bigrams["key"].to_numpy(), bigrams["n"].to_numpy(), _NUM_BYTE_PAIRS
        ).reshape(256, 256)
        + 0.1
    )
    return (
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        .astype(np.float32)
        .ravel()
    )
