"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nichegrid.llm.words import TokenizedTexts, cut, joined

ID_DTYPE = np.dtype("<u4")

_CACHE_SCHEMA = pa.schema({"part": pa.large_string(), "ids": pa.large_binary()})
_MAX_CACHED_PARTS = 1_000_000
_WORDS_PER_CALL = 256
_END_OF_WORD_SUFFIX = "</w>"
_TRAILING_PUNCTUATION = '.,:;!?)"#$%&*'

# Letters that remain letters after normalization. Some others, such as the dotted capital I, end in a combining mark.
_LETTERS_ONLY_REGEX = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids, appending ``end_id`` to each text.

    The tokenizer file is read on construction and serialized with the tasks. Set ``word_level`` only for a tokenizer
    that lowercases, drops whitespace, splits letters from punctuation and marks the last token of each part with
    ``</w>``. A text's ids are then the concatenated ids of its parts, so a task can tokenize each distinct part once
    and cache the result, which is several times faster.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, word_level: bool = False
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_DTYPE).tobytes()
        self._word_level = word_level
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. A null text encodes to just the end id."""
        texts = texts.fill_null("")
        encoded = (
            self._word_by_word(texts)
            if self._word_level
            else self._each(texts.to_pylist())
        )
        return [ids + self._end for ids in encoded]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return np.array([token.endswith(_END_OF_WORD_SUFFIX) for token in tokens])

    def _each(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_DTYPE).tobytes() for encoding in encodings]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        ids_per_word = joined(
            self._ids_of(parts.dictionary).take(parts.indices),
            np.arange(0, len(parts) + 1, 2),
        )
        return joined(ids_per_word.take(words.codes), words.bounds).to_pylist()

    def _ids_of(self, parts: pa.Array) -> pa.Array:
        cache = (
            self._known
            if len(self._known) <= _MAX_CACHED_PARTS
            else _CACHE_SCHEMA.empty_table()
        )
        hits = cache.filter(pc.is_in(cache["part"], parts))
        misses = parts.filter(pc.invert(pc.is_in(parts, hits["part"])))
        alpha, other = (
            misses.filter(pc.equal(pc.utf8_is_alpha(misses), is_alpha))
            for is_alpha in (True, False)
        )
        ids = [
            self._in_one_call(batch)
            for batch in batched(np.asarray(alpha), _WORDS_PER_CALL)
        ]
        ids += [
            self._each(batch) for batch in batched(np.asarray(other), _WORDS_PER_CALL)
        ]
        added = pa.table(
            {
                "part": pa.concat_arrays([alpha, other]),
                "ids": pa.chunked_array(ids, pa.large_binary()),
            }
        )
        self._known = pa.concat_tables([cache, added.combine_chunks()])
        lookup_table = pa.concat_tables([hits, added])
        return (
            lookup_table["ids"]
            .combine_chunks()
            .take(pc.index_in(parts, lookup_table["part"]))
        )

    def _in_one_call(self, words: Sequence[str]) -> pa.Array:
        """Tokenize alphabetic words as a single string and split the ids at the end-of-word tokens.

        Falls back to tokenizing each word separately if the number of end-of-word tokens does not match the word count.
        """
        (encoded,) = self._each([" ".join(words)])
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(encoded, ID_DTYPE)]) + 1
        ) * ID_DTYPE.itemsize
        if len(end_offsets) != len(words):
            return pa.array(self._each(words), pa.large_binary())
        return cut(encoded, end_offsets, pa.large_binary())


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two parts: its ASCII-lowercased letters and its trailing punctuation.

    A word that does not have this form yields itself and an empty string.
    """
    words = words.cast(pa.large_string())
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_alpha = pc.match_substring_regex(stripped, _LETTERS_ONLY_REGEX)
    lengths, prefix_lengths = (
        pc.binary_length(x).to_numpy()
        for x in (words, pc.if_else(is_alpha, stripped, words))
    )
    buffer = joined(
        pc.if_else(is_alpha, pc.ascii_lower(words), words), np.array([0, len(words)])
    )[0].as_buffer()
    return cut(
        buffer,
        np.cumsum(np.column_stack([prefix_lengths, lengths - prefix_lengths])),
        pa.large_string(),
    )
