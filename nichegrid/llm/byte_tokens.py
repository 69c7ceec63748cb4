"""Lossless tokenizers whose tokens decode to the exact input bytes, so every token maps to a byte range.

Tokenizer files are read at construction time and serialized with the tasks. Special-token strings are encoded as
plain text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise, repeat
from operator import itemgetter
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nichegrid.llm.words import get_bytes_and_offsets, cut, joined

_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256

# Flags the last UTF-8 byte of every whitespace character. The ideographic space (U+3000) is the highest of them.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class ByteTokenizer(Protocol):
    @property
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""

    def encode(self, text: str) -> list[int]:
        """Return the token ids of a text, which must be a space followed by at least one character."""


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` library file."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        # Visible Latin-1 characters map to their own byte. Code points from U+0100 map to the other bytes in order.
        remapped_bytes = (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        )
        code_point_to_byte = dict(enumerate(remapped_bytes, 256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        token_bytes = (
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            for token in tokens
        )
        return pa.array(token_bytes, pa.large_binary())

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class SentencePieceTokenizer:
    """A tokenizer for a SentencePiece model that adds its own leading space and has byte fallback."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def spellings(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(decode_token, range(self._model.vocab_size())), pa.large_binary()
        )

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:])


@dataclass(frozen=True)
class TokenBatch:
    """The concatenated tokens of a batch of texts."""

    ids: np.ndarray
    sizes: np.ndarray  # byte length of each token
    bounds: (
        np.ndarray
    )  # index of each text's first token, followed by the total token count

    def ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) byte offsets of each token."""
        ends = np.cumsum(self.sizes)
        return ends - self.sizes, ends


class JointEncoder:
    """Encodes space-prefixed texts with several tokenizers, keeping the texts that round-trip through all of them.

    A word starts at a space that follows a non-whitespace character. If no vocabulary has a token that spans a word
    boundary, each task tokenizes every distinct word once and caches the result, which is several times faster.
    """

    def __init__(self, *tokenizers: ByteTokenizer) -> None:
        self._tokenizers = tokenizers
        self._forget()

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Return one batch per tokenizer. Texts that are null, empty or altered by any tokenizer have no tokens."""
        prefixed = pa.array(
            (b" " + text if text else b"" for text in _as_bytes(texts)),
            pa.large_binary(),
        )
        words, word_offsets = (
            _split_words(prefixed)
            if self._stays_within_words
            else (prefixed, np.arange(len(prefixed) + 1))
        )
        words, is_lossless, encoded = (
            words.dictionary_encode(),
            np.ones(len(prefixed), bool),
            [],
        )
        for tokenizer, ids_by_word in zip(
            self._tokenizers, self._ids_of(words.dictionary), strict=True
        ):
            data, offsets = get_bytes_and_offsets(
                joined(ids_by_word.take(words.indices), word_offsets)
            )
            ids = data.view(np.intc)
            offsets = offsets // np.intc().itemsize
            token_bytes = tokenizer.spellings.take(ids)
            is_lossless &= np.asarray(pc.equal(joined(token_bytes, offsets), prefixed))
            encoded.append(
                (ids, pc.binary_length(token_bytes).to_numpy(), np.diff(offsets))
            )
        return [_filter_tokens_by_text(is_lossless, *tokens) for tokens in encoded]

    @cached_property
    def _stays_within_words(self) -> bool:
        return all(
            np.diff(_split_words(tokenizer.spellings)[1]).max() <= 1
            for tokenizer in self._tokenizers
        )

    def _forget(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = [pa.array([], pa.large_binary()) for _ in self._tokenizers]

    def _ids_of(self, words: pa.Array) -> list[pa.Array]:
        """Return each tokenizer's packed token ids for the given distinct words, encoding only cache misses."""
        if sum(ids.nbytes for ids in self._ids) > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.fromiter(
            map(self._places.get, _as_bytes(words), repeat(-1)), np.int64, len(words)
        )
        new_words = _as_bytes(words.filter(cache_indices < 0))
        cache_indices[cache_indices < 0] = new_indices = range(
            len(self._places), len(self._places) + len(new_words)
        )
        self._places.update(zip(new_words, new_indices, strict=True))
        for i, tokenizer in enumerate(self._tokenizers):
            batches = (
                _batch_words(new_words)
                if self._stays_within_words
                else batched(new_words, 1)
            )
            self._ids[i] = pa.concat_arrays(
                [self._ids[i], *(_in_one_call(tokenizer, batch) for batch in batches)]
            )
        return [ids.take(cache_indices) for ids in self._ids]


def _batch_words(words: list[bytes]) -> Iterator[Sequence[bytes]]:
    """Yield small batches of words that can be concatenated without losing their word boundaries.

    Only the last word of a batch may end in whitespace.
    """
    ends_batch = _IS_WHITESPACE_END_BYTE[
        np.fromiter(map(itemgetter(-1), words), np.uint8, len(words))
    ]
    for start, stop in pairwise(
        [0, *(np.flatnonzero(ends_batch) + 1).tolist(), len(words)]
    ):
        yield from batched(words[start:stop], _WORDS_PER_CALL)


def _in_one_call(tokenizer: ByteTokenizer, words: Sequence[bytes]) -> pa.Array:
    """Tokenize the concatenated words in one call and split the ids at word boundaries.

    Falls back to one call per word if the text does not round-trip.
    """
    text = b"".join(words)
    ids = np.array(tokenizer.encode(text.decode(errors="replace")), np.intc)
    decoded, token_offsets = get_bytes_and_offsets(tokenizer.spellings.take(ids))
    if len(words) > 1 and decoded.tobytes() != text:
        return pa.concat_arrays([_in_one_call(tokenizer, [word]) for word in words])
    ends = np.append(
        np.searchsorted(token_offsets, np.cumsum([*map(len, words)])[:-1]), len(ids)
    )
    return cut(ids, ends * ids.itemsize, pa.large_binary())


def _as_bytes(texts: pa.Array) -> list[bytes | None]:
    return np.asarray(texts.cast(pa.large_binary())).tolist()


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and their offsets: the index of each text's first word, then the total word count."""
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[data[:-1]]
    is_start[offsets[1:] - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return cut(data, starts[1:], pa.large_binary()), np.searchsorted(starts, offsets)


def _filter_tokens_by_text(
    text_mask: np.ndarray, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray
) -> TokenBatch:
    token_mask = np.repeat(text_mask, counts)
    return TokenBatch(
        ids[token_mask], sizes[token_mask], np.append(0, np.cumsum(counts * text_mask))
    )
