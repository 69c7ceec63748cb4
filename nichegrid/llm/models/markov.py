"""Second-order Markov chains over the characters used in keys and identifiers."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)

# State 0 represents both the start of a string and any character outside the alphabet.
NUM_STATES = len(ALPHABET) + 1
NUM_TRANSITIONS = NUM_STATES**3

_BYTE_TO_STATE = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_STATE_TO_CLASS = np.repeat(
    np.arange(len(CHARACTER_CLASSES) + 1), [1, *map(len, CHARACTER_CLASSES)]
)


def encode_transitions(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each character trigram, and the index of the string it came from."""
    joined = "".join(f"\0\0{text}" for text in strings).encode("ascii", "replace")
    states = _BYTE_TO_STATE[np.frombuffer(joined, np.uint8)]
    string_idx = np.repeat(
        np.arange(len(strings)), np.array([len(text) + 2 for text in strings], np.int64)
    )
    is_valid = states[2:] > 0
    return ((states[:-2] * NUM_STATES + states[1:-1]) * NUM_STATES + states[2:])[
        is_valid
    ], string_idx[2:][is_valid]


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the log-probability of every transition from its observed count.

    The estimate is an equal mixture of a character-level chain and a character-class chain. The latter generalizes to
    words and key formats that are absent from the training data.
    """
    trigram_counts = counts.reshape(NUM_STATES, NUM_STATES, NUM_STATES)
    class_one_hot = np.eye(_STATE_TO_CLASS.max() + 1)[_STATE_TO_CLASS]
    class_probs = _witten_bell_smooth(
        np.einsum(
            "abc,ai,bj,ck->ijk", trigram_counts, *[class_one_hot] * 3, optimize=True
        )
    )
    class_based_probs = (
        class_probs[np.ix_(_STATE_TO_CLASS, _STATE_TO_CLASS, _STATE_TO_CLASS)]
        / class_one_hot.sum(axis=0)[_STATE_TO_CLASS]
    )
    return np.log((_witten_bell_smooth(trigram_counts) + class_based_probs) / 2).ravel()


def _witten_bell_smooth(trigram_counts: np.ndarray) -> np.ndarray:
    """Return next-symbol probabilities, interpolating the trigram, bigram, unigram and uniform distributions."""
    probs = np.full(len(trigram_counts), 1 / len(trigram_counts))
    for counts in (
        trigram_counts.sum(axis=(0, 1)),
        trigram_counts.sum(axis=0),
        trigram_counts,
    ):
        n_distinct = np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (counts + n_distinct * probs) / (
            counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return probs
