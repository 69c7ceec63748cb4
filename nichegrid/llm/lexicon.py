"""Learn a lexicon of abusive words and stems from labelled documents in any language."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.words import TokenizedTexts, iter_text_chunks

STEM_LENGTHS = (4, 5, 7)

# Characters substituted for letters in obfuscated spellings.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_PUNCTUATION = string.punctuation + "«»“”‘’¡¿…"
_STEM_SUFFIX = "…"
_CONFIDENCE_Z = 2.0


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, trim surrounding punctuation, decode leetspeak and remove separator characters."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_obfuscated = pc.invert(pc.utf8_is_alpha(trimmed))
    decoded = trimmed.filter(is_obfuscated)
    for leet_char, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, leet_char, letter)
    return pc.replace_with_mask(
        trimmed, is_obfuscated, pc.replace_substring_regex(decoded, r"[-._*]", "")
    )


def _words_and_stems(normalized_words: pa.Array) -> list[pa.Array]:
    """Return the words, followed by one array of stems per stem length."""
    stems = (
        pc.utf8_slice_codeunits(normalized_words, 0, length) for length in STEM_LENGTHS
    )
    return [
        normalized_words,
        *(pc.utf8_replace_slice(stem, 0, 0, _STEM_SUFFIX) for stem in stems),
    ]


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1 that give the confidence that a document containing the term is toxic."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, normalized_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalized word's weight and the maximum weight of its stems. Unknown terms have weight 0."""
        weights = np.append(self.weights, 0)
        word_weights, *stem_weights = (
            weights[pc.index_in(form, self.terms).fill_null(-1).to_numpy()]
            for form in _words_and_stems(normalized_words)
        )
        return word_weights, np.max(stem_weights, axis=0)


def learn_lexicons(examples: DataFrame, folds: int) -> tuple[Lexicon, list[Lexicon]]:
    """Learn one lexicon from all ``examples`` (``text``, ``label``, ``fold``) and an out-of-fold lexicon per fold.

    A term's weight measures how far the lower confidence bound on the toxic rate of its documents exceeds the overall
    toxic rate. A stem is counted once per distinct matching word in a document, so variants of an insult are detected
    from only a few examples. Every term with a positive weight is kept: each needs at least two counts in toxic
    examples, so the training data bounds the lexicon size.
    """
    base_rate = examples.agg(F.expr("(count_if(label) + 1) / (count(*) + 2)")).first()[
        0
    ]
    count_cols = [
        f"{label}_{fold}" for fold in range(folds) for label in ("clean", "toxic")
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            terms, text_indices, term_ids = _terms_by_text(batch["text"])
            col_indices = 2 * batch["fold"].to_numpy() + np.asarray(batch["label"])
            counts = np.bincount(
                col_indices[text_indices] * len(terms) + term_ids,
                minlength=len(count_cols) * len(terms),
            )
            yield pa.record_batch(
                [terms, *counts.reshape(len(count_cols), len(terms))],
                names=["term", *count_cols],
            )

    def compute_weight(held_out_fold: int | None) -> Column:
        train_folds = [fold for fold in range(folds) if fold != held_out_fold]
        n_toxic, n_clean = (
            sum(F.sum(f"{label}_{fold}") for fold in train_folds)
            for label in ("toxic", "clean")
        )
        lift = (_wilson_lower_bound(n_toxic, n_toxic + n_clean) - base_rate) / (
            1 - base_rate
        )
        return F.when(n_toxic >= 2, F.greatest(lift, F.lit(0.0))).otherwise(0.0)

    term_weights = (
        examples.mapInArrow(
            count_terms,
            ", ".join(["term string", *(f"{name} bigint" for name in count_cols)]),
        )
        .groupBy("term")
        .agg(F.array(*map(compute_weight, [None, *range(folds)])).alias("weights"))
        .filter("array_max(weights) > 0")
        .toArrow()
        .sort_by("term")
    )
    weights = pc.list_flatten(term_weights["weights"]).to_numpy().reshape(-1, folds + 1)
    full_lexicon, *fold_lexicons = (
        Lexicon(term_weights["term"].combine_chunks(), column) for column in weights.T
    )
    return full_lexicon, fold_lexicons


def _terms_by_text(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus a text index and term id for each text's distinct words and their stems."""
    words = TokenizedTexts.of(texts)
    normalized = normalize_words(words.distinct).dictionary_encode()
    pairs = np.sort((words.owners << 32) + normalized.indices.to_numpy()[words.codes])
    text_indices, word_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 2**32)
    forms = _words_and_stems(normalized.dictionary)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_ids_by_form = terms.indices.to_numpy().reshape(
        len(forms), len(normalized.dictionary)
    )
    return (
        terms.dictionary,
        np.tile(text_indices, len(forms)),
        term_ids_by_form[:, word_ids].ravel(),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z = _CONFIDENCE_Z
    spread = F.sqrt(F.try_divide(successes * (trials - successes), trials) + z * z / 4)
    return (successes + z * z / 2 - z * spread) / (trials + z * z)
