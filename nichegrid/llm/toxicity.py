"""Toxicity scoring with gradient-boosted trees over a few dense document-level features, with isotonic calibration.

The features are match densities for a built-in and a learned lexicon, how often those matches occur near a
second-person pronoun, and rates of uppercase words, punctuation and obfuscated spellings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.lexicon import Lexicon, learn_lexicons, normalize_words
from nichegrid.llm.models.boosting import BoostedTrees, IsotonicCalibration
from nichegrid.llm.shingles import shingle_sets
from nichegrid.llm.tables import (
    bounded_sample,
    sample_labelled_texts,
    stored,
    with_struct_fields,
)
from nichegrid.llm.words import TokenizedTexts, map_texts, iter_text_chunks

# Common insults in English, German, Spanish and French.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool freak garbage idiot idiots imbecile jerk loser losers moron morons
    pathetic scum stupid trash ugly useless worthless
    abschaum arschloch depp dummkopf trottel versager
    basura escoria estúpido gilipollas idiota imbécil
    abruti connard crétin imbécile ordure salaud
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you you're your yours yourself u ur
    dein deine dich dir du euch
    contigo tú usted ustedes vosotros
    tes toi ton tu votre vous
""".split()

# An abusive word within this many words of a second-person pronoun counts as a personal attack.
PROXIMITY_WORDS = 4

# Minimum lexicon weights for a word to count as possibly, probably and definitely abusive.
WEIGHT_TIERS = (0.2, 0.4, 0.6)

_OBFUSCATION_REGEX = r"\pL[0-9@$*!#]+\pL|^(\pL[-._*]){3,}"
_NUM_FOLDS = 5


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return the features of each text, keyed by name. All features are 0 for a text without words."""
    words = TokenizedTexts.of(texts)
    normalized = normalize_words(words.distinct)

    def expand(per_distinct: pa.Array | np.ndarray) -> np.ndarray:
        return np.asarray(per_distinct)[words.codes]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return words.total(values) / np.maximum(words.counts, 1)

    word_weights, stem_weights = lexicon.weigh(normalized)
    weights = {
        "word": expand(word_weights),
        "stem": expand(np.maximum(word_weights, stem_weights)),
    }
    is_insult, is_pronoun = (
        expand(pc.is_in(normalized, pa.array(terms)))
        for terms in (INSULTS, SECOND_PERSON)
    )
    is_abusive = is_insult | (weights["stem"] >= WEIGHT_TIERS[1])
    features = {
        "abuse_density": mean_per_text(is_abusive),
        "abuse_count": words.total(is_abusive),
        "insult_density": mean_per_text(is_insult),
        "second_person_density": mean_per_text(is_pronoun),
        "abuse_near_second_person": words.total(
            is_abusive & _proximity_mask(is_pronoun, words)
        ),
        "capitals_rate": mean_per_text(expand(pc.utf8_is_upper(words.distinct))),
        "punctuation_rate": mean_per_text(
            expand(pc.count_substring_regex(words.distinct, "[!?]"))
        ),
        "obfuscation_rate": mean_per_text(
            expand(pc.match_substring_regex(words.distinct, _OBFUSCATION_REGEX))
        ),
    }
    for kind, weight in weights.items():
        features[f"strongest_{kind}"] = words.total(weight, np.maximum)
        features |= {
            f"{kind}_density_{tier}": mean_per_text(weight >= tier)
            for tier in WEIGHT_TIERS
        }
    return features


def _proximity_mask(is_anchor: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the word positions within ``PROXIMITY_WORDS`` of an anchor word in the same text."""
    positions = np.flatnonzero(is_anchor)
    offsets = words.bounds
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    mask = np.zeros(len(is_anchor), bool)
    for shift in range(-PROXIMITY_WORDS, PROXIMITY_WORDS + 1):
        mask[
            np.clip(
                positions + shift, offsets[text_indices], offsets[text_indices + 1] - 1
            )
        ] = True
    return mask


def _feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts, lexicon).values()))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(_feature_matrix(texts, self.lexicon))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
) -> ToxicityModel:
    """Fit the lexicon, the trees and their calibration to at most ``max_examples`` labelled documents.

    The texts stay on the executors; only their features are collected to the driver. To avoid target leakage, each
    example's features use a lexicon learned without its fold, and the calibration is fitted to out-of-fold predictions.
    Null and conflicting labels are dropped. If there are no toxic examples, every score is 0.
    """
    examples = _deduplicate_examples(
        sample_labelled_texts(docs, labels, label, max_examples), max_examples
    )
    lexicon, fold_lexicons = learn_lexicons(examples, _NUM_FOLDS)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            for fold in pc.unique(batch["fold"]).to_pylist():
                rows = batch.filter(pc.equal(batch["fold"], fold))
                matrix = _feature_matrix(rows["text"], fold_lexicons[fold])
                yield rows.select(["family", "fold", "label"]).append_column(
                    "features", pa.array(list(matrix))
                )

    features_df = examples.mapInArrow(
        featurize, "family bigint, fold bigint, label boolean, features array<double>"
    )
    table = features_df.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    features = np.array(table["features"].to_pylist())
    is_toxic = np.array(table["label"].to_pylist(), bool)
    folds = table["fold"].to_numpy()

    margins = np.zeros(len(table))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        trees = BoostedTrees.fit(
            features[~held_out], is_toxic[~held_out], n_trees, depth
        )
        margins[held_out] = trees.margins(features[held_out])
    trees = BoostedTrees.fit(features, is_toxic, n_trees, depth)
    return ToxicityModel(lexicon, trees, IsotonicCalibration.fit(margins, is_toxic))


def _deduplicate_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Keep one ``text`` per ``label`` and near-duplicate ``family``, and assign it a cross-validation ``fold``.

    Without deduplication, every rare word in a heavily duplicated toxic document would look abusive. ``family`` is the
    MinHash of the text's shingles, which near-duplicates usually share.
    """

    def compute_min_hash(texts: pa.Array) -> dict[str, list]:
        return {
            "family": [
                int(shingles[:1].sum()) >> 1 for shingles in shingle_sets(texts, 5)
            ]
        }

    hashed_df = with_struct_fields(
        labelled_df, map_texts(compute_min_hash, "family bigint")
    )
    deduped_df = stored(
        hashed_df.groupBy("family", "label").agg(F.min("text").alias("text")),
        "examples",
    )
    # One id can have any number of texts, so limiting the ids does not limit the number of examples.
    sample_df = bounded_sample(
        deduped_df.drop("text"), ["family", "label"], max_examples
    )
    return deduped_df.join(F.broadcast(sample_df), ["family", "label"]).withColumn(
        "fold", F.col("family") % _NUM_FOLDS
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the calibrated toxicity probability, and ``predicted``, which is 1 if ``score >= threshold``.

    Only ``text`` is read, and it is never truncated. Null texts are scored as empty strings, identical texts get the
    same score, and empty input gives empty output. Input columns with the same name as an output column are replaced.
    """
    scored = with_struct_fields(
        docs, map_texts(lambda texts: {"score": model.scores(texts)}, "score double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
