"""Detect and redact secrets, using regexes for known formats and a randomness score for everything else.

Two character-level Markov models are trained on labelled samples, one on random strings and one on ordinary
identifiers. Each long run of key-alphabet characters is scored by its log-likelihood ratio under the two models.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.models import markov
from nichegrid.llm.tables import with_struct_fields
from nichegrid.llm.words import map_texts, iter_text_chunks


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format.

    The secret is capture ``group`` of each leftmost non-overlapping match of ``pattern``, provided it has at least
    ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0


_ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_REGEX, min_length=12, group=2),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}", min_length=16),
)

# Matches the candidate strings that the Markov models score.
CANDIDATE_PATTERN = SecretPattern(
    "random", r"[A-Za-z0-9+/_-]{16,}={0,2}", min_length=16
)

SECRET_KINDS = tuple(pattern.kind for pattern in (*SECRET_PATTERNS, CANDIDATE_PATTERN))


class Span(NamedTuple):
    """The location of a secret, as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """Flags candidates whose log-likelihood ratio reaches ``min_total`` nats and ``min_per_character`` on average."""

    log_ratios: np.ndarray
    min_total: float = 10.0
    min_per_character: float = 0.3

    def log_likelihood_ratios(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log-likelihood ratio; positive means more likely random than an identifier."""
        transitions, row_indices = markov.encode_transitions(strings)
        return np.bincount(row_indices, self.log_ratios[transitions], len(strings))

    def spans(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        """Return each text's secret spans (full regex matches if ``whole_matches``), ordered by start, then kind."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for pattern in SECRET_PATTERNS:
            for row, span, _ in _find_matches(texts, pattern, whole_matches):
                spans_by_row[row].append(span)
        candidates = list(_find_matches(texts, CANDIDATE_PATTERN))
        ratios = self.log_likelihood_ratios([value for _, _, value in candidates])
        for (row, span, value), ratio in zip(candidates, ratios.tolist(), strict=True):
            if ratio >= max(self.min_total, self.min_per_character * len(value)):
                spans_by_row[row].append(span)
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _find_matches(
    texts: pa.Array, secret_pattern: SecretPattern, whole_matches: bool = False
) -> Iterator[tuple[int, Span, str]]:
    """Yield the row index, span and value of each match. Texts are prefiltered with Arrow's faster regex engine."""
    regex = re.compile(secret_pattern.pattern, re.ASCII)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, secret_pattern.pattern)
    ).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            if len(match[secret_pattern.group]) >= secret_pattern.min_length:
                yield row, Span(
                    secret_pattern.kind,
                    *match.span(0 if whole_matches else secret_pattern.group),
                ), match[secret_pattern.group]


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train the model by counting character transitions in ``samples``, which has ``text`` and ``is_random`` columns.

    Rows with a null in either column are dropped. Unless both classes are present, the model detects only the known
    patterns.
    """

    def count_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * markov.NUM_TRANSITIONS, np.int64)
        for batch in iter_text_chunks(batches):
            transitions, row_indices = markov.encode_transitions(
                batch["text"].to_pylist()
            )
            is_random = np.asarray(batch["is_random"])
            counts += np.bincount(
                transitions + is_random[row_indices] * markov.NUM_TRANSITIONS,
                minlength=len(counts),
            )
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = (
        samples.select("text", "is_random")
        .dropna()
        .mapInArrow(count_transitions, "slot bigint, n bigint")
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    dense_counts = np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), 2 * markov.NUM_TRANSITIONS
    )
    identifier_counts, random_counts = dense_counts.reshape(2, -1)
    log_ratios = markov.log_probabilities(random_counts) - markov.log_probabilities(
        identifier_counts
    )
    return SecretModel(
        (log_ratios * (identifier_counts.any() and random_counts.any())).astype(
            np.float32
        )
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. An assignment's span covers only its value; with
    ``whole_matches`` it starts at the keyword, such as ``password``.

    Each kind is detected independently, so spans may overlap. Null or empty text has no secrets. Rows are scanned
    independently and in full, so duplicates get the same result and empty input gives empty output. An existing
    ``secrets`` column is overwritten.
    """
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return with_struct_fields(
        docs,
        map_texts(lambda texts: {"secrets": model.spans(texts, whole_matches)}, schema),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are left unchanged.
    """

    def redact(texts: pa.Array) -> dict[str, list]:
        pairs = zip(texts, model.spans(texts), strict=True)
        return {
            "redacted": [
                _redact_spans(text.as_py(), spans, placeholder) if spans else None
                for text, spans in pairs
            ]
        }

    return docs.withColumn(
        "text", F.coalesce(map_texts(redact, "redacted string")["redacted"], "text")
    )


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
