"""Allow or block URLs by the longest matching rule, falling back to logistic regression on character n-grams.

Parsing, rule matching, feature hashing and scoring are all native Spark expressions, so pages are never shuffled.
The weights are fitted on the driver to the features of a bounded sample of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.functions.numbers import array_literal
from nichegrid.llm.models.logistic import fit_logistic
from nichegrid.llm.tables import bounded_sample, let, with_struct_fields
from nichegrid.session import materialize

NGRAM_LENGTHS = (3, 4, 5)

SEED_LABELS_FILE = "labelled_urls.txt"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    intercept: float

    def block_probability(self) -> Column:
        """Return the predicted block probability for each row's ``host`` and ``path``."""
        weights = array_literal(self.weights.round(6).tolist(), "double")

        def compute_margin(features: Column) -> Column:
            total = F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + F.get(weights, feature)
            )
            return (
                total / F.sqrt(F.greatest(F.size(features), F.lit(1))) + self.intercept
            )

        return 1 / (
            1 + F.exp(-let(_hashed_ngram_features(len(self.weights)), compute_margin))
        )


def parse_urls(df: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` of each ``url`` and its ``path``, excluding the query string and fragment.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. Both are empty if there is no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return with_struct_fields(
        df, F.struct(lowercase_host.alias("host"), path.alias("path"))
    )


def _hashed_ngram_features(n_features: int) -> Column:
    """Return the distinct hash buckets of the character n-grams of ``host`` and ``path``, with boundary markers.

    The two columns share one feature space, so a word learned from one also applies to the other.
    """

    def hash_ngrams(chars: Column) -> Column:
        def hash_ngrams_at(_: Column, start: Column) -> Column:
            ngrams = (
                [F.get(chars, start + offset) for offset in range(length)]
                for length in NGRAM_LENGTHS
            )
            return F.array(
                *(F.pmod(F.hash(*ngram), F.lit(n_features)) for ngram in ngrams)
            )

        return F.flatten(F.transform(chars, hash_ngrams_at))

    def featurize(col_name: str) -> Column:
        # Indexing a character array takes constant time, whereas each substring call would rescan a long URL.
        padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
        return let(F.split(padded, ""), hash_ngrams)

    return F.array_union(featurize("host"), featurize("path"))


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Load the small bundled dataset of synthetic ``url`` and ``blocked`` rows, for use when no labels are available.

    The blocked examples cover adult content, gambling, piracy, pills, scams, advertising and spam, mostly in English.
    """
    raw_lines = F.split(
        F.lit((files(__package__) / SEED_LABELS_FILE).read_text(encoding="utf-8")), "\n"
    )
    lines = spark.range(1, numPartitions=1).select(F.explode(raw_lines).alias("line"))
    lines = lines.filter("line RLIKE '^(allow|block) '")
    return lines.selectExpr(
        "split_part(line, ' ', 2) AS url", "startswith(line, 'block') AS blocked"
    )


def train_url_model(
    labelled_df: DataFrame,
    max_per_class: int = 5_000,
    n_features: int = 2**15,
    penalty: float = 1e-4,
) -> UrlModel:
    """Fit the model to at most ``max_per_class`` distinct URLs for each value of the boolean ``blocked`` column.

    Rows with a null in either column are dropped. If there are no examples, every score is 0.5, which blocks nothing.
    """
    urls = materialize(labelled_df.select("url", "blocked").dropna().distinct())
    allowed, blocked = (
        bounded_sample(urls.filter(cond), ["url"], max_per_class)
        for cond in ("NOT blocked", "blocked")
    )
    examples = sorted(
        parse_urls(allowed.union(blocked))
        .select(_hashed_ngram_features(n_features), "blocked")
        .collect()
    )
    return UrlModel(
        *fit_logistic(
            [row[0] for row in examples],
            [row[1] for row in examples],
            n_features,
            penalty,
        )
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (if any), the model's ``block_probability`` and the ``verdict``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule matches, the URL is
    blocked when its probability exceeds ``threshold``. A null URL has an empty host and path and matches no rule. Rows
    are classified independently and URLs are never truncated, so duplicates get the same verdict and empty input gives
    empty output. Input columns with the same name as an output column are replaced.
    """
    matched_rule = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        matched_rule = matched_rule.when(is_match, F.lit([str(rule), rule.verdict]))
    scored = with_struct_fields(
        parse_urls(pages),
        F.struct(model.block_probability().alias("block_probability")),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {"rule": matched_rule[0], "verdict": F.coalesce(matched_rule[1], model_verdict)}
    )
