"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A bag-of-n-grams model over
hashed unigrams and bigrams is fitted to each of the target and raw corpora. A document's importance weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log-weights and taking the top k gives a weighted
sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.tables import stored, uniform, with_struct_fields
from nichegrid.llm.words import TokenizedTexts, map_texts, iter_text_chunks
from nichegrid.operators.ranking import with_row_number

NGRAM_ORDERS = (1, 2)


def _hash_ngrams(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the flattened bucket ids and the number of n-grams per text."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    for order in NGRAM_ORDERS:
        ngrams, counts = words.ngrams(hashes, order)
        yield ((ngrams >> 32) * n_buckets >> 32).astype(np.intp), counts


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, texts: pa.Array) -> dict[str, np.ndarray]:
        n_features = np.zeros(len(texts), np.int64)
        log_weight = np.zeros(len(texts))
        for bucket_ids, counts in _hash_ngrams(texts, len(self.log_ratios)):
            n_features += counts
            log_weight += np.bincount(
                np.repeat(np.arange(len(texts)), counts),
                self.log_ratios[bucket_ids],
                len(texts),
            )
        return {"n_features": n_features, "log_weight": log_weight}


def fit_importance_model(
    raw: DataFrame, target: DataFrame, n_buckets: int = 2**14, smoothing: float = 10.0
) -> ImportanceModel:
    """Fit an importance model to the n-gram counts of the ``text`` column of both DataFrames.

    The target model is shrunk towards the raw model by ``smoothing`` pseudo-counts per bucket, so n-grams missing from
    a small target do not get zero probability. If the target is empty, all documents get the same weight.
    """
    raw_counts = _count_ngram_buckets(raw, n_buckets) + 1
    target_counts = _count_ngram_buckets(target, n_buckets)
    raw_probs = raw_counts / raw_counts.sum()
    prior_count = smoothing * n_buckets
    target_probs = (target_counts + prior_count * raw_probs) / (
        target_counts.sum() + prior_count
    )
    return ImportanceModel(np.log(target_probs / raw_probs))


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in iter_text_chunks(batches):
            for bucket_ids, _ in _hash_ngrams(batch["text"], n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Sample k rows by importance weight without replacement, where k is ``share`` of the row count, rounded.

    Returns every row with ``doc_id``, ``n_features``, ``log_weight``, ``score`` (the log-weight plus Gumbel noise), a
    1-based ``rank``, and ``kept`` (true for the top k). Null or blank texts have a log-weight of 0. The noise is
    deterministic in the id and text, so duplicate rows tie and get consecutive ranks. Texts are never truncated. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    weighted = with_struct_fields(
        docs.select("doc_id", "text"),
        map_texts(model.weigh, "n_features bigint, log_weight double"),
    )
    gumbel_noise = -F.log(-F.log(uniform(f"gumbel {seed}", "doc_id", "text")))
    scored = stored(
        weighted.withColumn("score", F.col("log_weight") + gumbel_noise).drop("text"),
        "weights",
    )
    ranked = with_row_number(scored, [F.desc("score"), "doc_id"], "rank").withColumn(
        "rank", F.col("rank") + 1
    )
    return ranked.withColumn("kept", F.col("rank") <= round(share * scored.count()))
