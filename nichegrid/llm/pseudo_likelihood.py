"""Score documents by masked pseudo-likelihood.

Based on Salazar et al., "Masked Language Model Scoring" (2020): each word is masked in turn and predicted from its
left and right context, and a document's score is the sum of those log-probabilities. The predictor is a window network
trained on the whole corpus by parameter averaging: each task trains a replica on its own documents, and the replicas
are averaged.

The text is scanned twice, once to count words and once to materialize tokens. Training and scoring read only the
tokens. Weights are passed between phases through shared scratch storage; the driver loads only the final weights.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.llm.models.window_network import (
    NetworkConfig,
    Trainer,
    Weights,
    init_weights,
    log_probabilities,
    context_windows,
)
from nichegrid.llm.shared_arrays import SharedArrays
from nichegrid.llm.tables import stored, uniform, with_struct_fields
from nichegrid.llm.vocabulary import (
    OOV_COUNTS_TYPE,
    Vocabulary,
    count_words,
    build_vocabulary_from_counts,
    count_oov_words,
    sum_oov_log_shares,
)
from nichegrid.llm.words import iter_chunk_slices, get_bytes_and_offsets, cut, map_texts
from nichegrid.session import new_scratch_path, scratch_scope
from nichegrid.storage import SharedFolder

# Maximum vocabulary size for the tasks and the network. Each word takes about 50 bytes there.
MAX_WORDS = 2**19

_TOKEN_DTYPE = np.dtype("<i4")
_REPLICA_SCHEMA = "tokens bigint, arrays binary"
_SQUARED_GRAD_PREFIX = "squares of "

# Builds one model replica from a task's rows and returns (number of tokens seen, replica weights).
_StepFn = Callable[[Iterator[pa.RecordBatch]], tuple[int, Weights]]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The corpus is randomly split into phases, and the replicas are averaged after each phase.

    The first phase has at most about ``unit_tokens`` tokens, and each later phase has as many as all earlier phases
    combined, so the early replicas, which diverge most, are averaged after only a few steps. A phase's replica count
    grows with the square root of its token count, until a task would exceed ``max_task_tokens``. The model therefore
    depends on the corpus but not on its partitioning. Each epoch trains on every document once.
    """

    epochs: int = 1
    unit_tokens: int = 500_000
    max_task_tokens: int = 50_000_000
    batch_size: int = 4_096
    rate: float = 0.1
    seed: int = 0

    def copies(self, tokens: float) -> list[int]:
        """Return the number of replicas to train in each phase."""
        doublings = math.ceil(math.log2(max(tokens / self.unit_tokens, 1)))
        phase_sizes = [
            tokens / 2**halvings for halvings in (doublings, *range(doublings, 0, -1))
        ]
        return [
            math.ceil(
                max(math.sqrt(size / self.unit_tokens), size / self.max_task_tokens)
            )
            for size in phase_sizes
        ]


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model. The full word ``counts`` stay in a DataFrame; only the other fields are sent to tasks."""

    vocabulary: Vocabulary
    shape: NetworkConfig
    weights: Weights
    counts: DataFrame

    def score(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's ``n_tokens``, out-of-vocabulary (OOV) words as ``unlisted``, and ``log_likelihood``.

        The log-likelihood excludes the log shares of the OOV words.
        """
        encoded = _encode_texts(self.vocabulary, texts)
        return {
            "log_likelihood": _log_likelihoods(
                self.shape, self.weights, encoded.pop("tokens")
            ),
            **encoded,
        }


def train_masked_model(
    docs: DataFrame,
    shape: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
    max_words: int = MAX_WORDS,
) -> MaskedModel:
    """Build the vocabulary and train the network on all documents.

    The vocabulary holds up to ``max_words`` of the most frequent words that occur at least twice, and the network
    predicts each from its context. Any other word is predicted as a single out-of-vocabulary class, and the word's
    count determines its share of that probability. An empty corpus yields a model with an empty vocabulary.
    """
    return _train(docs, F.lit(0), shape, training, max_words)[0]


def score_documents(
    docs: DataFrame, model: MaskedModel, keep_text: bool = True
) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` in nats and the per-word ``pseudo_perplexity``.

    Null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Text is never truncated; perplexity
    is capped at 1e300, which a single very long word can reach. Rows are scored independently, so duplicates get the
    same score and empty input gives empty output. Existing columns with the output names are overwritten. The rows are
    materialized and joined to the shares of their out-of-vocabulary words, which is much cheaper with
    ``keep_text=False``.
    """
    return _scored(
        stored(
            _encode_documents(
                docs, _passthrough_struct(docs, keep_text), model.vocabulary
            ),
            "tokens",
        ),
        model,
    )


def score_corpus(
    docs: DataFrame,
    shape: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
    max_words: int = MAX_WORDS,
    keep_text: bool = True,
) -> DataFrame:
    """Run ``train_masked_model`` and ``score_documents`` on the same documents, encoding them only once."""
    model, encoded = _train(
        docs, _passthrough_struct(docs, keep_text), shape, training, max_words
    )
    return _scored(encoded, model)


def _passthrough_struct(docs: DataFrame, keep_text: bool) -> Column:
    col_names = [
        name
        for name in docs.drop("n_tokens", "log_likelihood").columns
        if keep_text or name != "text"
    ]
    return F.struct(*("`" + name.replace("`", "``") + "`" for name in col_names))


def _encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words, tokens, log_shares = vocabulary.encode(texts)
    return {
        "n_tokens": words.counts,
        "tokens": cut(
            tokens.astype(_TOKEN_DTYPE),
            words.bounds[1:] * _TOKEN_DTYPE.itemsize,
            pa.large_binary(),
        ).cast(pa.binary()),
        "unlisted": count_oov_words(
            words, tokens == vocabulary.unlisted_symbol, log_shares
        ),
    }


def _encode_documents(
    docs: DataFrame, passthrough: Column, vocabulary: Vocabulary, *extra_cols: Column
) -> DataFrame:
    """Encode documents and add a surrogate key ``row`` (stable once materialized), as ids may be null or duplicated."""
    encoded_struct = map_texts(
        partial(_encode_texts, vocabulary),
        f"n_tokens bigint, tokens binary, unlisted {OOV_COUNTS_TYPE}",
    )
    encoded = with_struct_fields(
        docs.select(passthrough.alias("doc"), "text", *extra_cols), encoded_struct
    )
    return encoded.drop("text").withColumn("row", F.monotonically_increasing_id())


def _build_examples(
    shape: NetworkConfig, packed_tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context windows, target tokens and per-text token counts for a batch of encoded texts."""
    data, offsets = get_bytes_and_offsets(packed_tokens)
    tokens = data.view(_TOKEN_DTYPE)
    counts = np.diff(offsets) // _TOKEN_DTYPE.itemsize
    return context_windows(tokens, counts, shape), tokens, counts


def _train(
    docs: DataFrame,
    passthrough: Column,
    shape: NetworkConfig,
    training: TrainingConfig,
    max_words: int,
) -> tuple[MaskedModel, DataFrame]:
    word_counts = count_words(docs)
    vocabulary = build_vocabulary_from_counts(word_counts, shape.symbols, max_words)
    weights = init_weights(
        shape, vocabulary.frequencies, training.seed, vocabulary.shares()
    )
    model = MaskedModel(vocabulary, shape, weights, word_counts)
    replica_counts = training.copies(vocabulary.frequencies.sum())

    random_key = uniform(f"phase {training.seed}", "doc_id", "text").alias("lot")
    phase = F.greatest(F.floor(F.log2("lot")) + len(replica_counts), F.lit(0)).cast(
        "int"
    )
    encoded = stored(
        _encode_documents(docs, passthrough, vocabulary, random_key).withColumn(
            "phase", phase
        ),
        "tokens",
        "phase",
    )
    with scratch_scope(docs.sparkSession) as scratch_dir:
        state = SharedArrays.save(
            SharedFolder.at(docs.sparkSession, scratch_dir), weights
        )
        for phase_index, num_tasks in list(enumerate(replica_counts)) * training.epochs:
            texts = (
                encoded.filter(F.col("phase") == phase_index)
                .coalesce(num_tasks)
                .sortWithinPartitions("lot")
                .select("tokens")
            )
            state = _train_phase(texts, num_tasks, state, shape, training)
        final_state = state.load()
    return (
        replace(
            model,
            weights={name: final_state[name].astype(np.float32) for name in weights},
        ),
        encoded,
    )


def _train_phase(
    texts: DataFrame,
    num_tasks: int,
    before: SharedArrays,
    shape: NetworkConfig,
    training: TrainingConfig,
) -> SharedArrays:
    """Train one replica per task, then average their weights and squared-gradient sums, weighted by tokens seen."""
    df = texts
    step = partial(_train_replica, before, shape, training)
    # Tree aggregation: each task averages at most 32 replicas per level, so no single task receives them all.
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / 32)
        replicas = df.mapInArrow(partial(_serialize_replica, step), _REPLICA_SCHEMA)
        df = replicas.repartitionById(num_tasks, F.spark_partition_id())
        step = _average_replicas
    saved = df.mapInArrow(partial(_save_replica, step, before), "name string").collect()
    return replace(before, name=saved[0]["name"]) if saved else before


def _serialize_replica(
    step: _StepFn, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_tokens, arrays = step(batches)
    if num_tokens:
        np.savez(buffer := io.BytesIO(), **arrays)
        yield pa.record_batch({"tokens": [num_tokens], "arrays": [buffer.getvalue()]})


def _save_replica(
    step: _StepFn, before: SharedArrays, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_tokens, arrays = step(batches)
    if num_tokens:
        yield pa.record_batch(
            {"name": [SharedArrays.save(before.folder, before.load() | arrays).name]}
        )


def _train_replica(
    before: SharedArrays,
    shape: NetworkConfig,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, Weights]:
    state = before.load()
    weights = {
        name: values
        for name, values in state.items()
        if not name.startswith(_SQUARED_GRAD_PREFIX)
    }
    squared_grads = {
        name.removeprefix(_SQUARED_GRAD_PREFIX): values
        for name, values in state.items()
        if name not in weights
    }
    trainer = Trainer(weights, squared_grads, training.rate)
    rng = np.random.default_rng(training.seed)
    num_tokens = 0
    for packed_tokens in (
        batch["tokens"][chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["tokens"])
    ):
        contexts, tokens, _ = _build_examples(shape, packed_tokens)
        shuffled_indices = rng.permutation(len(tokens))
        for start in range(0, len(tokens), training.batch_size):
            batch_indices = shuffled_indices[start : start + training.batch_size]
            trainer.step(contexts.take(batch_indices, axis=0), tokens[batch_indices])
        num_tokens += len(tokens)
    updated_state = {name: trainer.weights[name] for name in trainer.squares}
    updated_state |= {
        _SQUARED_GRAD_PREFIX + name: values for name, values in trainer.squares.items()
    }
    # The tail weights make up most of a replica's size, and half precision is sufficient for them.
    return num_tokens, updated_state | {
        "tail": trainer.weights["tail"].astype(np.float16)
    }


def _average_replicas(batches: Iterator[pa.RecordBatch]) -> tuple[int, Weights]:
    total_tokens, sums, dtypes = 0, {}, {}
    for num_tokens, arrays in (
        replica
        for batch in batches
        for replica in zip(batch["tokens"].to_pylist(), batch["arrays"])
    ):
        for name, values in np.load(io.BytesIO(arrays.as_py())).items():
            sums[name], dtypes[name] = (
                num_tokens * values.astype(np.float64) + sums.get(name, 0),
                values.dtype,
            )
        total_tokens += num_tokens
    return total_tokens, {
        name: (values / total_tokens).astype(dtypes[name])
        for name, values in sums.items()
    }


def _log_likelihoods(
    shape: NetworkConfig, weights: Weights, packed_tokens: pa.Array
) -> np.ndarray:
    contexts, tokens, counts = _build_examples(shape, packed_tokens)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return np.bincount(
        row_indices, log_probabilities(weights, contexts, tokens), len(counts)
    )


def _scored(encoded: DataFrame, model: MaskedModel) -> DataFrame:
    spark, shape = encoded.sparkSession, model.shape
    storage.make_folder(spark, weights_dir := new_scratch_path(spark, "weights"))
    shared_weights = SharedArrays.save(
        SharedFolder.at(spark, weights_dir), model.weights
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared_weights.load()
        for packed_tokens in batches:
            for chunk in iter_chunk_slices(packed_tokens):
                yield pa.array(
                    _log_likelihoods(shape, weights, packed_tokens[chunk]), pa.float64()
                )

    network_scores = encoded.select(
        "row",
        "doc",
        "n_tokens",
        F.arrow_udf(score_batches, "double")("tokens").alias("by_network"),
    )
    scored = network_scores.join(
        sum_oov_log_shares(encoded, model.vocabulary, model.counts), "row", "left"
    ).selectExpr(
        "doc.*", "n_tokens", "by_network + coalesce(log_shares, 0) AS log_likelihood"
    )
    perplexity_expr = (
        "if(n_tokens > 0, least(exp(-log_likelihood / n_tokens), 1e300), NULL)"
    )
    return scored.withColumn("pseudo_perplexity", F.expr(perplexity_expr))
