"""Sample a corpus to meet target token shares by source, language, topic or any other columns simultaneously.

Spark sums the tokens in each cell (an observed combination of levels). The resulting table, which may be of any size,
is raked to the targets (iterative proportional fitting) to give each cell a sampling probability. Documents are never
shuffled or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.models.raking import TOLERANCE
from nichegrid.llm.table_raking import rake_cells
from nichegrid.llm.tables import stored, uniform, with_struct_fields
from nichegrid.llm.topics import BAG_SCHEMA, TopicModel, learn_topics, word_bags
from nichegrid.llm.words import TokenizedTexts, map_texts
from nichegrid.operators.joins import lookup

# Tables with up to this many cells are raked on the driver. Larger ones are raked in Spark, with the same result.
MAX_COLLECTED_CELLS = 2_000_000


@dataclass(frozen=True)
class MixtureTarget:
    """Target relative token weights for the values of a column, which are compared as strings.

    Nulls and unlisted values form one additional level with weight ``rest``.
    """

    column: str
    weights: Mapping[str, float]
    rest: float = 0.0

    def level(self) -> Column:
        value = F.col(self.column).cast("string")
        return F.when(self._place(value) > 0, value)

    def weigh(self, cells: DataFrame, level_col: str, weight_col: str) -> DataFrame:
        """Add ``weight_col`` with the target weight of each level in ``level_col``."""
        weights = F.lit(
            [float(weight) for weight in (self.rest, *self.weights.values())]
        )
        return cells.withColumn(
            weight_col, F.get(weights, self._place(F.col(level_col)))
        )

    def _place(self, value: Column) -> Column:
        listed_levels = F.lit(list(self.weights)).cast("array<string>")
        return F.coalesce(F.array_position(listed_levels, value), F.lit(0)).cast("int")


@dataclass(frozen=True)
class TableMixtureTarget:
    """A target whose ``weights`` are a DataFrame of any size, with one ``weight`` per ``level``.

    A level is a column value cast to string, or null. Levels missing from the DataFrame have weight 0.
    """

    column: str
    weights: DataFrame

    def level(self) -> Column:
        return F.col(self.column).cast("string")

    def weigh(self, cells: DataFrame, level_col: str, weight_col: str) -> DataFrame:
        """Add ``weight_col`` with the target weight of each level in ``level_col``."""
        weights = self.weights.selectExpr(
            f"level AS {level_col}", f"double(weight) AS {weight_col}"
        )
        return lookup(cells, weights, [level_col], "left").fillna({weight_col: 0.0})


@dataclass(frozen=True)
class Mixture:
    """The sampling ``probability`` of each cell (a combination of ``level_0``, ``level_1``, ...) in a corpus."""

    targets: Sequence[MixtureTarget | TableMixtureTarget]
    probabilities: DataFrame


def profile_documents(
    docs: DataFrame, topic_model: TopicModel | None = None
) -> DataFrame:
    """Add the ``n_tokens`` (word count) and ``topic`` columns if they are missing.

    An existing ``topic`` column of any type is left unchanged, including nulls. An existing ``n_tokens`` column is kept
    if it is int or bigint, and replaced otherwise. If no ``topic_model`` is given, one is fitted to the documents. Null
    or blank texts have no tokens and a null topic. Texts are never truncated, identical texts get identical profiles,
    and empty input gives an empty result.
    """
    missing_cols = _missing_profile_columns(docs)
    if "topic" in missing_cols and topic_model is None:
        _, topic_model = materialize_profiles(docs, [])

    def profile_texts(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        if "topic" not in missing_cols:
            return {"n_tokens": TokenizedTexts.of(texts).counts}
        bags = word_bags(texts)
        return {"n_tokens": bags["n_words"], "topic": topic_model.assign(bags["bag"])}

    return (
        with_struct_fields(
            docs,
            map_texts(
                profile_texts, ", ".join(f"{name} bigint" for name in missing_cols)
            ),
        )
        if missing_cols
        else docs
    )


def materialize_profiles(
    docs: DataFrame, columns: Sequence[str], max_topics: int = 8
) -> tuple[DataFrame, TopicModel | None]:
    """Materialize ``columns`` along with the ``n_tokens`` and ``topic`` columns of ``profile_documents``.

    Returns the DataFrame and the topic model, or ``None`` if no model had to be fitted. The texts are scanned once.
    """
    missing_cols = _missing_profile_columns(docs)
    topic_model = None
    if "topic" in missing_cols:
        n_tokens_expr = (
            "n_words AS n_tokens" if "n_tokens" in missing_cols else "n_tokens"
        )
        bags = with_struct_fields(docs, map_texts(word_bags, BAG_SCHEMA))
        bags = stored(
            bags.select(*columns, F.expr(n_tokens_expr), "family", "bag"), "bags"
        )
        topic_model = learn_topics(bags, max_topics)
        docs = bags.withColumn("topic", topic_model.topic("bag"))
    return (
        stored(
            profile_documents(docs).select(*columns, "n_tokens", "topic"), "profiles"
        ),
        topic_model,
    )


def temperature_scaled_target(
    docs: DataFrame, column: str, exponent: float
) -> TableMixtureTarget:
    """Build a target that weights each value by its total ``n_tokens`` raised to ``exponent``.

    An exponent of 1 preserves the existing shares, and 0 makes them uniform. Each distinct value, including null, is
    its own level, regardless of cardinality.
    """
    weight = F.pow(
        F.greatest(F.sum(_non_negative_token_count()), F.lit(1)), float(exponent)
    )
    return TableMixtureTarget(
        column,
        docs.groupBy(F.col(column).cast("string").alias("level")).agg(
            weight.alias("weight")
        ),
    )


def fit_mixture(
    docs: DataFrame,
    targets: Sequence[MixtureTarget | TableMixtureTarget],
    token_share: float,
    max_collected_cells: int = MAX_COLLECTED_CELLS,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Fit sampling probabilities so that a sample holds ``token_share`` of the total ``n_tokens`` and meets every target.

    A level with fewer tokens than its target requires is kept in full, and the other levels cover the shortfall. Levels
    with weight 0 are excluded. If targets conflict, the first takes precedence. Fitting stops when the error is at most
    ``tolerance`` as a fraction of the sample's tokens, or when an iteration improves it by less than that.
    """
    if not targets:
        raise ValueError("there must be a target")
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    cells = docs.select(
        *_level_columns(targets).values(), _non_negative_token_count().alias("tokens")
    )
    cells = cells.groupBy(*_level_columns(targets)).agg(F.sum("tokens").alias("tokens"))
    for i, target in enumerate(targets):
        cells = target.weigh(cells, f"level_{i}", f"weight_{i}")
    return Mixture(
        targets,
        rake_cells(cells, len(targets), token_share, max_collected_cells, tolerance),
    )


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``kept`` flag that marks the sampled rows.

    Sampling is deterministic in ``doc_id`` and ``n_tokens``, so duplicate rows are kept or dropped together. Documents
    with no tokens are sampled like any other in their cell, and cells not seen during fitting have probability 0. Empty
    input gives an empty result. Input columns with the same name as an output column are overwritten.
    """
    level_cols = _level_columns(mixture.targets)
    random_draw = uniform(f"mixture {seed}", "doc_id", "n_tokens")
    keyed = docs.drop("probability", "kept").select(
        F.struct("*").alias("doc"), *level_cols.values(), random_draw.alias("lot")
    )
    return (
        lookup(keyed, mixture.probabilities, list(level_cols), "left")
        .fillna({"probability": 0.0})
        .selectExpr("doc.*", "probability", "lot < probability AS kept")
    )


def _missing_profile_columns(docs: DataFrame) -> list[str]:
    dtypes = dict(docs.dtypes)
    return ["n_tokens"] * (dtypes.get("n_tokens") not in ("int", "bigint")) + [
        "topic"
    ] * ("topic" not in dtypes)


def _non_negative_token_count() -> Column:
    """Return ``n_tokens`` with null and negative values replaced by 0."""
    return F.greatest("n_tokens", F.lit(0)).cast("long")


def _level_columns(
    targets: Sequence[MixtureTarget | TableMixtureTarget],
) -> dict[str, Column]:
    return {
        f"level_{i}": target.level().alias(f"level_{i}")
        for i, target in enumerate(targets)
    }
