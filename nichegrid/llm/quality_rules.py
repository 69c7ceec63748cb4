"""Quality filtering with a learned decision list: interpretable threshold rules compiled to one CASE expression.

Statistics and filter decisions are all Spark expressions. The rules are learned on the driver from a bounded sample of
labelled documents; only their statistics are collected, not their text.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.models.decision_list import Condition, Rule, learn_rules
from nichegrid.llm.tables import sample_labelled_texts, with_struct_fields
from nichegrid.llm.text_statistics import text_counts

# Documents that are too short or too repetitive are rejected regardless of the labels.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Features available to the rules, as SQL expressions over the ``text_counts`` fields.
STATISTICS = {
    "words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "vocabulary_growth": "ln(1 + n_distinct_words) / ln(2 + n_words)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules, evaluated in order. A document that matches no rule is kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the description of the first rule that matches a ``text_counts`` row, or null if none does."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                reduce(operator.and_, map(_condition_to_column, rule)),
                _format_rule(rule),
            )
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            [
                *(f"reject if {_format_rule(rule)}" for rule in self.rules),
                "otherwise keep",
            ]
        )


def _condition_to_column(condition: Condition) -> Column:
    statistic = F.expr(STATISTICS[condition.statistic])
    return (
        statistic > condition.threshold
        if condition.above
        else statistic <= condition.threshold
    )


def _format_rule(rule: Rule) -> str:
    return " and ".join(map(str, rule))


def learn_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    min_precision: float = 0.9,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that reject documents whose ``label_col`` is 0, using at most ``max_examples`` labelled documents.

    Documents that fail the base check need no rule and are excluded from training. Duplicate ids count as one example.
    The list is empty unless both classes are present.
    """
    counts_df = with_struct_fields(
        sample_labelled_texts(docs, labels, label_col, max_examples),
        text_counts(F.col("text")),
    )
    examples = sorted(
        counts_df.filter(f"NOT ({BASE_FAILURE_CONDITION})")
        .groupBy(F.xxhash64("doc_id").alias("lot"), "label")
        .agg(F.min(F.array(*map(F.expr, STATISTICS.values()))).alias("values"))
        .collect()
    )
    features = np.array([example["values"] for example in examples]).reshape(
        -1, len(STATISTICS)
    )
    is_bad = np.array([not example["label"] for example in examples], bool)
    statistics = dict(zip(STATISTICS, features.T, strict=True))
    return DecisionList(
        tuple(learn_rules(statistics, is_bad, min_precision, max_rules, max_conditions))
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``text_counts`` fields, ``base_failed``, the learned ``rule`` rejecting the row (if any) and ``kept``.

    Null and empty texts have no words and fail the base check. Rows are evaluated independently on their full text, so
    duplicate rows and null ids need no special handling and empty input gives empty output. Existing columns with the
    output names are overwritten.
    """
    return (
        with_struct_fields(docs, text_counts(F.col("text")))
        .withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
        .withColumn("rule", F.when(~F.col("base_failed"), rules.first_match()))
        .withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))
    )


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias("doc")), rules)
        .filter("kept")
        .select("doc.*")
    )
