"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory of the corpus tables. Every stage except the last preserves its input columns, whatever their names. Texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from nichegrid.llm.queries import fit_production_mixture, load_word_encoder
from nichegrid.llm.secret_samples import bootstrap_samples
from nichegrid.llm.stages import run_stages, materialize_stages
from nichegrid.llm.tables import read_table
from nichegrid.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and texts rejected by rules learned from the ``labels`` table.

    The filter depends only on the text, so duplicate rows get the same result and nulls in other columns are ignored.
    """
    rules = quality_rules.learn_decision_list(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest id in each group.

    Exact duplicate rows collapse to one. Null and blank texts never match other texts, and null ids sort last.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    model = secret_scan.train_secret_model(bootstrap_samples(docs))
    return secret_scan.redact_secrets(docs, model).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions. Null is its own category.

    Topics come from the ``topic`` column, or are learned if it is missing. Sampling depends only on a row's id and
    length, so it is deterministic and duplicate rows are kept or dropped together.
    """
    profiles, topics = mixing.materialize_profiles(docs, ["source", "lang"])
    profiled_df = mixing.profile_documents(
        docs.withColumn("given", F.struct("*")), topics
    )
    return (
        mixing.sample_mixture(profiled_df, fit_production_mixture(profiles))
        .filter("kept")
        .select("given.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, their checksum and its position in a 2,048-token sequence.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only the end token.
    """
    return packing.pack_documents(docs, load_word_encoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared scratch storage.

    Only the final result is retained, at ``target`` if given, so no unredacted copy remains after the run.
    """
    return run_stages(spark, STAGES, sf_dir, target)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages, write each result to the output folder and print its row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which each stage's table is kept under its name",
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    for result in materialize_stages(
        build_session(), STAGES, args.input, args.output, args.resume
    ):
        print(
            f"{result.name:<18}{'reused' if result.reused else 'built':<8}{result.rows:>16,} rows"
        )


if __name__ == "__main__":
    main()
