"""Queries that run each operator with its production settings over the full corpus, called as ``(spark, sf_dir)``.

``sf_dir`` contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import MissingInputError
from nichegrid.llm import (
    alignment,
    importance,
    lexical_search,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pseudo_likelihood,
    quality_rules,
    secret_scan,
    toxicity,
    url_filter,
)
from nichegrid.llm.byte_tokens import ByteLevelBpe, SentencePieceTokenizer
from nichegrid.llm.secret_samples import bootstrap_samples
from nichegrid.llm.tables import (
    sample_labelled_texts,
    read_documents,
    read_table,
    stored,
)
from nichegrid.llm.tokenizing import TextEncoder

URL_RULES = (
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)

# The mixture samples half of the tokens. Each category's target share is its natural share raised to these exponents.
MIXTURE_TOKEN_SHARE = 0.5
MIXTURE_EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (base_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(base_dir, name)


def load_word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the 49k word-level BPE tokenizer, with 1 as the end-of-document token id."""
    return TextEncoder(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
        word_level=True,
    )


def load_alignment_tokenizers(
    tokenizer_dir: str | None = None,
) -> tuple[ByteLevelBpe, SentencePieceTokenizer]:
    """Load the 50k byte-level BPE tokenizer and the 32k SentencePiece model."""
    return (
        ByteLevelBpe(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)),
        SentencePieceTokenizer(
            get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
        ),
    )


def fit_production_mixture(profiles: DataFrame) -> mixing.Mixture:
    """Fit the production mixture to a profiles table from ``materialize_profiles``."""
    targets = [
        mixing.temperature_scaled_target(profiles, column, exponent)
        for column, exponent in MIXTURE_EXPONENTS.items()
    ]
    return mixing.fit_mixture(profiles, targets, MIXTURE_TOKEN_SHARE)


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(read_documents(spark, sf_dir), load_word_encoder())
    chunk_checksums = chunks.selectExpr(
        "doc_id", "chunk", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.pack_chunks(chunk_checksums)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are flagged ``held_out`` and excluded from training."""
    docs = read_documents(spark, sf_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main text counts, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_documents(spark, sf_dir)
    rules = quality_rules.learn_decision_list(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.evaluate_quality(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def masked_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and pseudo-perplexity under a model trained on the full corpus."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return pseudo_likelihood.score_corpus(docs, keep_text=False)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    similarity_config = near_duplicates.SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicates.find_duplicate_groups(
        read_documents(spark, sf_dir), similarity_config
    )


def importance_sample(
    spark: SparkSession, sf_dir: str, max_labelled: int = 200_000
) -> DataFrame:
    """Compute each document's importance weight and resample towards the documents labelled as good.

    The target set is the good documents among at most ``max_labelled`` labelled ones. The sampling fraction equals the
    fraction of labels that are good.
    """
    docs = read_documents(spark, sf_dir)
    labels = read_table(spark, sf_dir, "labels").filter("quality IN (0, 1)")
    target_docs = sample_labelled_texts(docs, labels, "quality", max_labelled).filter(
        "label"
    )
    sample_fraction = labels.agg(F.expr("coalesce(avg(quality), 1D)")).first()[0]
    return importance.resample(
        docs, importance.fit_importance_model(docs, target_docs), sample_fraction
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Train on ``url_labels`` if it exists, else on the seed labels."""
    has_labels = storage.exists(spark, f"{sf_dir}/url_labels.parquet")
    labels = (
        read_table(spark, sf_dir, "url_labels")
        if has_labels
        else url_filter.load_seed_labels(spark)
    )
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(
        pages, URL_RULES, url_filter.train_url_model(labels)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability in a mixture that flattens the source, language and topic shares.

    Topics come from the table's ``topic`` column, or are learned if that column is missing.
    """
    profiles, _ = mixing.materialize_profiles(
        read_documents(spark, sf_dir), ["doc_id", "source", "lang"]
    )
    return mixing.sample_mixture(profiles, fit_production_mixture(profiles))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the pattern-based spans.

    Spans cover the full regex match, so an assignment's span runs from its keyword to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, sf_dir)
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.CANDIDATE_PATTERN.kind
    )
    model = secret_scan.train_secret_model(bootstrap_samples(docs))
    return secret_scan.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(secret_scan.CANDIDATE_PATTERN.kind),
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and report the corpus-wide support of its links."""
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    aligned = alignment.align_documents(
        docs, *load_alignment_tokenizers(), [*count_cols, "groups", "pairs", "times"]
    )
    digest = F.expr("if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256")
    aligned = stored(
        aligned.select("doc_id", *count_cols, digest, "pairs", "times"), "aligned"
    )
    with_support = alignment.add_link_support(aligned, alignment.count_pairs(aligned))
    return with_support.select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents; return line counts and a digest of each remaining text."""
    dedup_config = line_dedup.LineDedupConfig(
        min_chars=40, min_documents=5, keeper="largest"
    )
    deduplicated = line_dedup.drop_duplicate_lines(
        read_documents(spark, sf_dir).select("doc_id", "text"), dedup_config
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    items = read_table(spark, sf_dir, "benchmark")
    bm25 = lexical_search.Bm25(k1_tenths=12, b_percent=25)
    return lexical_search.rank_documents(items, read_documents(spark, sf_dir), 20, bm25)
