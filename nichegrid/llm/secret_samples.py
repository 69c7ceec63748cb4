"""Synthetic training samples for the secret scanner, for users without labelled data.

Ordinary identifiers are built from corpus words and common code words, so that long words in the corpus's languages
are not misclassified as keys. Random strings are hash digests encoded in the alphabets that keys typically use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.llm.tables import bounded_sample, stored

# Words that are common in variable names, file names and URLs.
CODE_WORDS = """
    abstract access account action adapter add api application array async auth base bean buffer build builder cache
    callback check child class client code com component config connection content context controller count create
    current data database date default delete description docs document download element error event exception factory
    field file filter find format function get group handler header html http id image index info init input instance
    interface item java json key length lib list listener load local log main manager map max message method min model
    module name new node null number object option org output page parameter parse path pointer pool process property
    provider query read request resource response result script server service session set settings size source src
    start state static status stream string system table target task test text thread time timeout type update url user
    util value version view window with write xml
""".split()

# SQL expressions that build an identifier from a corpus word, two code words and a number.
_IDENTIFIER_STYLES = (
    "word",
    "upper(word)",
    "lower(word) || initcap(first) || initcap(second)",
    "initcap(first) || initcap(second) || initcap(word) || (number % 100)",
    "concat_ws('_', first, lower(word), second)",
    "upper(concat_ws('_', second, word, first))",
    "concat_ws('-', second, lower(word), string(number))",
    "concat_ws('/', first, string(1990 + number % 40), lpad(1 + number % 12, 2, '0'), lower(word))",
    "word || repeat(elt(1 + number % 3, '-', '_', right(word, 1)), number % 8)",
)

# Digest encodings: lower- and upper-case hex, Base64, URL-safe Base64, and mixed-, upper- and lower-case alphanumeric.
_KEY_STYLES = (
    "left(digest, 32)",
    "upper(right(digest, 32))",
    "left(base64, 32)",
    "translate(substr(base64, 33, 32), '+/', '-_')",
    "translate(reverse(left(base64, 32)), '+/', '')",
    "upper(translate(substr(base64, 9, 32), '+/', ''))",
    "lower(translate(substr(base64, 41, 32), '+/', ''))",
)


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 2_000, max_words: int = 30_000
) -> DataFrame:
    """Generate (``text``, ``is_random``) samples from up to ``max_words`` distinct words in ``max_documents`` docs."""
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")

    def pick_code_word(col_name: str) -> Column:
        return code_words[
            F.pmod(F.hash("word", F.lit(col_name)), F.lit(len(CODE_WORDS)))
        ].alias(col_name)

    sampled_ids = bounded_sample(
        docs.select("doc_id"), ["doc_id"], max_documents
    ).selectExpr("doc_id AS chosen")
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), F.expr("doc_id <=> chosen"), "left_semi"
    )
    corpus_words = texts.selectExpr(
        "explode(regexp_extract_all(text, '[A-Z]?[a-z]{3,}', 0)) AS word"
    ).distinct()
    builtin_words = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(code_words)
    )
    components = (
        bounded_sample(stored(corpus_words, "words"), ["word"], max_words)
        .union(builtin_words)
        .select(
            "word",
            pick_code_word("first"),
            pick_code_word("second"),
            F.expr("pmod(hash(word), 100000) AS number"),
        )
        .selectExpr(
            "*", "sha2(word, 256) AS digest", "base64(unhex(sha2(word, 512))) AS base64"
        )
    )
    sample_exprs = [f"{style}, false" for style in _IDENTIFIER_STYLES] + [
        f"{style}, true" for style in _KEY_STYLES
    ]
    return components.selectExpr(
        f"stack({len(sample_exprs)}, {', '.join(sample_exprs)}) AS (text, is_random)"
    )
