"""Deduplicate lines shared by many documents, such as menus, notices and licences, keeping them in only one.

1. Each sufficiently long line is reduced to a 128-bit hash, its document key and its position. Later steps do not
   carry the text.
2. The hashes are range-partitioned and sorted by hash, then by document and position. The first row for a hash is the
   occurrence to keep, and the following rows are its duplicates.
3. Skewed hashes are salted into splits that are sorted independently. The first rows of the splits are then compared.
4. The duplicates are aggregated into one compressed bitmap per document, which marks the lines to keep.

Only native Spark expressions are used. A bitmap is an array of 64-bit words, least significant bit first, that stores
only the words with a cleared bit. Each entry holds the word's ``bits`` and the number of all-ones words ``skipped``
before it. All bits after the last word are implicitly set, so an empty bitmap keeps every line.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.llm.tables import let, stored, uniform, with_struct_fields
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.session import get_shuffle_partitions

# The id alone does not identify a text, since it may be null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]
_HASH_COLUMNS = ["hash_high", "hash_low"]

_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 32


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings. Lines are compared after trimming whitespace and lowercasing A to Z.

    A line with at least ``min_chars`` characters that appears in at least ``min_documents`` documents is kept only in
    the one with the largest or smallest id, as set by ``keeper``. That document keeps every occurrence of the line, or
    only the first if ``once`` is set.
    """

    min_chars: int = 40
    min_documents: int = 5
    keeper: Literal["largest", "smallest"] = "largest"
    once: bool = False


def build_keep_bitmaps(
    docs: DataFrame, shared: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``keep`` bitmap of every document that has lines to drop.

    Texts are split on line feeds and never truncated, and a null text counts as one empty line. Rows with the same id
    count as one document. So do all rows with a null id, which keep a duplicate line only if no other document has it.
    Other columns are ignored, and empty input gives an empty result.
    """
    duplicates = _find_duplicate_lines(
        stored(_hash_lines(docs, shared.min_chars), "lines"), shared
    )
    bitmap_words = (
        duplicates.repartition(*_ROW_KEY)
        .groupBy(*_ROW_KEY, F.expr("shiftright(position, 6) AS word"))
        .agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
    )

    def compress_bitmap(words: Column) -> Column:
        def encode_word(word: Column, index: Column) -> Column:
            skipped = word["word"] - F.coalesce(
                F.get(words, index - 1)["word"] + 1, F.lit(0)
            )
            return F.struct(skipped.alias("skipped"), word["bits"].alias("bits"))

        return F.transform(words, encode_word)

    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return bitmap_words.groupBy(*_ROW_KEY).agg(
        let(sorted_words, compress_bitmap).alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` by its bitmap, and add ``n_lines`` (before filtering) and ``n_dropped``.

    No rows are dropped. A row with no matching bitmap, such as one whose text changed after the bitmaps were built,
    keeps its text unchanged, even if null. Input columns with the same name as an output column are overwritten.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    bitmap_words = F.expr(
        "flatten(transform(keep, word -> array_append(array_repeat(-1L, word.skipped), word.bits)))"
    )

    def filter_lines(words: Column) -> Column:
        def is_bit_set(_: Column, index: Column) -> Column:
            return (
                F.getbit(
                    F.coalesce(F.get(words, F.shiftright(index, 6)), F.lit(-1)),
                    index % 64,
                )
                == 1
            )

        return F.array_join(F.filter(_split_lines("doc.text"), is_bit_set), "\n")

    output_cols = {
        "text": F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(
            let(bitmap_words, filter_lines)
        ),
        "n_lines": F.size(_split_lines("doc.text")).cast("long"),
        "n_dropped": F.expr(
            "coalesce(aggregate(keep, 0L, (so_far, word) -> so_far + bit_count(~word.bits)), 0)"
        ),
    }
    doc = F.col("doc")
    for name, value in output_cols.items():
        doc = doc.withField(name, value)
    # Bitmaps grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return lookup(keyed, bitmaps.hint("shuffle_hash"), _ROW_KEY, "left").select(
        F.inline(F.array(doc))
    )


def drop_duplicate_lines(
    docs: DataFrame, shared: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines across ``docs`` by running ``build_keep_bitmaps`` and then ``apply_bitmaps``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, shared))


def _split_lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = keyed.select(
        *_ROW_KEY, F.posexplode(_split_lines("text")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(" \t\n\v\f\r"))
    trimmed_lines = with_struct_fields(
        lines, F.struct(trimmed.alias("bare"), F.length(trimmed).alias("chars"))
    )
    # ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so use it only on ASCII lines.
    ascii_lowercased = F.translate(
        "bare", string.ascii_uppercase, string.ascii_lowercase
    )
    dedup_key = F.when(
        F.octet_length("bare") == F.col("chars"), F.lower("bare")
    ).otherwise(ascii_lowercased)
    eligible_lines = trimmed_lines.filter(F.col("chars") >= min_chars).withColumn(
        "key", dedup_key
    )
    return eligible_lines.select(
        *(F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        *_ROW_KEY,
        "position",
    )


def _find_duplicate_lines(lines: DataFrame, shared: LineDedupConfig) -> DataFrame:
    """Return the row key and position of each line to drop."""
    precedence = "~doc_id" if shared.keeper == "largest" else "doc_id"
    lines = _split_skewed_hashes(lines).withColumns(
        {"unnamed": F.isnull("doc_id"), "precedence": F.expr(precedence)}
    )
    split_keys = [*_HASH_COLUMNS, "stretch"]
    doc_order = ["unnamed", "precedence"]
    occurrence = F.struct(*doc_order, "position")
    window = Window.partitionBy(*split_keys)
    ranked = (
        lines.repartitionByRange(*split_keys)
        .sortWithinPartitions(*split_keys, *doc_order, "position")
        .withColumn(
            "first", F.first(occurrence).over(window.orderBy(*doc_order, "position"))
        )
        .withColumn("nth_document", F.dense_rank().over(window.orderBy(*doc_order)))
        .withColumn("documents", F.max("nth_document").over(window))
    )
    candidates = stored(
        ranked.filter(f"is_cut OR documents >= {shared.min_documents}"), "repeats"
    )

    split_stats = (
        candidates.filter("is_cut AND nth_document = 1")
        .select(*split_keys, "first", "documents")
        .distinct()
    )
    hash_stats = split_stats.groupBy(*_HASH_COLUMNS).agg(
        F.min("first").alias("first_of_all"), F.sum("documents").alias("all_documents")
    )
    first_occurrence = F.coalesce("first_of_all", "first")
    is_duplicate = (
        occurrence != first_occurrence
        if shared.once
        else F.struct(*doc_order) != first_occurrence.dropFields("position")
    )
    is_frequent = F.coalesce("all_documents", "documents") >= shared.min_documents
    return (
        lookup(
            candidates,
            materialize_with_broadcast_hint(hash_stats),
            _HASH_COLUMNS,
            "left",
        )
        .filter(is_frequent & is_duplicate)
        .select(*_ROW_KEY, "position")
    )


def _split_skewed_hashes(lines: DataFrame) -> DataFrame:
    """Salt skewed hashes, adding the salt as ``stretch`` and whether the hash is salted as ``is_cut``.

    The salt is derived from ``doc_id``, so a document's rows for a hash stay in one split. Skewed hashes are detected
    from a sample, and there are at most a few per partition. The sample affects only the plan, not the deduplication
    result.
    """
    lines_per_split = lines.count() / (
        get_shuffle_partitions(lines.sparkSession) * _SPLITS_PER_PARTITION
    )
    sample = lines.filter(
        uniform("crowding", *_ROW_KEY, "position") * lines_per_split
        < _SAMPLES_PER_SPLIT
    )
    split_counts = sample.groupBy(*_HASH_COLUMNS).agg(
        F.ceil(F.count("*") / _SAMPLES_PER_SPLIT).alias("stretches")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("doc_id"), "stretches"), F.lit(0))
    with_split_counts = lookup(
        lines,
        materialize_with_broadcast_hint(split_counts.filter("stretches > 1")),
        _HASH_COLUMNS,
        "left",
    )
    return with_split_counts.withColumns(
        {"stretch": salt, "is_cut": F.isnotnull("stretches")}
    ).drop("stretches")
