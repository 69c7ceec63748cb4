"""Rank all documents against each query item with BM25, for example to find benchmark items in a corpus.

A document's score depends only on its frequencies of the query terms (its *bag* of words) and its length norm ``m``.
Documents with the same bag and norm form a group that is scored once, however many duplicates and near-duplicates it
contains.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Scores are integers, so
their sums do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from nichegrid.llm.tables import stored, with_struct_fields
from nichegrid.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    get_bytes_and_offsets,
    cut,
    map_texts,
)
from nichegrid.operators.ranking import top_k_per_group
from nichegrid.session import materialize

# A bag is a packed array of these entries, sorted by term id.
_BAG_ENTRY_DTYPE = np.dtype([("term", "<i4"), ("tf", "<i4")])

# Lowercases the bytes that can be part of a term and maps all others to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with ``k1`` in tenths and ``b`` in percent. Every division rounds down."""

    k1_tenths: int = 12
    b_percent: int = 25

    def length_norm(self, n_terms_col: str, n_docs: int, n_corpus_terms: int) -> Column:
        """Return the length norm ``m``, which is 100 for a document of average length."""
        relative_length = f"(cast({n_terms_col} AS decimal(12)) * {self.b_percent * n_docs}BD) div {max(n_corpus_terms, 1)}BD"
        return F.expr(f"{100 - self.b_percent} + {relative_length}")

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the inverse document frequency of each term, scaled by 1,000."""
        idf = (
            1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs.tolist()
        )
        return np.fromiter(map(math.floor, idf), np.int64, len(doc_freqs))

    def saturation(self, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Return ``tf / (tf + k1 * m / 100)``, scaled by 1,000,000."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * m)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query items: their ``ids``, their shared ``vocabulary`` and each item's term frequencies."""

    ids: pa.Array
    vocabulary: pa.Array
    terms: list[Counter[int]]

    @classmethod
    def of(cls, items: pa.Table) -> _QueryBlock:
        words = _extract_terms(items["text"].combine_chunks())
        counts_by_id = defaultdict(Counter)
        for item_id, (start, stop) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds), strict=True
        ):
            counts_by_id[item_id].update(words.codes[start:stop].tolist())
        return cls(
            pa.array(list(counts_by_id), items["item_id"].type),
            words.distinct,
            list(counts_by_id.values()),
        )


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``items`` must have ``item_id`` and ``text``, and ``docs`` must have ``doc_id`` and ``text``; other columns are
    ignored. Texts are never truncated, and null or empty texts have no terms. Ties are broken by the smaller id.
    ``docs`` is not deduplicated, so each duplicate row is ranked separately. Documents with a null id count towards the
    corpus statistics but are not returned. Items with the same id are merged into one query over their distinct texts.
    If either input is empty, the result is empty.

    Items are sent to the tasks in blocks of about ``block_bytes`` of text. Each block requires one scan of the corpus.
    """
    items = materialize(items.select("item_id", "text").filter("text != ''").distinct())
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    blocks = (
        items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    return reduce(
        DataFrame.union,
        [stored(_rank_for_block(block, docs, k, bm25), "ranked") for block in blocks],
    )


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct ``bag`` and ``m``, with the group's ``k`` smallest document ids as ``members``.

    No other member can reach the top ``k``. Rows are sorted by a hash, but the bag is also part of the grouping key, so
    collisions cannot merge groups. Each task prunes its rows before the shuffle, so a group of any size shuffles at
    most ``k`` rows per task.
    """
    group_keys = ["digest", "m", "bag"]
    top_members = top_k_per_group(
        bags.withColumn("digest", F.xxhash64("bag", "m")), group_keys, ["doc_id"], k
    )
    return (
        top_members.groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
        .drop("digest")
    )


def _rank_for_block(block: DataFrame, docs: DataFrame, k: int, bm25: Bm25) -> DataFrame:
    queries = _QueryBlock.of(block.toArrow())
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    bags = stored(
        with_struct_fields(texts, _bag_of_words(queries.vocabulary)).drop("text"),
        "bags",
    )
    n_docs, n_corpus_terms = bags.selectExpr(
        "count_if(n_terms > 0)", "coalesce(sum(n_terms), 0)"
    ).first()
    idf = bm25.weights(_document_frequencies(bags, len(queries.vocabulary)), n_docs)
    m = bm25.length_norm("n_terms", n_docs, n_corpus_terms)
    groups = group_identical_bags(
        bags.filter("doc_id IS NOT NULL AND length(bag) > 0").select(
            "doc_id", "bag", m.alias("m")
        ),
        k,
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["bag"]):
                yield _top_k_bag_groups(batch[chunk], queries, idf, bm25, k)

    schema = (
        StructType([block.schema["item_id"]])
        .add("score", LongType())
        .add("members", ArrayType(LongType()))
    )
    # The top k groups are enough: their first members outrank every member of a lower-ranked group.
    top_groups = top_k_per_group(
        groups.mapInArrow(search_partition, schema),
        ["item_id"],
        [F.desc("score"), F.expr("members[0]")],
        k,
    )
    members = top_groups.select(
        "item_id", "score", F.explode("members").alias("doc_id")
    )
    ranked = top_k_per_group(members, ["item_id"], [F.desc("score"), "doc_id"], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    return TokenizedTexts.of(
        cut(
            data.tobytes().translate(_TERM_TRANSLATION_TABLE),
            offsets[1:],
            pa.large_string(),
        )
    )


def _bag_of_words(vocabulary: pa.Array) -> Column:
    """Return a struct column with each text's total ``n_terms`` and its ``bag`` of in-vocabulary terms."""

    def build_bags(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = _extract_terms(texts)
        term_ids = (
            pc.index_in(words.distinct, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        keys, counts = np.unique(
            (words.owners << 32 | term_ids)[term_ids >= 0], return_counts=True
        )
        entries = np.rec.fromarrays([keys & 2**32 - 1, counts], _BAG_ENTRY_DTYPE)
        ends = (
            np.searchsorted(keys >> 32, np.arange(len(texts)), side="right")
            * _BAG_ENTRY_DTYPE.itemsize
        )
        return {
            "n_terms": words.counts,
            "bag": cut(entries.tobytes(), ends, pa.large_binary()).cast(pa.binary()),
        }

    return map_texts(build_bags, "n_terms bigint, bag binary")


def _document_frequencies(bags: DataFrame, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                get_bytes_and_offsets(batch["bag"])[0].view(_BAG_ENTRY_DTYPE)["term"],
                minlength=vocab_size,
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "df": counts[counts > 0]}
        )

    partial_counts = bags.select("bag").mapInArrow(
        count_partition, "term bigint, df bigint"
    )
    doc_freqs = np.zeros(vocab_size, np.int64)
    term_ids, counts = partial_counts.groupBy("term").sum("df").toArrow().columns
    doc_freqs[term_ids.to_numpy()] = counts.to_numpy()
    return doc_freqs


def _top_k_bag_groups(
    groups: pa.RecordBatch, queries: _QueryBlock, idf: np.ndarray, bm25: Bm25, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` groups in the batch, scored term-at-a-time over an inverted index."""
    data, offsets = get_bytes_and_offsets(groups["bag"])
    entries = data.view(_BAG_ENTRY_DTYPE)
    term_order = np.argsort(entries["term"], kind="stable")
    term_ids = entries["term"][term_order]
    tf = entries["tf"][term_order].astype(np.int64)
    group_indices = np.repeat(
        np.arange(len(groups)), np.diff(offsets) // _BAG_ENTRY_DTYPE.itemsize
    )[term_order]
    impacts = idf[term_ids] * bm25.saturation(tf, groups["m"].to_numpy()[group_indices])
    posting_offsets = np.searchsorted(term_ids, np.arange(len(idf) + 1)).tolist()
    min_doc_ids = pc.list_element(groups["members"], 0).to_numpy()

    hits = []
    for query_idx, query_terms in enumerate(queries.terms):
        scores = np.zeros(len(groups), np.int64)
        for term_id, query_tf in query_terms.items():
            postings = slice(posting_offsets[term_id], posting_offsets[term_id + 1])
            scores[group_indices[postings]] += query_tf * impacts[postings]
        candidates = np.flatnonzero(scores >= max(np.sort(scores)[-k:][0], 1))
        top_k = candidates[
            np.lexsort((min_doc_ids[candidates], -scores[candidates]))[:k]
        ]
        hits.append((np.full(len(top_k), query_idx), scores[top_k], top_k))
    query_idx, score, group_idx = map(np.concatenate, zip(*hits, strict=True))
    return pa.record_batch(
        {
            "item_id": queries.ids.take(query_idx),
            "score": score,
            "members": groups["members"].take(group_idx),
        }
    )
