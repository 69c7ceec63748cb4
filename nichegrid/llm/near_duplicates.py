"""Near-duplicate detection by LSH banding of min-max hash signatures, verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node, so any number of exact duplicates costs one comparison.
2. Nodes that match on a band share a bucket. Each is compared with the bucket's most central node, which resolves a
   bucket of near duplicates in linear time.
3. A bucket that still spans several connected components is unresolved: two of its nodes may match even though neither
   matches the centre. Comparing all pairs would be quadratic, so prefix filtering on the rarest shingles assigns its
   nodes to much finer buckets, which is guaranteed to keep every matching pair together.
4. In those buckets, nodes outside the largest component are sampled as pivots, more on each iteration, and compared
   with the members of other components until no such nodes remain.

No match within a bucket is missed, whatever its size, and no bucket is fully self-joined or collected in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.llm.shingles import MinMaxHasher, shingle_sets
from nichegrid.llm.tables import stored, uniform, with_struct_fields
from nichegrid.llm.words import map_texts
from nichegrid.operators.components import connected_components
from nichegrid.operators.joins import (
    lookup,
    materialize_with_broadcast_hint,
    sparse_lookup,
)
from nichegrid.session import materialize

_FIRST_PIVOTS = 8
_PIVOT_GROWTH = 8
_PAIRS_PER_COPY = 32

# doc_id may be null or duplicated, so it does not identify a text on its own.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no bucket. It drops steeply as
    similarity increases.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def reached(self, part: str, total: str) -> Column:
        """Check whether the ratio of two SQL counts meets the threshold, using exact integer arithmetic."""
        return F.expr(f"100L * ({part}) >= {self.percent}L * ({total})")


def find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null or blank texts match
    nothing. Duplicate rows get identical results. A row with a null id is kept only if all ids in its group are null.
    Texts are compared in full, regardless of length. Other columns are ignored, and empty input gives an empty
    result.
    """
    return _assign_groups(_with_text_hash(docs), likeness).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_duplicate_groups``, with all columns unchanged.

    If several rows share that id, only one is kept.
    """
    keyed = _with_text_hash(docs, F.struct("*").alias("doc"))
    rows = materialize(
        _assign_groups(keyed, likeness).select(*_ROW_KEY, "group_key", "kept")
    )
    groups = rows.groupBy("group_key").agg(
        F.expr("count(*) AS size"),
        F.expr("min(text_hash) FILTER (WHERE kept) AS chosen_text"),
    )
    duplicate_keys = materialize(
        lookup(rows, groups.filter("size > 1"), ["group_key"])
        .groupBy(*_ROW_KEY)
        .agg(
            F.expr("bool_or(kept AND text_hash = chosen_text) AS stays"),
            F.expr("count(*) AS repeats"),
        )
        .filter("NOT stays OR repeats > 1")
    )
    deduplicated = sparse_lookup(
        keyed, duplicate_keys.select(_ROW_KEY), _ROW_KEY, "left_anti"
    )
    retained_keys = duplicate_keys.filter("stays").select(_ROW_KEY)
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.union(
            sparse_lookup(keyed, retained_keys, _ROW_KEY, "left_semi").dropDuplicates(
                _ROW_KEY
            )
        )
    return deduplicated.select("doc.*")


def _with_text_hash(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text", *extra_cols
    )


def _assign_groups(keyed: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute the ``find_duplicate_groups`` result, plus ``text_hash`` and a ``group_key`` that works for null ids."""
    texts = keyed.select(*_ROW_KEY, "text")
    sketches = stored(
        with_struct_fields(texts, _minhash_sketch(likeness)).drop("text"), "sketches"
    )
    nodes = _build_nodes(sketches)
    members = _find_candidate_buckets(nodes)
    roots = _connected_components(
        members, _build_shingle_sets(texts, nodes, members, likeness), likeness
    )

    node_roots = lookup(nodes, roots, ["node"], "left").selectExpr(
        "fingerprint", "doc_id", "coalesce(root, node) AS root"
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return (
        lookup(
            sketches,
            lookup(node_roots.drop("doc_id"), component_ids, ["root"]),
            ["fingerprint"],
            "left",
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
        .withColumn(
            "group_key",
            F.expr(
                "struct(root, if(root IS NULL, struct(doc_id, text_hash), NULL) AS blank_row)"
            ),
        )
    )


def _minhash_sketch(likeness: SimilarityConfig) -> Column:
    hasher = MinMaxHasher.tuned(likeness.percent / 100, likeness.miss_rate)
    shingle_size = likeness.shingle_words

    def compute_sketches(texts: pa.Array) -> dict[str, list]:
        sets = list(shingle_sets(texts, shingle_size))
        return {
            "n_shingles": list(map(len, sets)),
            "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
            "buckets": list(map(hasher.buckets, sets)),
        }

    return map_texts(
        compute_sketches, "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, along with the key of its first row.

    The result is stored so that the generated ids stay stable.
    """
    first_row = F.expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash)) AS first_row"
    )
    sets = sketches.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    nodes = sets.agg(first_row, F.first("buckets").alias("buckets")).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return stored(
        nodes.select("*", "first_row.doc_id", "first_row.text_hash").drop("first_row"),
        "nodes",
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of each ``bucket`` of two or more, with its total collision count as ``centrality``."""
    members = nodes.selectExpr("explode(buckets) AS bucket", "node")
    collisions = lookup(
        members, members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    return materialize(
        collisions.selectExpr(
            "bucket", "node", "sum(count - 1) OVER (PARTITION BY node) AS centrality"
        )
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Store ``shingles`` only for each ``node`` that shares a bucket, since the sets are larger than their texts."""
    candidates = nodes.select(*_ROW_KEY, "node").join(members, "node", "left_semi")
    shingle_size = likeness.shingle_words

    def compute_shingles(batch: pa.Array) -> dict[str, list]:
        return {
            "shingles": [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch, shingle_size)
            ]
        }

    node_texts = (
        sparse_lookup(texts, candidates, _ROW_KEY).select("node", "text").distinct()
    )
    return stored(
        with_struct_fields(
            node_texts, map_texts(compute_shingles, "shingles array<bigint>")
        ).drop("text"),
        "sets",
    )


def _connected_components(
    members: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a smaller one by verified matches."""
    centres = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, node)).node AS centre")
    )
    centre_pairs = materialize(
        lookup(members.drop("centrality"), centres, ["bucket"]).filter("node != centre")
    )
    roots = materialize_with_broadcast_hint(
        connected_components(
            _confirmed(
                centre_pairs.selectExpr("centre AS a", "node AS b"), sets, likeness
            )
        )
    )

    unresolved_sets = sets.join(
        materialize_with_broadcast_hint(
            _unresolved_bucket_members(centre_pairs, roots).select("node").distinct()
        ),
        "node",
        "left_semi",
    )
    members = materialize(_prefix_filter_buckets(unresolved_sets, likeness))
    n_pivots = _FIRST_PIVOTS
    while not (
        unresolved := materialize(_unresolved_bucket_members(members, roots))
    ).isEmpty():
        is_pivot = F.expr("component != largest") & (
            uniform(f"pivots {n_pivots}", "node") * F.col("strays") < n_pivots
        )
        edges = _confirmed(
            _pivot_pairs(unresolved, unresolved.filter(is_pivot)), sets, likeness
        )
        roots = materialize_with_broadcast_hint(
            connected_components(edges.union(roots.select("root", "node")))
        )
        members = (
            unresolved.filter(~is_pivot)
            .filter(f"strays > {n_pivots}")
            .select(members.columns)
        )
        if members.isEmpty():
            break
        n_pivots *= _PIVOT_GROWTH
    return roots


def _confirmed(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
    sizes = F.expr(
        "struct(size(array_intersect(of_a, of_b)) AS common, size(of_a) + size(of_b) AS total)"
    )
    compared = with_struct_fields(_with_sets(pairs, sets), sizes)
    return compared.filter(likeness.reached("common", "total - common")).select(
        "a", "b"
    )


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the distinct pairs to their shingle sets, as ``of_a`` and ``of_b``.

    A cluster's centre appears in all of its pairs, and Spark cannot detect that skew while the rows are still narrow.
    The join is therefore salted: a hot node's set is replicated once per ``_PAIRS_PER_COPY`` pairs, and each pair picks
    a replica by hashing its other node.
    """
    pairs = materialize(pairs.distinct())
    degrees = (
        pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    hot_nodes = materialize_with_broadcast_hint(
        degrees.selectExpr("node", f"ceil(count / {_PAIRS_PER_COPY}) AS copies").filter(
            "copies > 1"
        )
    )
    salted_sets = lookup(sets, hot_nodes, ["node"], "left")
    salted_sets = salted_sets.selectExpr(
        "node", "explode(sequence(1L, nvl(copies, 1)))", "shingles"
    )
    for side, other in ("ab", "ba"):
        pairs = lookup(pairs, hot_nodes.withColumnRenamed("node", side), [side], "left")
        pairs = pairs.withColumn(
            f"copy_{side}", F.expr(f"1 + pmod(xxhash64({other}), nvl(copies, 1))")
        ).drop("copies")
    for side in "ba":
        pairs = lookup(
            pairs,
            salted_sets.toDF(side, f"copy_{side}", f"of_{side}"),
            [side, f"copy_{side}"],
        )
    return pairs


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, each labelled with its ``component``.

    ``largest`` is the bucket's largest component, and ``strays`` is the number of members outside it.
    """
    labelled = lookup(members, roots, ["node"], "left").selectExpr(
        *members.columns, "coalesce(root, node) AS component"
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr("sum(count) - max(count) AS strays"),
        )
    )
    return lookup(labelled, bucket_stats.filter("strays > 0"), ["bucket"])


def _prefix_filter_buckets(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` of ``n`` shingles to a ``bucket`` for every shingle that could be a match's first overlap.

    This is the prefix and positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). With all sets sorted in one global order, rarest shingles first, the overlap of two sets is bounded by the
    shingles remaining from their first common one. This gives ``reach``, the largest set size the node can match in
    that bucket. A document's unique shingles sort first and lower its reach, so boilerplate and weakly similar
    documents produce no candidates.
    """
    shingles = sets.selectExpr(
        "node", "size(shingles) AS n", "explode(shingles) AS bucket"
    )
    shared = lookup(
        shingles, shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), F.desc("bucket"))
    )
    prefixes = materialize(
        shared.withColumn("remaining", suffix_length)
        .filter(likeness.reached("remaining", "n"))
        .selectExpr(
            "bucket",
            "node",
            "n",
            f"remaining * {100 + likeness.percent}L div {likeness.percent} - n AS reach",
        )
    )
    # The smaller set of a matching pair always has reach >= n, so those sets determine each bucket's size bounds.
    size_bounds = (
        prefixes.filter("reach >= n")
        .groupBy("bucket")
        .agg(F.expr("min(n) AS least"), F.expr("max(reach) AS most"))
    )
    return lookup(
        prefixes, size_bounds, ["bucket"], "left_semi", "reach >= least AND n <= most"
    )


def _pivot_pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Pair each pivot with its bucket's members in other components, if each size is within the other's ``reach``."""
    pivots = pivots.selectExpr(
        "bucket",
        *(f"{name} AS pivot_{name}" for name in ("node", "component", "n", "reach")),
    )
    join_condition = (
        "component != pivot_component AND n <= pivot_reach AND pivot_n <= reach"
    )
    pairs = lookup(members, pivots, ["bucket"], where=join_condition)
    return pairs.selectExpr(
        "least(node, pivot_node) AS a", "greatest(node, pivot_node) AS b"
    )
