"""Test the join, ranking and graph operators used by the jobs, including their large-input code paths."""

import random

import pytest
from pyspark.sql import functions as F

from nichegrid.operators import joins
from nichegrid.operators.components import connected_components
from nichegrid.operators.joins import (
    MAX_BROADCAST_ROWS,
    filter_by_keys,
    lookup,
    materialize_with_broadcast_hint,
    sparse_lookup,
)
from nichegrid.operators.ranking import (
    with_row_number,
    with_running_total,
    top_k_per_group,
)
from tests.builders import frame, rows, settings, force_many_partitions


@pytest.mark.parametrize("max_listed", [1, 100])
def test_filter_by_keys_via_predicate_or_join(spark, max_listed):
    keys = ["it's", "${a}\\", "é", "other", None]
    facts_df = frame(spark, "key string", [(key,) for key in keys * 2])
    keys_df = frame(spark, "key string", [(key,) for key in (*keys[:3], "it's", None)])
    assert rows(filter_by_keys(facts_df, keys_df, "key", max_listed)) == sorted(
        (key,) for key in keys[:3] * 2
    )
    assert rows(filter_by_keys(facts_df, keys_df.limit(0), "key", max_listed)) == []


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, id % 500) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(1000).groupBy(F.expr("id % 500 AS key")).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup(facts_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("count").alias("n"), F.max("value"))
        )
        assert sum(row.n for row in totals_df.collect()) == 120_000
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("size", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_broadcast_hint_applies_only_within_row_limit(spark, size):
    with force_many_partitions(spark):
        joined_df = lookup(
            spark.range(5), materialize_with_broadcast_hint(spark.range(size)), ["id"]
        )
        assert len(joined_df.collect()) == 5
        assert (
            "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == (size <= MAX_BROADCAST_ROWS)


@pytest.mark.parametrize(
    ("max_rows", "max_blocks"),
    [(1000, 100), (0, 100), (0, 1)],
    ids=["broadcast", "filtered", "overfull filter"],
)
def test_sparse_lookup_matches_regular_lookup(spark, monkeypatch, max_rows, max_blocks):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", max_blocks)
    keys = [(i, f"k{i % 7}") for i in range(600)] + [
        (None, "k0"),
        (None, None),
        (3, None),
    ]
    facts_df = frame(
        spark,
        "a bigint, b string, `x.y` int",
        [(*key, value) for key in keys for value in (1, 1, 2)],
    )
    lookup_df = frame(
        spark,
        "a bigint, b string, mark int",
        [(*key, 9) for key in (*keys[::3], (None, None), (-1, "k"))],
    )
    for how in ("inner", "left_semi", "left_anti"):
        assert rows(sparse_lookup(facts_df, lookup_df, ["a", "b"], how)) == rows(
            lookup(facts_df, lookup_df, ["a", "b"], how)
        )


def test_sparse_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        sparse_lookup(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )


def test_sparse_lookup_filters_most_unmatched_rows_before_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "lookup", lambda facts, *_: facts)
    assert (
        10_000
        <= sparse_lookup(
            spark.range(200_000), spark.range(0, 200_000, 20), ["id"]
        ).count()
        < 10_400
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_per_group_with_and_without_salting(spark, threshold):
    df = spark.range(900).selectExpr("if(id < 898, 0, id) AS key", "id")
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        top_rows = rows(top_k_per_group(df, ["key"], [F.desc("id")], 3))
    assert top_rows == [
        (0, 895, 3),
        (0, 896, 2),
        (0, 897, 1),
        (898, 898, 1),
        (899, 899, 1),
    ]


@pytest.mark.parametrize("at_most", [None, 500])
@pytest.mark.parametrize("size", [0, 500])
def test_row_numbers_are_consecutive(spark, size, at_most):
    with force_many_partitions(spark):
        numbered_df = with_row_number(
            spark.range(size).repartition(3),
            [F.expr("id % 3"), F.desc("id")],
            "pos",
            at_most,
        )
        expected_order = sorted(range(size), key=lambda value: (value % 3, -value))
        assert rows(numbered_df.select("pos", "id")) == list(enumerate(expected_order))


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(200).selectExpr("id % 2 AS key", "id")
    with force_many_partitions(spark):
        totals = rows(
            with_running_total(df, ["key"], F.expr("id DIV 30"), ["id"], "id")
        )
    assert totals == sorted(
        (i % 2, i, sum(range(i % 2, i, 2)), sum(range(i % 2, 200, 2)))
        for i in range(200)
    )


@pytest.mark.parametrize("single_task_edges", [0, 10_000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, single_task_edges):
    nodes = random.Random(1).sample(range(-(2**62), 2**62, 2**40), 330)
    path = nodes[:200]
    star = nodes[200:300]
    cycle = nodes[300:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    result_df = connected_components(
        frame(spark, "a bigint, b bigint", edges), single_task_edges
    )
    assert rows(result_df) == sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
