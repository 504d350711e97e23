"""Tests for null-safe joins, salted joins and connected components."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_rows_equal, get_executed_plan, make_df
from tidemark.operators.graph import connected_components
from tidemark.operators.joins import (
    many_to_many_join,
    null_safe_join,
    null_safe_anti_join,
)


def test_anti_join_null_key_matches_only_null_keys():
    left_df = make_df("key string", [("a",), ("b",), ("b",), (None,)])
    assert_rows_equal(
        null_safe_anti_join(left_df, make_df("key string", [("a",), (None,)]), ["key"]),
        [("b",), ("b",)],
    )
    assert_rows_equal(
        null_safe_anti_join(left_df, make_df("key string", [("b",)]), ["key"]),
        [("a",), (None,)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    skewed_df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    assert "skew=true" in get_executed_plan(
        null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("rows_per_stripe", [20, 2_000])
def test_many_to_many_join_returns_each_pair_once(rows_per_stripe):
    left_rows = [
        (key, 0)
        for key in ["both"] * 90
        + [None] * 30
        + ["left"] * 50
        + ["right", "rare", "alone"]
    ]
    right_rows = [
        (key, i % 3)
        for i, key in enumerate(
            ["both"] * 70 + [None] * 25 + ["right"] * 50 + ["left", "rare"]
        )
    ]
    input_dfs = make_df("key string, a int", left_rows), make_df(
        "key string, b int", right_rows
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left_rows
        for right_key, b in right_rows
        if left_key == right_key
    ]
    assert_rows_equal(many_to_many_join(*input_dfs, ["key"], rows_per_stripe), expected)


def test_many_to_many_join_distributes_hot_key_across_partitions():
    hot_key_df = make_df("key string", [("unknown",)] * 200)
    partition_counts_df = (
        many_to_many_join(hot_key_df, hot_key_df, ["key"], 20)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.3


@pytest.mark.parametrize("rows_per_stripe", [20, 2_000])
def test_many_to_many_join_uses_sort_merge_join_for_small_inputs(rows_per_stripe):
    duplicates_df = make_df("key string", [("unknown",)] * 30)
    assert "SortMergeJoin" in get_executed_plan(
        many_to_many_join(duplicates_df, duplicates_df, ["key"], rows_per_stripe)
    )


def test_connected_components_with_long_random_chain_star_and_self_loop():
    chain_nodes = random.Random(1).sample(range(1_000), 1_000)
    star_edges = [(5_000, leaf) for leaf in range(2_000, 2_300)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *star_edges,
        *star_edges,
        (9_000, 9_000),
    ]
    expected = [(node, 0) for node in range(1, 1_000)] + [
        (node, 2_000) for node in [*range(2_001, 2_300), 5_000]
    ]
    assert_rows_equal(connected_components(make_df("a int, b int", edges)), expected)
