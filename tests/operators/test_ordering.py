"""Tests that the skew-resistant ordering operators match plain window functions and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    desc_nulls_last,
    hour,
    lag,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    signum,
    spark_partition_id,
    struct,
    timestamp_add,
    when,
)

from tests.support import assert_rows_equal, make_df, ts
from tidemark.functions.times import at
from tidemark.operators.ordering import (
    compute_preceding_max,
    get_latest_per_key,
    with_row_number,
    with_lag_and_lead,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows with unique timestamps spanning several days. Half of the rows have a null key."""
    hashed_value = pmod(F.hash("id"), lit(7))
    return spark.range(0, 3_000, numPartitions=6).select(
        when(col("id") % 2 == 1, col("id") % 31).alias("key"),
        timestamp_add("SECOND", col("id") * 97, at(ts("2024-03-09"))).alias("time"),
        nullif(hashed_value, lit(0)).alias("value"),
    )


def test_latest_per_key_returns_whole_row_and_ranks_nulls_lowest():
    versions = [
        (1, 1, "z"),
        (1, 2, None),
        (1, None, "y"),
        (None, 1, "a"),
        (None, 1, "b"),
    ]
    df = make_df("key int, version int, note string", versions)
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["version"]), [(1, 2, None), (None, 1, "b")]
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_number_matches_window_function(skewed, within):
    df = skewed.drop("time")
    order_by = [desc_nulls_last("value"), "key"]
    expected_df = df.withColumn(
        "rn", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_rows_equal(with_row_number(df, order_by, within=within), expected_df)


def test_row_number_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 8_000, numPartitions=8).select(
        signum(col("id") + 1).alias("value")
    )
    numbered_df = with_row_number(duplicates_df, ["value"]).select(
        "rn", spark_partition_id().alias("task")
    )
    assert_rows_equal(numbered_df.select("rn"), [(rn,) for rn in range(1, 8_001)])
    assert numbered_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 3_000


def test_lag_and_lead_match_window_functions(skewed):
    key_window = Window.partitionBy("key").orderBy("time")
    value_struct = struct("value")
    expected_df = skewed.select(
        "*", lag(value_struct).over(key_window), lead(value_struct).over(key_window)
    )
    assert_rows_equal(
        with_lag_and_lead(skewed, ["key"], "time", ["value"]), expected_df
    )


def test_preceding_max_excludes_ties(skewed):
    trending_df = skewed.withColumn(
        "value", col("value") * 40 + dayofmonth("time") * 24 + hour("time")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = trending_df.select(
        "key", "time", F.max("value").over(preceding_window)
    )
    with_ties_df = trending_df.union(trending_df.withColumn("value", col("value") - 1))
    assert_rows_equal(
        compute_preceding_max(with_ties_df, ["key"], ["time"], "value"), expected_df
    )
