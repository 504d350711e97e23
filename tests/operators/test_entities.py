"""Tests for pagination, request batching and outage alerts."""

import pytest
from pyspark.sql.functions import col, explode, lit, size, when

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    evaluate_column_function,
    make_df,
    ts,
)
from tidemark.operators import entities, lookups


@pytest.mark.parametrize("page_size", [1, 3, 4, 6, 7, 20])
def test_oldest_page_is_prefix_of_global_sort_order(page_size):
    timestamps = [ts("2024-01-01 09:59")] * 2 + [
        ts("2024-01-01 10:00"),
        ts("2024-01-01 10:30"),
        ts("2024-02-01"),
    ]
    sorted_rows = [
        (created_at, uuid)
        for created_at, uuid in zip(
            [*timestamps, None, None], [*"aacbab", None], strict=True
        )
    ]
    df = make_df("created_at timestamp_ntz, entity_uuid string", reversed(sorted_rows))
    assert_rows_equal(entities.get_oldest_page(df, page_size), sorted_rows[:page_size])


@pytest.mark.usefixtures("as_if_large")
def test_large_tenant_has_only_one_partial_batch(spark):
    keys_df = spark.range(0, 2_050, numPartitions=5).select(
        lit(None).cast("string").alias("tenant_id"),
        lit("code").alias("lookup_type"),
        when(col("id") % 2 == 0, col("id").cast("string")).alias("lookup_key"),
    )
    batches_df = lookups.build_request_batches(keys_df)
    assert_rows_equal(
        batches_df.select("batch_no", size("ids")), enumerate([100] * 20 + [50])
    )
    assert_rows_equal(batches_df.select(explode("ids")), keys_df.select("lookup_key"))


def test_get_payloads_do_not_depend_on_parameter_order():
    parameters = [[("b", "2"), ("a", "x")], [("a", "x"), ("b", "2")]]
    assert evaluate_column_function(
        lookups.sorted_values, parameters, "map<string,string>"
    ) == ["x2", "x2"]


@pytest.mark.parametrize(
    ("successful", "total", "ending"),
    [
        (18, 20, None),
        (17, 20, "*15.00%*"),
        (27, 32, "*15.62%*"),
        (0, 1_200, "*1,200*\n- Loss rate: *100.00%*"),
    ],
)
def test_outage_threshold_and_message_format(successful, total, ending):
    statuses = [[500, 200]] * successful + [[500, None]] * (total - successful)
    requests_df = make_df(
        "lookup_requests", [{"statuses": attempts} for attempts in statuses]
    )
    (message,) = collect_sorted_column(
        lookups.detect_run_outages(requests_df), "message"
    )
    assert message.endswith(ending) if ending else message is None
