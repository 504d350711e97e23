"""Tests that sketch error bounds hold on inputs too large for the sketches to be exact."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_add, when

from tests.support import ts
from tidemark.functions.times import at
from tidemark.operators import sketches

N_ROWS = 400_000


@pytest.fixture
def events(spark):
    """Return two days of error events with 0-400 s landing delays. Actor -1 causes 0.5% of them and actor -2 0.2%."""
    row_id = col("id")
    start_time = at(ts("2024-01-01"))
    return spark.range(0, N_ROWS, numPartitions=16).select(
        (row_id % 300_000).alias("event_id"),
        lit(1).alias("source_id"),
        when(row_id % 200 == 0, -1)
        .when(row_id % 500 == 1, -2)
        .otherwise(row_id)
        .alias("actor_id"),
        lit(2).alias("status_code"),
        timestamp_add("DAY", (row_id >= N_ROWS / 2).cast("int"), start_time).alias(
            "created_at"
        ),
        start_time.alias("updated_at"),
        timestamp_add("MILLISECOND", row_id, start_time).alias("landed_at"),
    )


def test_distinct_count_rollup_deduplicates_events_across_days(events):
    total_row = (
        sketches.roll_up_distinct_counts(sketches.daily_summaries(events))
        .filter("grain = 'all'")
        .first()
    )
    assert total_row.n_rows == N_ROWS
    assert total_row.approx_events == pytest.approx(300_000, rel=0.03)


def test_landing_delay_quantiles_are_within_error_bound(events):
    row = sketches.estimate_landing_delay_quantiles(events).first()
    assert (row.p50, row.p95, row.p99) == pytest.approx(
        (200, 380, 396), abs=0.002 * 400
    )


def test_only_heavy_hitter_actor_is_reported(events):
    ((actor_id, estimated_errors, total_errors),) = sketches.find_frequent_error_actors(
        events
    ).collect()
    assert (actor_id, total_errors) == (-1, N_ROWS)
    assert estimated_errors == pytest.approx(N_ROWS / 200, abs=0.00125 * N_ROWS)
