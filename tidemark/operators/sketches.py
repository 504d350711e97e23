"""Approximate statistics for the event table, computed from bounded-size sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tidemark.functions.times import seconds_between
from tidemark.operators.monitoring import STATUS_ERROR
from tidemark.operators.staging import LOOKBACK

# 2^14 buckets take about 8 KB and give a standard error of 0.8%.
LOG_BUCKETS = 14
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Per-partition sketches are pre-aggregated into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def daily_summaries(events: DataFrame, log_buckets: int = LOG_BUCKETS) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of event ids and actor ids per source and day."""
    return (
        events.filter(col("source_id").isNotNull() & col("created_at").isNotNull())
        .groupBy("source_id", col("created_at").cast("date").alias("event_date"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("event_id", log_buckets).alias("event_sketch"),
            hll_sketch_agg("actor_id", log_buckets).alias("actor_sketch"),
        )
    )


def roll_up_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Merge ``daily_summaries`` into estimates per source and day, per source, per day and overall."""
    grain = lit(["source_day", "source", "day", "all"])[grouping_id().cast("int")]
    return (
        summaries.cube("source_id", "event_date")
        .agg(
            grain.alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("event_sketch")).alias("approx_events"),
            hll_sketch_estimate(hll_union_agg("actor_sketch")).alias("approx_actors"),
        )
        .select(
            "grain",
            "source_id",
            "event_date",
            "n_rows",
            "approx_events",
            "approx_actors",
        )
    )


def estimate_landing_delay_quantiles(
    events: DataFrame, lookback: timedelta = LOOKBACK, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate update-to-landing delay quantiles in seconds per source, and count delays over ``lookback``."""
    delay = seconds_between(col("updated_at"), col("landed_at")).cast("double")
    return (
        events.filter(col("updated_at").isNotNull())
        .select("source_id", delay.alias("delay"))
        .groupBy("source_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > lookback.total_seconds()).alias("n_over_lookback"),
            percentile_approx(
                "delay", list(QUANTILES.values()), int(1 / rank_error)
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_frequent_error_actors(
    events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find actors with at least ``min_share`` of all error rows, using one scan and a frequent-items sketch.

    The estimation error is less than ``min_share / 4`` of the total, so every actor at or above ``min_share``
    is returned, and none below ``min_share / 2``.
    """
    # The sketch's error is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = lit(int(16 / min_share))
    top_k = lit(int(2 / min_share))
    partial_sketches = (
        events.filter(
            (col("status_code") == STATUS_ERROR) & col("actor_id").isNotNull()
        )
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("status_code", "merge_group")
        .agg(
            count("*").alias("n_rows"),
            call_function(
                "approx_top_k_accumulate", col("actor_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("status_code").agg(
        F.sum("n_rows").alias("total_errors"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return merged.select(
        inline(estimates).alias("actor_id", "approx_errors"), "total_errors"
    ).filter(col("approx_errors") >= 0.75 * min_share * col("total_errors"))
