"""Streaming jobs for landing events: timestamped history, hourly metrics and version deduplication.

Events arrive in ``landed_at`` order, but event times come from the producers' clocks. With a watermark on event
time alone, one producer with a fast clock could close the hourly windows of all sources. Both stateful jobs
therefore keep their watermark from advancing past the landing time.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import as_instant, current_utc_time
from tidemark.operators import monitoring, staging
from tidemark.operators.columns import union_by_name
from tidemark.scratch import checkpoint_dataframe
from tidemark.sources.tables import KeyedTable
from tidemark.streaming.runner import start

METRICS_SCHEMA = (
    "source_id bigint, hour_start timestamp_ntz, cnt_total bigint, cnt_success bigint, cnt_errors bigint, "
    "success_rate double, error_share double"
)
# Spark drops rows at or before the watermark. The margin keeps rows that arrive exactly on their deadline.
_WATERMARK_MARGIN = "1 second"


def start_unified_records(
    events: DataFrame,
    sources: DataFrame,
    categories: DataFrame,
    history_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each landing row to ``history_path`` exactly once, adding dimension names and a load timestamp."""
    enriched_df = staging.with_dimension_names(
        events.select(*staging.EVENT_COLUMNS), sources, categories
    )
    history_df = staging.with_load_timestamp(enriched_df, current_utc_time())
    return start(
        history_df.writeStream.format("parquet").option("path", history_path),
        checkpoint,
        interval,
    )


def aggregate_hourly_metrics(
    events: DataFrame, delay: timedelta = monitoring.CHECK_DELAY
) -> DataFrame:
    """Compute counts and rates per source and hour from rows arriving at most ``delay`` after the hour ends.

    Streaming does not support distinct counts, so one branch deduplicates events within each hour while the
    other keeps every row. Deduplication is partitioned by event to avoid skew from high-volume sources. Spark uses
    the minimum of the two watermarks, so an hour's state is evicted once the landing time passes its deadline.
    """
    on_time_df = (
        monitoring.with_source_hour(events)
        .filter(col("landed_at") <= monitoring.check_time(delay))
        .withColumn("deadline", as_instant(monitoring.check_time(delay)))
    )
    group_keys = [*monitoring.SOURCE_HOUR, "deadline"]
    deduped_df = (
        on_time_df.select(*group_keys, "event_id")
        .withWatermark("deadline", _WATERMARK_MARGIN)
        .dropDuplicates()
    )
    status_flags_df = (
        on_time_df.withColumn("landed", as_instant(col("landed_at")))
        .withWatermark("landed", _WATERMARK_MARGIN)
        .select(
            *group_keys,
            monitoring.has_status(monitoring.STATUS_SUCCESS).alias("is_success"),
            monitoring.has_status(monitoring.STATUS_ERROR).alias("is_error"),
        )
    )
    counts_df = (
        union_by_name([deduped_df, status_flags_df])
        .groupBy(*group_keys)
        .agg(
            count("event_id").alias("cnt_total"),
            count_if("is_success").alias("cnt_success"),
            count_if("is_error").alias("cnt_errors"),
        )
    )
    return monitoring.with_rates(counts_df.drop("deadline"))


def get_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly metrics table, sharded by week. Counts never decrease, so the highest are the latest."""
    return KeyedTable(
        spark,
        path,
        METRICS_SCHEMA,
        keys=monitoring.SOURCE_HOUR,
        newest_by=["cnt_total", "cnt_success", "cnt_errors"],
        shard=floor(unix_date(col("hour_start").cast("date")) / 7),
    )


def start_hourly_metrics(
    events: DataFrame,
    metrics: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    delay: timedelta = monitoring.CHECK_DELAY,
) -> StreamingQuery:
    """Upsert hourly aggregates into ``metrics``. Open windows show running counts; closed windows are final."""
    writer = aggregate_hourly_metrics(events, delay).writeStream.outputMode("update")
    return start(
        writer.foreachBatch(
            lambda batch_df, _: metrics.merge(checkpoint_dataframe(batch_df))
        ),
        checkpoint,
        interval,
    )


def deduplicate_event_stream(
    events: DataFrame, horizon: timedelta = staging.LOOKBACK
) -> DataFrame:
    """Deduplicate event versions, dropping rows that arrive more than ``horizon`` after ``updated_at``.

    A version's state is evicted once the landing time passes its deadline. Rows with ``updated_at`` later than
    ``landed_at`` are still deduplicated, but do not advance the watermark.
    """
    deadline = col("updated_at") + lit(horizon)
    on_time_df = events.filter(
        col("event_id").isNotNull() & (col("landed_at") <= deadline)
    ).withColumn("version_time", as_instant(col("updated_at")))
    is_future_dated = col("updated_at") > col("landed_at")
    watermark_delay = (
        f"{math.ceil(horizon.total_seconds())} seconds {_WATERMARK_MARGIN}"
    )
    return (
        on_time_df.filter(~is_future_dated)
        .withWatermark("version_time", watermark_delay)
        .unionByName(on_time_df.filter(is_future_dated))
        .dropDuplicates(["event_id", "updated_at", "version_time"])
        .select(*staging.EVENT_COLUMNS)
    )


def start_replay_dedup(
    events: DataFrame,
    versions_path: str,
    checkpoint: str,
    interval: str | None = None,
    horizon: timedelta = staging.LOOKBACK,
) -> StreamingQuery:
    """Append the output of ``deduplicate_event_stream`` to ``versions_path``."""
    writer = (
        deduplicate_event_stream(events, horizon)
        .writeStream.format("parquet")
        .option("path", versions_path)
    )
    return start(writer, checkpoint, interval)
