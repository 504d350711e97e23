"""Event monitoring plans: hourly metrics, alerts, incidents and approximate statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.jobs.hourly_monitor import read_queued_alerts, run_hourly_monitor
from tidemark.operators import monitoring, sketches
from tidemark.operators.staging import filter_landed_by
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path
from tidemark.sources.datasets import read_table
from tidemark.sources.tables import Table

EARLY_CHECK = datetime(2024, 1, 30, 12, 4)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_events")


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event, success and error counts and rates per source and hour, with source names."""
    dictionary = read_table(spark, data_dir, "source_dictionary")
    return monitoring.named_hourly_metrics(_read_events(spark, data_dir), dictionary)


def hourly_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert level for each source and hour, including hours with no events."""
    return monitoring.alert_levels(
        _read_events(spark, data_dir), sample.FIRST_HOUR, sample.LAST_HOUR
    )


def hourly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over all sources and hours and return the queued chat alerts."""
    outbox = sample.create_outbox(spark)
    run_hourly_monitor(
        _read_events(spark, data_dir),
        outbox,
        sample.CHANNEL,
        dictionary=read_table(spark, data_dir, "source_dictionary"),
        first_hour=sample.FIRST_HOUR,
        run_at=sample.LAST_CHECK,
    )
    return read_queued_alerts(outbox).select(
        "source_id", "hour_start", "level", col("body").alias("message")
    )


def alert_outbox_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox after three overlapping monitor runs, each given two channels and an empty channel ID."""
    events = _read_events(spark, data_dir)
    outbox = sample.create_outbox(spark)
    for run_at in (EARLY_CHECK, sample.LAST_CHECK, sample.LAST_CHECK):
        landed_events = filter_landed_by(events, run_at)
        run_hourly_monitor(
            landed_events,
            outbox,
            ["ops", "owners", ""],
            first_hour=sample.FIRST_HOUR,
            run_at=run_at,
        )
    return read_queued_alerts(outbox).select(
        "message_id",
        "kind",
        "channel_id",
        "source_id",
        "hour_start",
        "level",
        "body",
        "created_at",
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's consecutive alerting hours into incidents."""
    return monitoring.incidents(hourly_alert_levels(spark, data_dir), sample.LAST_HOUR)


def late_event_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with late-arriving rows and flag whether those rows change the original alert level."""
    return monitoring.late_row_impact(_read_events(spark, data_dir))


def success_rate_drop_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each hour's success count against its source's trailing seven-day baseline."""
    return monitoring.success_drop_scores(_read_events(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event and actor counts at four grains from stored daily summaries."""
    summaries = Table(spark, new_scratch_path(spark, "daily-summaries"))
    summaries.replace(sketches.daily_summaries(_read_events(spark, data_dir)))
    return sketches.roll_up_distinct_counts(summaries.read())


def approx_landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate landing delay quantiles for each source."""
    return sketches.estimate_landing_delay_quantiles(_read_events(spark, data_dir))


def approx_top_error_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors that account for at least 0.5% of all errors."""
    return sketches.find_frequent_error_actors(_read_events(spark, data_dir))
