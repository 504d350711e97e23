"""Plans for work-item statuses: alerts, history and state table loads, and historical analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.times import at
from tidemark.jobs import work_items
from tidemark.operators import item_history, status_changes, tracker
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path, materialize_to_parquet
from tidemark.sources.datasets import read_table_repartitioned, read_table


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "item_payloads")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_history")


def _copy_history_table(spark: SparkSession, data_dir: str) -> work_items.StatusHistory:
    history = work_items.StatusHistory(spark, new_scratch_path(spark, "status-history"))
    history.versions.append(_read_history(spark, data_dir), "initial")
    return history


def work_item_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert message queued in the outbox for each poll's status changes."""
    history = _copy_history_table(spark, data_dir)
    outbox = sample.create_outbox(spark)
    work_items.run_status_alerts(
        _polls(spark, data_dir), history, outbox, sample.CHANNEL, sample.TRACKER_RUN
    )
    queued_df = work_items.read_queued_messages(outbox)
    return queued_df.select(
        *tracker.POLL_COLUMNS, "n_alerts", col("body").alias("message")
    )


def work_item_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled items that are new or whose status differs from the stored state."""
    items_df = tracker.extract_item_versions(_polls(spark, data_dir))
    return status_changes.detect_changes_against_history(
        items_df, _read_history(spark, data_dir)
    ).select(
        "poll_id",
        "item_pos",
        "item_id",
        "updated_at",
        "status_old",
        "status_new",
        "is_new",
        "alertable",
    )


def work_item_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the polls before the cutoff, rerun the load with all polls, and return the resulting history."""
    polls_df = _polls(spark, data_dir)
    initial_history = _copy_history_table(spark, data_dir)
    initial_history.load(polls_df.filter(col("captured_at") < at(sample.POLL_CUTOFF)))
    resumed_history = work_items.StatusHistory(spark, initial_history.folder)
    resumed_history.load(polls_df)
    return resumed_history.versions.read()


def work_item_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state table after upserting the history and then three batches of polls.

    The batches are the pre-cutoff polls, the remaining polls and a replay of the pre-cutoff polls.
    """
    state_table = work_items.state_table(spark, new_scratch_path(spark, "item-state"))
    work_items.merge_versions(_read_history(spark, data_dir), state_table)
    versions_df = materialize_to_parquet(
        tracker.extract_item_versions(_polls(spark, data_dir))
    )
    is_before_cutoff = col("captured_at") < at(sample.POLL_CUTOFF)
    for batch_filter in (is_before_cutoff, ~is_before_cutoff, is_before_cutoff):
        work_items.merge_versions(versions_df.filter(batch_filter), state_table)
    return state_table.read()


def work_item_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each item in the history."""
    return item_history.get_current_state(_read_history(spark, data_dir))


def work_item_status_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that each item spent in each status."""
    return item_history.build_status_intervals(_read_history(spark, data_dir))


def work_item_stalled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items with an unusually long time in their current status as of the end of the history."""
    return item_history.find_stalled_items(
        materialize_to_parquet(work_item_status_intervals(spark, data_dir)),
        sample.HISTORY_END,
    )


def work_item_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day item counts by topic and status for each day of the quarter."""
    history_df = _read_history(spark, data_dir)
    return item_history.count_daily_statuses(
        history_df, sample.FIRST_HISTORY_DAY, sample.LAST_HISTORY_DAY
    )
