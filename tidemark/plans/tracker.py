"""Plans for parsing tracker responses: envelopes, items, attributes, timestamps and rejected records."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.work_items import StatusHistory
from tidemark.operators import status_changes, tracker
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path, materialize_to_parquet
from tidemark.sources.datasets import read_table_repartitioned, read_table

ITEM_KEY = ("poll_id", "item_pos")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "item_payloads")


def _read_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracker.filter_valid_items(tracker.read_items(_polls(spark, data_dir)))


def tracker_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the envelope type and item count of each response."""
    return tracker.audit_polls(_polls(spark, data_dir))


def tracker_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items from all responses, with numeric IDs and UTC timestamps."""
    return _read_valid_items(spark, data_dir).select(
        *ITEM_KEY,
        "workspace_id",
        "item_id",
        "item_name",
        "item_url",
        "updated_at",
        "captured_at"
    )


def tracker_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's normalized topic, status and rollout flag."""
    versions_df = tracker.extract_item_versions(_polls(spark, data_dir))
    return versions_df.select(*ITEM_KEY, "item_id", "topic", "status", "rollout_flag")


def tracker_item_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's timestamp as the raw value, in the source's local time and in UTC."""
    items_df = _read_valid_items(spark, data_dir).withColumnRenamed(
        "updated_at", "utc_time"
    )
    return items_df.select(
        *ITEM_KEY, "item_id", *tracker.WRITTEN_TIME_COLUMNS, "utc_time"
    )


def tracker_item_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined responses and items with their rejection reasons."""
    history = StatusHistory(spark, new_scratch_path(spark, "status-history"))
    history.set_aside(tracker.read_items(_polls(spark, data_dir)))
    return history.quarantine.read().drop("json")


def tracker_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items modified since the cursor derived from the stored history."""
    history_df = read_table(spark, data_dir, "item_history")
    return status_changes.modified_since(
        _read_valid_items(spark, data_dir), history_df, sample.TRACKER_RUN
    ).select(*ITEM_KEY, "workspace_id", "item_id", "updated_at", "modified_since")


def tracker_cursor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item versions that strict cursor-based polling would have missed."""
    versions_df = materialize_to_parquet(
        _read_valid_items(spark, data_dir).select(
            "workspace_id", "item_id", "updated_at", "captured_at"
        )
    )
    return status_changes.find_cursor_gaps(
        versions_df, read_table(spark, data_dir, "item_history")
    )
