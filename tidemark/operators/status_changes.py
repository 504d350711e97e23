"""Detect status changes in polled work items and format them as chat messages."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    greatest,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tidemark.functions.text import map_lookup, to_display_string
from tidemark.functions.times import at
from tidemark.operators.columns import union_by_name
from tidemark.operators.joins import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tidemark.operators.ordering import compute_preceding_max
from tidemark.operators.tracker import POLL_COLUMNS

CURSOR_OVERLAP = timedelta(seconds=1)
INITIAL_POLL_LOOKBACK = timedelta(days=1)

# Maps each status that triggers an alert to its message text.
ALERT_PHRASES = {
    "In Progress": "moved to in-progress",
    "Completed": "completed without rollout enabled",
    "Ready": "is ready",
    "Blocked": "is blocked",
    "Rejected": "was rejected",
}
ROLLOUT_PHRASE = "completed with rollout enabled"
MESSAGE_TITLE = "#### Work item status changes as of %s UTC:\n"
MESSAGE_LINE = "Item <%s|%s> topic *%s* %s\n"


def get_poll_cursor(history: DataFrame, run_at: datetime) -> DataFrame:
    """Return one row with the next poll's ``modified_since`` cursor, set just before the latest stored update."""
    cursor = F.max("updated_at") - lit(CURSOR_OVERLAP)
    return history.agg(
        coalesce(cursor, at(run_at - INITIAL_POLL_LOOKBACK)).alias("modified_since")
    )


def modified_since(
    items: DataFrame,
    history: DataFrame,
    run_at: datetime,
    workspace_id: str | None = None,
) -> DataFrame:
    """Add the cursor as a column and keep the items updated at or after it, optionally for a single workspace."""
    if workspace_id is not None:
        items = items.filter(col("workspace_id") == workspace_id)
    with_cursor = items.withColumn(
        "modified_since", get_poll_cursor(history, run_at).scalar()
    )
    return with_cursor.filter(col("updated_at") >= col("modified_since"))


def find_cursor_gaps(
    items: DataFrame, history: DataFrame, per_workspace: bool = False
) -> DataFrame:
    """Find item versions that first appeared behind the cursor and are missed when polling by ``modified_since``.

    Each poll's cursor is derived as in the job, from the history and all earlier polls. Clock skew on one writer can
    advance it past other writers' subsequent updates. ``per_workspace`` shows what would still be missed with one
    cursor per workspace. ``items`` is read twice, so it should be materialized.
    """
    partition_keys = ["workspace_id"] if per_workspace else []
    version_keys = ["item_id", "updated_at"]
    poll_keys = [*partition_keys, "captured_at"]
    latest_update = greatest("updated_at", history.agg(F.max("updated_at")).scalar())
    cursors = compute_preceding_max(
        items, partition_keys, ["captured_at"], "updated_at"
    ).select(*poll_keys, (latest_update - lit(CURSOR_OVERLAP)).alias("modified_since"))
    first_seen = items.groupBy("workspace_id", *version_keys).agg(
        F.min("captured_at").alias("captured_at")
    )
    new_versions = null_safe_join(
        null_safe_anti_join(first_seen, history, version_keys), cursors, poll_keys
    )
    return new_versions.filter(col("updated_at") < col("modified_since"))


def _version_struct() -> Column:
    """Wrap the status in a struct ordered by update and capture time, so the maximum is the latest version."""
    return struct("updated_at", "captured_at", "status")


def _filter_changed(items_with_previous: DataFrame) -> DataFrame:
    """Keep the items whose status differs from their ``known`` version. A null status always counts as a change."""
    new_status = col("status")
    old_status = col("known.status")
    return (
        items_with_previous.filter(coalesce(new_status != old_status, lit(True)))
        .withColumns(
            {
                "status_old": old_status,
                "status_new": new_status,
                "is_new": col("known").isNull(),
                "alertable": coalesce(new_status.isin(*ALERT_PHRASES), lit(False)),
            }
        )
        .drop("known", "status")
    )


def detect_changes_against_history(items: DataFrame, history: DataFrame) -> DataFrame:
    """Return the items that are new or differ from their latest stored status. Polls are compared independently."""
    latest_versions = history.groupBy("item_id").agg(
        F.max(_version_struct()).alias("known")
    )
    return _filter_changed(null_safe_join(items, latest_versions, ["item_id"], "left"))


def detect_sequential_changes(
    items: DataFrame, history: DataFrame, poll_order: Sequence[str] = ("captured_at",)
) -> DataFrame:
    """Detect status changes across all polls in one batch, as if the polls were processed sequentially.

    Each item is compared with its latest version across ``history`` and strictly earlier polls.
    ``items`` is read several times, so it should be materialized.
    """
    stored_versions = null_safe_semi_join(history, items, ["item_id"])
    # Stored versions have nulls in the poll order columns, so they sort before every poll.
    versions = union_by_name(
        [
            items.select("item_id", *poll_order, _version_struct().alias("known")),
            stored_versions.select("item_id", _version_struct().alias("known")),
        ]
    )
    previous_versions = compute_preceding_max(
        versions, ["item_id"], poll_order, "known"
    )
    return _filter_changed(
        null_safe_join(items, previous_versions, ["item_id", *poll_order], "left")
    )


def build_poll_messages(changes: DataFrame) -> DataFrame:
    """Build one chat ``message`` per poll with alertable changes, with lines numbered in response order."""
    status = col("status_new")
    is_rolled_out = (status == "Completed") & (col("rollout_flag") == "yes")
    phrase = when(is_rolled_out, ROLLOUT_PHRASE).otherwise(
        map_lookup(status, ALERT_PHRASES)
    )
    line = format_string(
        MESSAGE_LINE, "item_url", "item_name", to_display_string(col("topic")), phrase
    )
    # A poll's items all came from one input row, so its lines are safe to collect into one row.
    lines = sort_array(collect_list(struct("item_pos", line.alias("text"))))["text"]
    numbered_lines = transform(
        lines, lambda text, index: format_string("%d. %s", index + 1, text)
    )
    title = format_string(
        MESSAGE_TITLE, substring_index(col("captured_at").cast("string"), ".", 1)
    )
    return (
        changes.filter("alertable")
        .groupBy(*POLL_COLUMNS)
        .agg(
            count("*").alias("n_alerts"),
            concat(title, array_join(numbered_lines, "")).alias("message"),
        )
    )
