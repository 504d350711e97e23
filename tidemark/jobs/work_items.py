"""Load tracker polls into the status history, queue status change alerts, and maintain each item's current state."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tidemark.functions.times import as_utc, utc_now
from tidemark.operators import status_changes, tracker
from tidemark.operators.item_history import HISTORY_COLUMNS, VERSION_ORDER
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.session import run_concurrently
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.outbox import Outbox
from tidemark.sources.tables import BatchTable, KeyedTable, ShardedTable

MESSAGE_KIND = "status_changes"
QUARANTINE_SCHEMA = "poll_id bigint, item_pos int, workspace_id string, captured_at timestamp_ntz, reason string, json string"
# Ids increase over time and most updates are to recent items, so a poll touches few shards of 2^24 ids.
SHARD_ID_BITS = 24
SHARD_POLL_BITS = 20


class StatusHistory:
    """Manages the append-only item version history, latest-state table and quarantine table in ``folder``.

    A load writes its poll ids first and then its versions, under the same batch name. A poll counts as loaded only
    when both exist, so an interrupted load is safe to retry. Each batch of versions is then upserted into the state
    table once and its latest update time is recorded, so a run never reads the versions of earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.versions = BatchTable(spark, f"{folder}/versions", SCHEMAS["item_history"])
        self.state = state_table(spark, f"{folder}/state")
        poll_shard = shiftright("poll_id", SHARD_POLL_BITS)
        self.quarantine = ShardedTable(
            spark,
            f"{folder}/quarantine",
            QUARANTINE_SCHEMA,
            keys=["poll_id"],
            shard=poll_shard,
        )
        self._polls = BatchTable(spark, f"{folder}/polls", "poll_id bigint")

    def loaded_polls(self) -> DataFrame:
        """Return the ids of the polls that have been fully loaded into the history."""
        committed_batches = set(self._polls.batches()) & set(self.versions.batches())
        return self._polls.read_batches(*sorted(committed_batches))

    def cursor(self, run_at: datetime | None = None) -> datetime:
        """Return the ``modified_since`` value for the next tracker poll."""
        if high_watermark := self._update_state({}):
            return high_watermark - status_changes.CURSOR_OVERLAP
        return as_utc(run_at or utc_now()) - status_changes.INITIAL_POLL_LOOKBACK

    def set_aside(self, items_df: DataFrame) -> None:
        """Quarantine the rejected rows from ``tracker.read_items``, skipping those already quarantined."""
        self.quarantine.append_new(tracker.rejected(items_df))

    def load(
        self,
        polls_df: DataFrame,
        before_append: Callable[[DataFrame], None] = lambda items_df: None,
    ) -> None:
        """Append all items from polls not yet loaded, whether changed or not, and quarantine malformed records.

        ``before_append`` is called with those items before they are written to the history and state tables. The check
        for loaded polls starts at the minimum id in ``polls_df``, so passing only recent polls is cheaper.
        """
        self._update_state({})
        with scratch_scope(polls_df.sparkSession):
            new_ids_df = polls_df.select("poll_id")
            if self._polls.exists():
                # Ids increase over time, so these lower bounds let the scans skip nearly all loaded polls.
                loaded_ids_df = self.loaded_polls().filter(
                    col("poll_id") >= _get_min_poll_id(new_ids_df)
                )
                new_ids_df = materialize_to_parquet(
                    new_ids_df.join(loaded_ids_df, "poll_id", "left_anti")
                )
                if (min_poll_id := _get_min_poll_id(new_ids_df)) is None:
                    return
                polls_df = polls_df.filter(col("poll_id") >= min_poll_id).join(
                    new_ids_df, "poll_id", "left_semi"
                )

            items_df = materialize_to_parquet(
                tracker.with_attributes(tracker.read_items(polls_df)).drop(
                    *tracker.WRITTEN_TIME_COLUMNS
                )
            )
            batch_name, *_ = run_concurrently(
                polls_df.sparkSession,
                lambda: self._polls.append(new_ids_df),
                lambda: self.set_aside(items_df),
                lambda: before_append(tracker.filter_valid_items(items_df)),
            )
            self.versions.append(
                tracker.filter_valid_items(items_df).select(*HISTORY_COLUMNS),
                batch_name,
            )
            self._update_state({batch_name: tracker.filter_valid_items(items_df)})

    def _update_state(
        self, preloaded_batches: Mapping[str, DataFrame]
    ) -> datetime | None:
        """Upsert unmerged batches, such as imported ones, into the state and return the overall latest update time."""

        def merge_batch(batch_name: str) -> str:
            versions_df = (
                preloaded_batches[batch_name]
                if batch_name in preloaded_batches
                else self.versions.read_batches(batch_name)
            )
            _, (max_updated_at,) = run_concurrently(
                self.state.spark,
                lambda: merge_versions(versions_df, self.state),
                versions_df.agg(F.max("updated_at")).first,
            )
            return max_updated_at.isoformat().replace(":", "") if max_updated_at else ""

        return max(
            map(
                datetime.fromisoformat,
                filter(None, self.versions.summaries("merged", merge_batch)),
            ),
            default=None,
        )


def _get_min_poll_id(polls_df: DataFrame) -> int | None:
    return polls_df.agg(F.min("poll_id")).first()[0]


def run_status_alerts(
    polls_df: DataFrame,
    history: StatusHistory,
    outbox: Outbox,
    channel: str,
    run_at: datetime | None = None,
) -> datetime:
    """Queue one message per new poll with status changes, then load the polls and return the next cursor.

    Messages are queued first because changes can no longer be detected once they are in the history. A retry after
    a failure detects the same changes, and the outbox deduplicates their messages.
    """
    run_at = run_at or utc_now()

    def queue_alerts(items_df: DataFrame) -> None:
        changes_df = status_changes.detect_sequential_changes(
            items_df, history.state.read_keys(items_df)
        )
        messages_df = status_changes.build_poll_messages(changes_df).withColumnRenamed(
            "message", "body"
        )
        outbox.post_chat(
            messages_df,
            kind=MESSAGE_KIND,
            about=["poll_id"],
            day="captured_at",
            channels=channel,
            created_at=run_at,
        )

    history.load(polls_df, before_append=queue_alerts)
    return history.cursor(run_at)


def read_queued_messages(outbox: Outbox) -> DataFrame:
    """Read the status messages from the outbox, with their poll metadata and alert count."""
    label_schema = "poll_id bigint, workspace_id string, captured_at timestamp_ntz, n_alerts bigint"
    return outbox.read(MESSAGE_KIND, label_schema)


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest version of each item."""
    return KeyedTable(
        spark,
        path,
        SCHEMAS["item_history"],
        keys=["item_id"],
        newest_by=VERSION_ORDER,
        shard=shiftright("item_id", SHARD_ID_BITS),
    )


def merge_versions(versions_df: DataFrame, state: KeyedTable) -> None:
    """Upsert stored or polled item versions. Late-arriving or replayed versions never overwrite newer ones."""
    state.merge(versions_df.select(*HISTORY_COLUMNS))
