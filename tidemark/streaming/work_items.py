"""Detect status transitions in a stream of tracker polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.jobs.work_items import merge_versions
from tidemark.operators.status_changes import detect_sequential_changes
from tidemark.operators.tracker import extract_item_versions
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.sources.tables import BatchTable, KeyedTable
from tidemark.streaming.runner import get_batch_name, start

POLL_ORDER = ("captured_at", "poll_id")
TRANSITION_SCHEMA = (
    "poll_id bigint, item_pos int, item_id bigint, updated_at timestamp_ntz, status_old string, "
    "status_new string, is_new boolean"
)


def get_transitions_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the append-only transitions table, which stores one batch per micro-batch."""
    return BatchTable(spark, path, TRANSITION_SCHEMA)


def start_status_changes(
    polls: DataFrame,
    state: KeyedTable,
    transitions: BatchTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new items and status changes to ``transitions``, and upsert the latest item versions into ``state``.

    Polls must arrive ordered by ``captured_at`` and ``poll_id``. Merge the existing history into ``state``
    before the first run. Item state never expires, so it is kept in a table rather than the streaming state store.

    Each micro-batch writes its transitions before updating the state. On replay, the transitions are either
    already committed or recomputed against the unchanged state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            items_df = materialize_to_parquet(batch_df)
            changes_df = detect_sequential_changes(
                items_df, state.read_keys(items_df), POLL_ORDER
            )
            transitions.append(
                changes_df.select(*transitions.schema.names),
                get_batch_name(batch_df, batch_id),
            )
            merge_versions(items_df, state)

    return start(
        extract_item_versions(polls).writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )
