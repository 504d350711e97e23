"""Maintain the latest version of each event by upserting landed batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from tidemark.operators.current_events import VERSION_ORDER, drop_null_event_ids
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.tables import KeyedTable

# IDs increase over time and most updates affect recent events, so a batch touches only a few shards of 2^24 IDs.
SHARD_ID_BITS = 24


def current_events_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current events table, with one row per ``event_id``."""
    return KeyedTable(
        spark,
        path,
        SCHEMAS["source_events"],
        keys=["event_id"],
        newest_by=VERSION_ORDER,
        shard=shiftright("event_id", SHARD_ID_BITS),
    )


def merge_events(batch: DataFrame, table: KeyedTable) -> None:
    """Upsert a batch of landed rows. Late, duplicate and replayed rows never overwrite a newer version."""
    table.merge(drop_null_event_ids(batch))
