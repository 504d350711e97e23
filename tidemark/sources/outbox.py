"""An idempotent outbox that queues chat messages and emails as table rows, deduplicated across job reruns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    sha2,
    to_json,
    unix_date,
)
from pyspark.sql.types import StructType

from tidemark.functions.times import at
from tidemark.operators.columns import union_by_name
from tidemark.sources import files
from tidemark.sources.tables import ROWS_PER_FILE, ShardedTable, create_empty_dataframe

MESSAGE_SCHEMA = (
    "message_id string, thread_id string, kind string, channel_id string, to_recipients array<string>, "
    "cc_recipients array<string>, subject string, body string, attachment_uri string, "
    "labels map<string,string>, about_day date, created_at timestamp_ntz"
)
# Parquet is read in batches of thousands of rows, which would exceed task memory for large emails.
MESSAGES_PER_FILE = 250
_THREAD_KEY = ("thread_id",)
_CONTENT_COLUMNS = ("subject", "body", "attachment_uri")


def _fingerprint(*columns: Column | str) -> Column:
    return sha2(to_json(array(*columns)), 256)


class Outbox:
    """A queue of messages awaiting delivery by a separate process, stored in one directory per kind.

    Jobs post a DataFrame with a ``body`` column and optional ``subject`` and ``attachment_uri`` columns. All other
    columns are stored as ``labels``, and ``about`` names those that identify the topic, such as a source and an
    hour. The kind, channel and ``about`` values form the thread ID, which is the idempotency key. Messages for an
    existing thread are skipped, so a rerun creates no duplicates even if the message text has changed.

    ``day`` names the thread's event-time column. Messages are sharded by that date, and each post reads only the
    shards for the dates it contains.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def post_chat(
        self,
        messages_df: DataFrame,
        *,
        kind: str,
        about: Sequence[str],
        day: str | None = None,
        channels: str | Sequence[str],
        created_at: datetime,
    ) -> None:
        """Queue each message for each channel, skipping empty channel names and null or empty bodies."""
        channel_ids = sorted(
            {
                channel
                for channel in ([channels] if isinstance(channels, str) else channels)
                if channel
            }
        )
        if channel_ids:
            addressed_df = self._labelled(messages_df, day).withColumn(
                "channel_id", explode(lit(channel_ids))
            )
            self._table(kind).append_new(
                self._identified(addressed_df, kind, about, (), created_at)
            )

    def post_mail(
        self,
        emails_df: DataFrame,
        *,
        kind: str,
        about: Sequence[str],
        day: str | None = None,
        to: Sequence[str],
        cc: Sequence[str] = (),
        parts: Sequence[str] = (),
        created_at: datetime,
    ) -> None:
        """Queue HTML emails. ``parts`` names the columns that uniquely identify an email within its thread."""
        if isinstance(to, str) or isinstance(cc, str) or not to:
            raise ValueError("A mail needs a list of one or more recipients")
        addressed_df = self._labelled(emails_df, day).withColumns(
            {
                "channel_id": lit(None).cast("string"),
                "to_recipients": lit(list(to)),
                "cc_recipients": lit(list(cc)).cast("array<string>"),
            }
        )
        keyed_df = self._identified(addressed_df, kind, about, parts, created_at)
        self._table(kind, MESSAGES_PER_FILE).append_new(keyed_df)

    def read(self, kind: str | None = None, labels: str | None = None) -> DataFrame:
        """Read all messages, or those of one ``kind``. ``labels`` is a DDL schema of labels to add as typed columns."""
        kinds = [kind] if kind else files.find(self.spark, self.path, "*")
        kind_dfs = (self._table(name).read() for name in kinds)
        messages_df = union_by_name(
            [create_empty_dataframe(self.spark, MESSAGE_SCHEMA), *kind_dfs]
        )
        label_fields = StructType.fromDDL(labels) if labels else ()
        return messages_df.select(
            "*",
            *(
                col("labels")[f.name].cast(f.dataType).alias(f.name)
                for f in label_fields
            ),
        )

    def _table(self, kind: str, rows_per_file: int = ROWS_PER_FILE) -> ShardedTable:
        path = f"{self.path}/{kind}"
        epoch_day = unix_date("about_day")
        return ShardedTable(
            self.spark,
            path,
            MESSAGE_SCHEMA,
            keys=_THREAD_KEY,
            shard=epoch_day,
            rows_per_file=rows_per_file,
        )

    @staticmethod
    def _labelled(messages_df: DataFrame, day: str | None) -> DataFrame:
        about_day = (col(day) if day else lit(None)).cast("date").alias("about_day")
        content_columns = [
            name for name in messages_df.columns if name in _CONTENT_COLUMNS
        ]
        label_columns = [
            name for name in messages_df.columns if name not in _CONTENT_COLUMNS
        ]
        labels = map_from_arrays(
            lit(label_columns),
            array(*(col(name).cast("string") for name in label_columns)),
        )
        return messages_df.filter(col("body") != "").select(
            *content_columns, labels.alias("labels"), about_day
        )

    @staticmethod
    def _identified(
        messages_df: DataFrame,
        kind: str,
        about: Sequence[str],
        parts: Sequence[str],
        created_at: datetime,
    ) -> DataFrame:
        thread_id = _fingerprint(
            lit(kind), "channel_id", *(col("labels")[name] for name in about)
        )
        part_ids = [col("labels")[name] for name in parts]
        return messages_df.withColumns(
            {"kind": lit(kind), "thread_id": thread_id, "created_at": at(created_at)}
        ).withColumn(
            "message_id",
            _fingerprint("thread_id", *part_ids) if parts else col("thread_id"),
        )
