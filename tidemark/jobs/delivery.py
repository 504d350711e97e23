"""Send queued messages, using a write-ahead log to prevent duplicate delivery.

Sending is irreversible, so logging cannot wait for Spark to commit the job. Each task logs a small chunk of messages
as ``in_doubt``, sends them, and then overwrites the log file with their outcomes. Reruns and task retries never resend
a logged message. Messages stay in doubt only if the process is killed mid-chunk, in which case they are reported
rather than resent.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exists,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.functions.times import as_utc, at, format_run_label
from tidemark.sources.files import find, qualify_path, escape_glob
from tidemark.sources.tables import create_empty_dataframe
from tidemark.tasks import Batches, resolve_arrow_filesystem, map_batches

_ATTEMPT_SCHEMA = pa.schema(
    {
        "message": pa.string(),
        "attempt": pa.int32(),
        "run_at": pa.timestamp("us"),
        "outcome": pa.string(),
        "status": pa.int32(),
        "error": pa.string(),
    }
)


class Message(NamedTuple):
    """A message for one delivery attempt. ``route`` is ``chat`` or ``mail``, and ``row`` holds all outbox columns."""

    message_id: int | str
    route: str
    channel_id: str | None
    to_recipients: list[str] | None
    cc_recipients: list[str] | None
    subject: str | None
    body: str
    attempt: int
    row: dict


# Sends a message and returns an HTTP status code, where 2xx means delivered. An exception counts as a failed attempt.
Sender = Callable[[Message], int]


@dataclass(frozen=True)
class DeliveryLog:
    """The delivery log stored in ``folder``. A message is no longer retried after ``max_failures`` failed attempts."""

    spark: SparkSession
    folder: str
    max_failures: int = 2
    messages_per_portion: int = 100

    def run(
        self,
        messages: DataFrame,
        sender: Sender,
        run_at: datetime,
        connections: int | None = None,
        queued_since: datetime = datetime.min,
    ) -> None:
        """Make one delivery attempt for each pending message queued at or before ``run_at``.

        Retry an interrupted run with the same ``run_at``. Set ``queued_since`` to avoid reading old messages and logs.
        """
        if self.spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "Turn off spark.speculation: two copies of a task would both send its messages"
            )
        recent = messages.where(col("created_at").between(at(queued_since), at(run_at)))
        is_due = (col("state") == "queued") & coalesce(
            col("last_tried_at") < at(run_at), lit(True)
        )
        due = self._with_state(recent, self.attempts(queued_since)).where(is_due)
        num_partitions = connections or self.spark.sparkContext.defaultParallelism
        partitioned = due.repartition(num_partitions, "message_id").dropDuplicates(
            ["message_id"]
        )
        log_uri = qualify_path(
            self.spark, f"{self.folder}/{format_run_label(run_at)}-{uuid.uuid4().hex}"
        )
        send = partial(
            _send_partition, sender, log_uri, as_utc(run_at), self.messages_per_portion
        )
        attempt_counts = map_batches(
            partitioned.withColumn("attempt", col("attempts") + 1),
            send,
            "n_attempts long",
        )
        attempt_counts.write.format("noop").mode("append").save()

    def attempts(self, since: datetime = datetime.min) -> DataFrame:
        """Return attempts from runs at or after ``since``, each with its ``outcome`` and ``status`` or ``error``."""
        schema = from_arrow_schema(_ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
        runs = find(self.spark, self.folder, "*T*-*")
        recent_runs = [
            run
            for run in runs
            if datetime.fromisoformat(run.partition("-")[0]) >= as_utc(since)
        ]
        if not recent_runs:
            return create_empty_dataframe(self.spark, schema)
        paths = [escape_glob(f"{self.folder}/{run}") for run in recent_runs]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def states(self, messages: DataFrame) -> DataFrame:
        """Return each message's state: ``skipped``, ``delivered``, ``in_doubt``, ``failed`` or ``queued``."""
        with_state = self._with_state(messages, self.attempts())
        return with_state.select(
            "message_id", "route", "state", "attempts", "delivered_at"
        ).distinct()

    def _with_state(self, messages: DataFrame, attempts: DataFrame) -> DataFrame:
        attempt_stats = attempts.groupBy("message").agg(
            count("*").cast("int").alias("attempts"),
            F.min(when(col("outcome") == "delivered", col("run_at"))).alias(
                "delivered_at"
            ),
            bool_or(col("outcome") == "in_doubt").alias("is_in_doubt"),
            F.max("run_at").alias("last_tried_at"),
        )
        has_address = exists("to_recipients", lambda address: address != "")
        state = (
            when(col("route").isNull() | (coalesce("body", lit("")) == ""), "skipped")
            .when(col("delivered_at").isNotNull(), "delivered")
            .when(col("is_in_doubt"), "in_doubt")
            .when(col("attempts") >= self.max_failures, "failed")
            .otherwise("queued")
        )
        return (
            messages.join(
                attempt_stats,
                col("message_id").cast("string") == col("message"),
                "left",
            )
            .withColumn(
                "route", when(col("channel_id") != "", "chat").when(has_address, "mail")
            )
            .withColumns({"state": state, "attempts": zeroifnull("attempts")})
        )


def _send_partition(
    sender: Sender, log_uri: str, run_at: datetime, portion_size: int, batches: Batches
) -> Batches:
    filesystem, task_dir = resolve_arrow_filesystem(
        f"{log_uri}/task-{TaskContext.get().partitionId()}"
    )
    filesystem.create_dir(task_dir)
    logged_ids = set(
        pq.read_table(
            task_dir, filesystem=filesystem, schema=_ATTEMPT_SCHEMA, partitioning=None
        )["message"].to_pylist()
    )
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    messages = (Message(*map(row.get, Message._fields[:-1]), row) for row in rows)
    pending = (
        message for message in messages if str(message.message_id) not in logged_ids
    )
    while chunk := list(islice(pending, portion_size)):
        write_log = partial(
            _write_log_file, filesystem, task_dir, f"{uuid.uuid4().hex}.parquet"
        )
        entries = [
            {
                "message": str(message.message_id),
                "attempt": message.attempt,
                "run_at": run_at,
                "outcome": "in_doubt",
            }
            for message in chunk
        ]
        write_log(entries)
        num_started = 0
        try:
            for message, entry in zip(chunk, entries, strict=True):
                num_started += 1
                entry.update(_try_send(sender, message))
        finally:
            write_log(entries[:num_started])
        yield pa.record_batch({"n_attempts": [num_started]})


def _try_send(sender: Sender, message: Message) -> dict:
    try:
        status = int(sender(message))
    except Exception as error:
        return {"outcome": "failed", "error": repr(error)}
    return {
        "outcome": "delivered" if 200 <= status < 300 else "failed",
        "status": status,
    }


def _write_log_file(
    system: fs.FileSystem, folder: str, name: str, entries: list[dict]
) -> None:
    """Write to a temporary file and rename it. Readers skip its underscore prefix, so they never see partial writes."""
    pq.write_table(
        pa.Table.from_pylist(entries, _ATTEMPT_SCHEMA),
        f"{folder}/_{name}",
        filesystem=system,
    )
    system.move(f"{folder}/_{name}", f"{folder}/{name}")
