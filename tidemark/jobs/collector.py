"""Fetch missing entity details, store them encrypted, and alert on lookup service outages."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tidemark.functions.crypto import Cipher
from tidemark.functions.times import at, format_run_label, utc_now
from tidemark.jobs.entity_snapshot import refresh_snapshot
from tidemark.operators import lookups
from tidemark.operators.details import detail_rows, encrypt_distinct_responses
from tidemark.operators.entities import get_oldest_page, get_pending_entities
from tidemark.operators.ordering import with_row_number
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.outbox import Outbox
from tidemark.sources.service import LookupService
from tidemark.sources.tables import BatchTable, Table

log = logging.getLogger(__name__)

MESSAGE_KIND = "lookup_outage"


@dataclass(frozen=True)
class CollectionReport:
    """Request and row counts for one collector run. Request counts exclude retries."""

    pending_rows: int
    total_requests: int
    successful_requests: int
    appended_rows: int
    outage: bool

    @property
    def success_pct(self) -> float:
        """The percentage of requests that succeeded; 100 if there were none."""
        return (
            100 * self.successful_requests / self.total_requests
            if self.total_requests
            else 100.0
        )


def details_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the append-only table of encrypted details."""
    return BatchTable(spark, path, SCHEMAS["entity_details"])


def request_log_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the request log table, with one row per request and one batch per collector run."""
    return BatchTable(spark, path, SCHEMAS["lookup_requests"])


def queue_outage_alerts(
    outages: DataFrame, outbox: Outbox, channel: str, created_at: datetime
) -> None:
    """Idempotently queue an alert for each run from ``lookups.detect_run_outages`` that has a message."""
    messages = outages.select("run_at", col("message").alias("body"))
    outbox.post_chat(
        messages,
        kind=MESSAGE_KIND,
        about=["run_at"],
        day="run_at",
        channels=channel,
        created_at=created_at,
    )


def _build_request_id(batch: Column, batch_no: Column) -> Column:
    return xxhash64(
        to_json(
            struct(batch.alias("batch"), *lookups.SCOPE, batch_no.alias("batch_no"))
        )
    )


@dataclass(frozen=True)
class Collector:
    """Collects and encrypts entity details from a lookup service, logging requests and queuing outage alerts.

    ``match_on`` is the join key between responses and entities, scoped by default to tenant and lookup type.
    ``page_size`` limits a run to the oldest pending rows. Rows that never get a response stay in that page
    and can starve newer ones, so use ``jobs.backlog`` to guarantee that every entity is attempted.
    """

    service: LookupService
    cipher: Cipher
    details: BatchTable
    request_log: BatchTable
    outbox: Outbox
    channel: str
    match_on: Sequence[str] = lookups.SCOPED_KEY
    keys_per_request: int = lookups.KEYS_PER_REQUEST
    page_size: int | None = None

    def run(
        self, entities: DataFrame, run_at: datetime | None = None
    ) -> CollectionReport:
        """Fetch and append details for entities that have none yet.

        Requests are logged before their responses are processed, so a retry with the same ``run_at`` resumes
        from the log without resending them. A later run requests only the details that are still missing.
        """
        run_at = run_at or utc_now()
        batch = format_run_label(run_at)
        if not self.details.has_batch(batch):
            with scratch_scope(self.details.spark):
                pending = get_pending_entities(entities, self.details.read())
                page = materialize_to_parquet(
                    get_oldest_page(pending, self.page_size)
                    if self.page_size
                    else pending
                )
                self.details.append(self.fetch(page, batch, run_at), batch)
        return self.conclude([batch], run_at)

    def conclude(self, batches: Sequence[str], run_at: datetime) -> CollectionReport:
        """Aggregate a run's stored ``batches`` into a report, and queue one alert if it shows an outage."""
        requests = self.request_log.read_batches(*batches).withColumn(
            "run_at", at(run_at)
        )
        report = self._report(
            requests, appended_rows=self.details.read_batches(*batches).count()
        )
        log.info("%s, %.2f%% successful", report, report.success_pct)
        if report.outage:
            queue_outage_alerts(
                lookups.detect_run_outages(requests), self.outbox, self.channel, run_at
            )
        return report

    def refresh_and_run(
        self,
        snapshot: Table,
        segments: Sequence[DataFrame],
        run_at: datetime | None = None,
    ) -> CollectionReport:
        """Run the hourly pipeline: rebuild ``snapshot`` and, only on success, collect details for its entities."""
        refresh_snapshot(snapshot, segments)
        return self.run(snapshot.read(), run_at)

    def fetch(
        self, entities: DataFrame, batch: str, run_at: datetime | None = None
    ) -> DataFrame:
        """Return detail rows for ``entities``, sending and logging requests unless ``batch`` is already logged.

        Responses are encrypted in the log, so no table or checkpoint holds them in plaintext. The job fails if a
        logged response cannot be decrypted.
        """
        if not self.request_log.has_batch(batch):
            requests = lookups.build_request_batches(
                entities, self.keys_per_request
            ).select(
                _build_request_id(lit(batch), col("batch_no")).alias("request_id"),
                at(run_at or utc_now()).alias("run_at"),
                *lookups.SCOPE,
                "ids",
            )
            responses = self.service.post(requests, lookups.build_post_body())
            self.request_log.append(
                responses.withColumn("body", self.cipher.encrypt(col("body"))), batch
            )
        return detail_rows(
            entities,
            encrypt_distinct_responses(
                self._replies(batch), self.cipher, self.match_on
            ),
            self.match_on,
        )

    def trace(self, entities: DataFrame, batches: Sequence[str]) -> DataFrame:
        """Add ``is_lost`` and ``is_answered`` flags from each fetched row's request. Requires a ``batch`` column."""
        numbered = with_row_number(
            entities, ["lookup_key", "entity_uuid"], within=["batch", *lookups.SCOPE]
        )
        request_id = _build_request_id(
            col("batch"), floor((col("rn") - 1) / self.keys_per_request)
        )
        responses = self._replies(*batches)
        join_keys = ["request_id", "lookup_key"]
        answered = (
            lookups.explode_responses(responses)
            .select(*join_keys, lit(True).alias("is_answered"))
            .distinct()
        )
        return (
            numbered.withColumn("request_id", request_id)
            .join(
                responses.select(
                    "request_id", (~lookups.is_successful()).alias("is_lost")
                ),
                "request_id",
            )
            .join(answered.hint("merge"), join_keys, "left")
            .select(
                *entities.columns,
                "is_lost",
                col("is_answered").isNotNull().alias("is_answered"),
            )
        )

    def appended_by(self, run_at: datetime) -> DataFrame:
        """Return the detail rows appended by a completed run."""
        return self.details.read_batches(format_run_label(run_at))

    def _replies(self, *batches: str) -> DataFrame:
        return self.request_log.read_batches(*batches).withColumn(
            "body", self.cipher.decrypt_or_fail(col("body"))
        )

    @staticmethod
    def _report(requests: DataFrame, appended_rows: int) -> CollectionReport:
        total = count("*")
        successful = count_if(lookups.is_successful())
        counts = requests.agg(
            zeroifnull(F.sum(size("ids"))).alias("pending_rows"),
            total.alias("total_requests"),
            successful.alias("successful_requests"),
            lookups.is_outage(successful, total).alias("outage"),
        )
        return CollectionReport(appended_rows=appended_rows, **counts.first().asDict())
