"""Fetch missing entity details page by page, so that processing a large backlog can resume after interruptions."""

import hashlib
import math
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, concat, count, count_if, lit
from pyspark.sql.types import StructType

from tidemark.jobs.collector import CollectionReport, Collector
from tidemark.operators.details import PAYLOAD_COLUMNS, detail_rows
from tidemark.operators.entities import (
    ENTITY_COLUMNS,
    PAGE_SIZE,
    get_pending_entities,
    filter_has_uuid,
)
from tidemark.operators.joins import null_safe_join
from tidemark.operators.lookups import SCOPED_KEY
from tidemark.operators.ordering import with_row_number
from tidemark.scratch import scratch_scope
from tidemark.sources import files
from tidemark.sources.datasets import ENTITY_SCHEMA
from tidemark.sources.tables import BatchTable


class Page(NamedTuple):
    """A page of entity rows, with its page number and a name that is unique across all passes."""

    rows: DataFrame
    number: int
    name: str


Fetch = Callable[[Page], DataFrame]


class BacklogProcessor:
    """Process a backlog in a single pass, persisting pages and progress in ``state_dir``.

    The backlog is partitioned into pages once. Each page then reads only its own rows and is attempted once,
    whether or not it gets responses, so the pass always terminates. Use a new ``state_dir`` for another pass.
    """

    def __init__(self, details: BatchTable, state_dir: str) -> None:
        self.spark = details.spark
        self.details = details
        self.state_dir = state_dir.rstrip("/")
        self.tried = BatchTable(
            self.spark, f"{self.state_dir}/tried", "entity_uuid string, page_no int"
        )
        self._page_prefix = (
            f"backlog-{hashlib.sha256(self.state_dir.encode()).hexdigest()[:16]}-"
        )

    def plan(
        self, entities_df: DataFrame, page_size: int = PAGE_SIZE, min_pages: int = 1
    ) -> None:
        """Partition entities without details into pages and write them, unless the pages already exist.

        All rows of an entity go in the same page. A page holds ``page_size`` entities, or fewer if needed to
        produce ``min_pages`` pages.
        """
        if self._is_stored("pages"):
            return
        backlog_df = (
            filter_has_uuid(get_pending_entities(entities_df, self.details.read()))
            .select("entity_uuid")
            .distinct()
        )
        numbered_df = with_row_number(backlog_df, ["entity_uuid"])
        page_size = max(1, min(page_size, math.ceil(numbered_df.count() / min_pages)))
        page_no = ceil(col("rn") / page_size).cast("int")
        pending_df = null_safe_join(entities_df, numbered_df, ["entity_uuid"])
        self._store_by_page(
            "pages", pending_df.select(*ENTITY_COLUMNS, page_no.alias("page_no"))
        )

    def fetch_recorded(
        self, answers: DataFrame, join_keys: Sequence[str] = SCOPED_KEY
    ) -> Fetch:
        """Return a fetch function that builds a page's details from the recorded, encrypted responses in ``answers``.

        The responses are partitioned by page once to avoid a full scan for every page.
        """
        page_keys_df = self._pages().select(*join_keys, "page_no").distinct()
        # Force a sort-merge join: Spark estimates size from the compressed request log and would broadcast far more data.
        paged_responses_df = null_safe_join(
            answers.select(*join_keys, *PAYLOAD_COLUMNS).hint("merge"),
            page_keys_df,
            join_keys,
        )
        if not self._is_stored("answers"):
            self._store_by_page("answers", paged_responses_df)
        stored_df = self._read("answers", paged_responses_df.schema)
        return lambda page: detail_rows(
            page.rows, stored_df.filter(col("page_no") == page.number), join_keys
        )

    def run(self, fetch_page: Fetch, max_pages: int | None = None) -> int:
        """Fetch and write details for pending pages, up to ``max_pages``. Return the number of pages remaining."""
        pages_df = self._pages()
        n_pages = len(files.find(self.spark, self.state_dir, "pages/page_no=*"))
        pending_pages = range(len(self.tried.batches()) + 1, n_pages + 1)
        for page_no in pending_pages[:max_pages]:
            page = Page(
                pages_df.filter(col("page_no") == page_no),
                page_no,
                f"{self._page_prefix}{page_no}",
            )
            if not self.details.has_batch(page.name):
                with scratch_scope(self.spark):
                    self.details.append(fetch_page(page), page.name)
            self.tried.append(
                page.rows.select("entity_uuid", "page_no").distinct(), page.name
            )
        return len(pending_pages) - len(pending_pages[:max_pages])

    def collect(
        self,
        collector: Collector,
        run_at: datetime,
        on_page_fetched: Callable[[int], None] = lambda page_no: None,
    ) -> CollectionReport:
        """Query the lookup service for each pending page and report on the whole pass, queuing at most one alert.

        A page's responses are logged before its details are written, so requests are only repeated if the job is
        interrupted while fetching that page. ``on_page_fetched`` is called with the page number between the two steps.
        """

        def fetch_page(page: Page) -> DataFrame:
            details_df = collector.fetch(page.rows, page.name, run_at)
            on_page_fetched(page.number)
            return details_df

        self.run(fetch_page)
        return collector.conclude(self.tried.batches(), run_at)

    def request_outcome(self, collector: Collector) -> DataFrame:
        """Return ``outcome`` with per-entity counts of answered and lost rows, based on each row's own request.

        Call this after ``collect``.
        """
        pages_df = self._pages().withColumn(
            "batch", concat(lit(self._page_prefix), col("page_no").cast("string"))
        )
        counts_df = (
            collector.trace(
                pages_df.select("entity_uuid", *SCOPED_KEY, "batch"),
                self.tried.batches(),
            )
            .groupBy("entity_uuid")
            .agg(
                count_if("is_answered").alias("answered_rows"),
                count_if("is_lost").alias("lost_rows"),
            )
        )
        return self.outcome().join(counts_df, "entity_uuid")

    def outcome(self) -> DataFrame:
        """Return every entity attempted so far, with its page number and current detail row count."""
        detail_counts_df = (
            self.details.read()
            .groupBy("entity_uuid")
            .agg(count("*").alias("stored_rows"))
        )
        return (
            self.tried.read()
            .join(detail_counts_df, "entity_uuid", "left")
            .fillna({"stored_rows": 0})
        )

    def _pages(self) -> DataFrame:
        return self._read("pages", f"{ENTITY_SCHEMA}, page_no int")

    def _is_stored(self, name: str) -> bool:
        return bool(files.list_committed_folders(self.spark, self.state_dir, name))

    def _store_by_page(self, name: str, df: DataFrame) -> None:
        writer = df.hint("rebalance", "page_no").write.partitionBy("page_no")
        writer.options(**files.STATIC_OVERWRITE_OPTIONS).mode("overwrite").parquet(
            f"{self.state_dir}/{name}"
        )

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(f"{self.state_dir}/{name}")
        )
