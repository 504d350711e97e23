"""Streaming jobs for entity enrichment and lookup service outage detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date
from pyspark.sql.streaming import StreamingQuery

from tidemark.jobs.collector import Collector
from tidemark.operators import lookups
from tidemark.operators.details import PAYLOAD_COLUMNS
from tidemark.operators.entities import get_pending_entities, filter_has_uuid
from tidemark.operators.joins import (
    many_to_many_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.sources.tables import HASH_SHARDS, KeyedTable, ShardedTable, hash_shard
from tidemark.streaming.runner import get_batch_name, start

ENTITY_KEY = ("entity_uuid",)
PAYLOAD_KEY = ("entity_uuid", "raw_payload")
ENRICHED_SCHEMA = "entity_uuid string, raw_payload string, ingested_at timestamp_ntz"
STATUS_KEY = ("run_at", "tenant_id")
STATUS_SCHEMA = (
    "run_at timestamp_ntz, tenant_id string, total_requests bigint, successful_requests bigint, "
    "last_finished_at timestamp_ntz, outage boolean, last_step string"
)


def get_enriched_table(
    spark: SparkSession, path: str, num_shards: int = HASH_SHARDS
) -> ShardedTable:
    """Return the append-only table of distinct payloads per entity."""
    return ShardedTable(
        spark,
        path,
        ENRICHED_SCHEMA,
        keys=ENTITY_KEY,
        shard=hash_shard(ENTITY_KEY, num_shards),
    )


def create_lookup_table(
    df: DataFrame, path: str, keys: Sequence[str], num_shards: int = HASH_SHARDS
) -> ShardedTable:
    """Write ``df`` to a new ``path``, sharded by ``keys`` for micro-batch lookups."""
    return ShardedTable(
        df.sparkSession, path, keys=keys, shard=hash_shard(keys, num_shards)
    ).append(df)


def start_enrichment(
    entities: DataFrame,
    known_details: ShardedTable,
    answers: ShardedTable,
    enriched: ShardedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming entities that are not in ``known_details`` with encrypted responses from ``answers``.

    Build both tables with ``create_lookup_table``: ``known_details`` from the details, keyed by entity, and
    ``answers`` from ``details.encrypt_distinct_responses``, keyed by the join keys. Each micro-batch reads only
    the rows for its own keys. Only new payloads are appended for an entity, so replayed micro-batches and
    repeated entities create no duplicates.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            incoming_df = materialize_to_parquet(
                filter_has_uuid(batch_df).select(*ENTITY_KEY, *answers.keys).distinct()
            )
            pending_df = null_safe_anti_join(
                incoming_df, known_details.read_keys(incoming_df), ENTITY_KEY
            )
            responses_df = answers.read_keys(incoming_df).select(
                *answers.keys, *PAYLOAD_COLUMNS
            )
            joined_df = many_to_many_join(pending_df, responses_df, answers.keys)
            enriched.append_new(
                joined_df.groupBy(*PAYLOAD_KEY).agg(
                    F.min("ingested_at").alias("ingested_at")
                ),
                PAYLOAD_KEY,
            )

    return start(entities.writeStream.foreachBatch(process_batch), checkpoint, interval)


def start_collection(
    entities: DataFrame,
    collector: Collector,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Fetch missing details for incoming entities from the live service, writing each micro-batch before the next.

    A replayed micro-batch does not resend requests recorded in the collector's log.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(batch_df, batch_id)
        details = collector.details
        if not details.has_batch(batch_name):
            with scratch_scope(batch_df.sparkSession):
                incoming_df = materialize_to_parquet(batch_df)
                pending_df = materialize_to_parquet(
                    get_pending_entities(
                        incoming_df,
                        null_safe_semi_join(details.read(), incoming_df, ENTITY_KEY),
                    )
                )
                details.append(collector.fetch(pending_df, batch_name), batch_name)

    return start(entities.writeStream.foreachBatch(process_batch), checkpoint, interval)


def get_lookup_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of request counts per collector run and tenant, sharded by day."""
    day = unix_date(col("run_at").cast("date"))
    return KeyedTable(
        spark,
        path,
        STATUS_SCHEMA,
        keys=STATUS_KEY,
        newest_by=["total_requests"],
        shard=day,
    )


def start_lookup_outages(
    requests: DataFrame,
    status: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running request counts and outage flags in ``status``. Late requests are always counted.

    Each micro-batch's counts are added to the table exactly once, so the query itself is stateless.
    """
    total_requests = F.sum("total_requests")
    successful_requests = F.sum("successful_requests")
    aggregations = {
        "total_requests": total_requests,
        "successful_requests": successful_requests,
        "last_finished_at": F.max("last_finished_at"),
        "outage": lookups.is_outage(successful_requests, total_requests),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        status.accumulate(
            lookups.count_requests(batch_df, STATUS_KEY),
            get_batch_name(batch_df, batch_id),
            aggregations,
        )

    return start(requests.writeStream.foreachBatch(process_batch), checkpoint, interval)
