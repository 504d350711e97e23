"""Plans that replay stored tables through the streaming jobs in batches, restarting the query between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.work_items import merge_versions, state_table
from tidemark.operators.details import (
    CROSS_TENANT_JOIN_KEYS,
    encrypt_distinct_responses,
)
from tidemark.operators.staging import HISTORY_SCHEMA
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path
from tidemark.sources.datasets import EVENT_SCHEMA, read_table_repartitioned, read_table
from tidemark.streaming import entities, events, work_items
from tidemark.streaming.replay import replay
from tidemark.tasks import get_shuffle_partitions


def stream_unified_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every event once and return the resulting unified record history."""
    history_path = new_scratch_path(spark, "unified-records")
    start_query = partial(
        events.start_unified_records,
        sources=read_table(spark, data_dir, "dim_source"),
        categories=read_table(spark, data_dir, "dim_category"),
        history_path=history_path,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay(read_table(spark, data_dir, "source_events"), "landed_at", start_query)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics, with each window finalized four minutes after it ends."""
    metrics_table = events.get_metrics_table(
        spark, new_scratch_path(spark, "hourly-metrics")
    )
    start_query = partial(
        events.start_hourly_metrics,
        metrics=metrics_table,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay(
        read_table(spark, data_dir, "source_events"),
        "landed_at",
        start_query,
        keeps_state=True,
    )
    return metrics_table.read()


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated event versions that landed within two hours."""
    versions_path = new_scratch_path(spark, "event-versions")
    start_query = partial(
        events.start_replay_dedup,
        versions_path=versions_path,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay(
        read_table(spark, data_dir, "source_events"),
        "landed_at",
        start_query,
        keeps_state=True,
    )
    return spark.read.schema(EVENT_SCHEMA).parquet(versions_path)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status transitions detected in the polls, with state initialized from the stored history."""
    item_state_table = state_table(spark, new_scratch_path(spark, "item-state"))
    merge_versions(read_table(spark, data_dir, "item_history"), item_state_table)
    transitions_table = work_items.get_transitions_table(
        spark, new_scratch_path(spark, "transitions")
    )
    start_query = partial(
        work_items.start_status_changes,
        state=item_state_table,
        transitions=transitions_table,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay(
        read_table_repartitioned(spark, data_dir, "item_payloads"),
        "captured_at",
        start_query,
    )
    return transitions_table.read()


def stream_entity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming entities with encrypted details from the recorded lookup responses."""
    known_keys_df = read_table(spark, data_dir, "entity_details").select(
        *entities.ENTITY_KEY
    )
    responses_df = encrypt_distinct_responses(
        read_table_repartitioned(spark, data_dir, "lookup_requests"),
        sample.DETAILS_CIPHER,
        CROSS_TENANT_JOIN_KEYS,
    )
    base_path = new_scratch_path(spark, "enrichment")
    num_shards = get_shuffle_partitions(spark)
    enriched_table = entities.get_enriched_table(
        spark, f"{base_path}/enriched", num_shards
    )
    start_query = partial(
        entities.start_enrichment,
        known_details=entities.create_lookup_table(
            known_keys_df, f"{base_path}/known", entities.ENTITY_KEY, num_shards
        ),
        answers=entities.create_lookup_table(
            responses_df, f"{base_path}/answers", CROSS_TENANT_JOIN_KEYS, num_shards
        ),
        enriched=enriched_table,
        checkpoint=f"{base_path}/progress",
    )
    replay(read_table(spark, data_dir, "entity_segments"), "updated_at", start_query)
    return enriched_table.read()


def stream_lookup_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and outage flags per collector run and tenant."""
    status_table = entities.get_lookup_status_table(
        spark, new_scratch_path(spark, "lookup-status")
    )
    start_query = partial(
        entities.start_lookup_outages,
        status=status_table,
        checkpoint=new_scratch_path(spark, "progress"),
    )
    replay(read_table(spark, data_dir, "lookup_requests"), "finished_at", start_query)
    return status_table.read().drop("last_step")
