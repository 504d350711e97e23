"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = (
    "event_id bigint, source_id bigint, category_id bigint, actor_id bigint, metric_value double, "
    "metric_unit string, status_code int, created_at timestamp_ntz, updated_at timestamp_ntz"
)
ENTITY_SCHEMA = (
    "group_id bigint, entity_id bigint, entity_uuid string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, tenant_id string, lookup_type string, lookup_key string"
)
SCHEMAS = {
    "source_events": f"{EVENT_SCHEMA}, landed_at timestamp_ntz",
    "dim_source": "source_id bigint, source_name string",
    "dim_category": "category_id bigint, category_name string",
    "source_dictionary": "source_id string, source_name string",
    "entity_segments": f"{ENTITY_SCHEMA}, segment string",
    "entity_details": (
        "group_id bigint, entity_id bigint, entity_uuid string, raw_payload string, ingested_at timestamp_ntz"
    ),
    "lookup_requests": (
        "request_id bigint, run_at timestamp_ntz, tenant_id string, lookup_type string, ids array<string>, "
        "statuses array<int>, finished_at timestamp_ntz, body string"
    ),
    "sheet_files": (
        "file_id string, file_name string, file_seq bigint, sheet_names array<string>, folder_id string, "
        "file_kind string, trashed boolean, added_at timestamp_ntz"
    ),
    "sheet_rows": "file_id string, sheet_name string, row_idx bigint, cells array<string>",
    "item_payloads": "poll_id bigint, workspace_id string, captured_at timestamp_ntz, body string",
    "item_history": (
        "item_id bigint, item_name string, topic string, status string, rollout_flag string, "
        "item_url string, updated_at timestamp_ntz, captured_at timestamp_ntz"
    ),
    "digest_items": (
        "item_url string, item_name string, created_at timestamp_ntz, completed_at timestamp_ntz, "
        "status string"
    ),
    "reference_snapshots": (
        "folder_id string, record_id string, record_name string, category string, type string, group_name string, "
        "segment string, region string, channel string, metric_value string, metric_currency string, "
        "status_tag string, priority string, owner_name string, comments string, event_date string, "
        "actuality string, tags string, source_file string, snapshot_dt timestamp_ntz"
    ),
    "outbox_messages": (
        "message_id bigint, kind string, channel_id string, to_recipients array<string>, "
        "cc_recipients array<string>, subject string, body string, created_at timestamp_ntz, statuses array<int>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise skip the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table with at least ``defaultParallelism`` partitions.

    Use this for tables of JSON or ciphertext, which cost far more to decode than to scan.
    """
    return ensure_min_partitions(read_table(spark, data_dir, table_name))
