"""Lookup service plans: request batching and signing, response parsing and health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tidemark.functions.json_text import to_compact_json
from tidemark.jobs.collector import queue_outage_alerts
from tidemark.jobs.stored_details import encrypt_lookup_results
from tidemark.operators import lookups
from tidemark.operators.payload_drift import detect_payload_drift
from tidemark.plans import sample
from tidemark.plans.entities import pending_entities
from tidemark.scratch import new_scratch_path, checkpoint_dataframe
from tidemark.sources.datasets import read_table_repartitioned, read_table
from tidemark.sources.tables import Table


def lookup_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch pending keys into requests of up to 100, grouped by tenant and lookup type."""
    return lookups.build_request_batches(pending_entities(spark, data_dir)).select(
        *lookups.SCOPE,
        "batch_no",
        size("ids").alias("n_ids"),
        to_compact_json(col("ids")).alias("ids_json"),
    )


def signed_post_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the POST body and signature for each logged request."""
    return (
        read_table(spark, data_dir, "lookup_requests")
        .select("request_id", lookups.build_post_body().alias("request_body"))
        .withColumn("signature", sample.CREDENTIALS.sign(col("request_body")))
    )


def signed_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the signing payload and signature of a single-key GET request for each distinct key."""
    return (
        read_table(spark, data_dir, "entity_segments")
        .filter(col("lookup_key").isNotNull())
        .select(*lookups.SCOPED_KEY)
        .distinct()
        .withColumn("payload", lookups.sorted_values(lookups.build_query_parameters()))
        .withColumn("signature", sample.CREDENTIALS.sign(col("payload")))
    )


def lookup_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged responses into one compact JSON payload per lookup result."""
    return lookups.explode_responses(
        read_table_repartitioned(spark, data_dir, "lookup_requests")
    )


def lookup_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing each collector run's payload fields and types and flagging new ones."""
    return detect_payload_drift(
        read_table_repartitioned(spark, data_dir, "lookup_requests")
    )


def lookup_payloads_seal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the response payloads with authenticated encryption and return the stored rows."""
    encrypted_table = Table(spark, new_scratch_path(spark, "sealed-payloads"))
    encrypt_lookup_results(
        read_table_repartitioned(spark, data_dir, "lookup_requests"),
        sample.AEAD_KEY,
        encrypted_table,
    )
    return encrypted_table.read()


def lookup_outage_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector run's request counts and outage message, queuing the messages in an outbox."""
    outages = checkpoint_dataframe(
        lookups.detect_run_outages(read_table(spark, data_dir, "lookup_requests"))
    )
    queue_outage_alerts(
        outages, sample.create_outbox(spark), sample.CHANNEL, sample.COLLECTOR_RUN
    )
    return outages


def tenant_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures, retries and lost keys per tenant and lookup type."""
    return lookups.compute_scope_health(read_table(spark, data_dir, "lookup_requests"))


def unanswered_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry queue: keys that were requested but never returned a result."""
    return lookups.find_unanswered_keys(
        read_table_repartitioned(spark, data_dir, "lookup_requests")
    )
