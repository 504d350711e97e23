"""Encrypted entity details: join lookup responses to entities, decrypt them and classify their freshness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tidemark.functions import json_text
from tidemark.functions.crypto import Cipher
from tidemark.operators.columns import with_columns_once
from tidemark.operators.entities import ENTITY_IDS, filter_has_uuid
from tidemark.operators.joins import many_to_many_join, null_safe_join
from tidemark.operators.lookups import SCOPED_KEY, explode_responses, with_requested_id
from tidemark.operators.ordering import get_latest_per_key

PAYLOAD_COLUMNS = ("raw_payload", "ingested_at")
# Joining on the lookup key alone matches an entity to the responses of every tenant that uses that key.
CROSS_TENANT_JOIN_KEYS = ("lookup_key",)


def encrypt_responses(requests: DataFrame, cipher: Cipher) -> DataFrame:
    """Extract the responses from a request log and encrypt each once, however many entities it joins to."""
    return explode_responses(requests).withColumn(
        "raw_payload", cipher.encrypt(col("raw_payload"))
    )


def encrypt_distinct_responses(
    requests: DataFrame, cipher: Cipher, join_keys: Sequence[str] = SCOPED_KEY
) -> DataFrame:
    """Like ``encrypt_responses``, but deduplicate by join keys and payload, keeping the earliest ``ingested_at``."""
    return (
        explode_responses(requests)
        .groupBy(*join_keys, "raw_payload")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .withColumn("raw_payload", cipher.encrypt(col("raw_payload")))
    )


def detail_rows(
    entities: DataFrame, answers: DataFrame, join_keys: Sequence[str] = SCOPED_KEY
) -> DataFrame:
    """Join entities to responses on ``join_keys``, returning one details table row per matching pair."""
    joined_df = many_to_many_join(
        entities.select(*ENTITY_IDS, *join_keys),
        answers.select(*join_keys, *PAYLOAD_COLUMNS),
        join_keys,
    )
    return joined_df.select(*ENTITY_IDS, *PAYLOAD_COLUMNS)


def get_latest_scoped_responses(entities: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the latest response per entity and lookup key, scoped to the entity's tenant and lookup type."""
    latest_df = get_latest_per_key(
        answers.select(*SCOPED_KEY, *PAYLOAD_COLUMNS), SCOPED_KEY, ["ingested_at"]
    )
    entity_keys_df = filter_has_uuid(entities).select("entity_uuid", *SCOPED_KEY)
    return null_safe_join(entity_keys_df, latest_df.hint("merge"), SCOPED_KEY).select(
        "entity_uuid", *PAYLOAD_COLUMNS
    )


def decrypt_details(details: DataFrame, cipher: Cipher) -> DataFrame:
    """Return details with the decrypted ``payload`` and its ``requested_id``. ``readable`` is false if corrupt."""
    payload = col("payload")
    decrypted_df = with_columns_once(
        details, payload=cipher.decrypt(col("raw_payload"))
    )
    parsed_df = with_columns_once(decrypted_df, answer=json_text.parse(payload))
    return with_requested_id(parsed_df, "requested_id").select(
        *ENTITY_IDS,
        "ingested_at",
        payload.isNotNull().alias("readable"),
        payload,
        "requested_id"
    )


def classify_freshness(entities: DataFrame, details: DataFrame) -> DataFrame:
    """Assign each entity in either table a ``state``: ``orphan``, ``missing``, ``stale`` or ``current``."""
    entity_stats = (
        filter_has_uuid(entities)
        .groupBy("entity_uuid")
        .agg(
            F.max("updated_at").alias("last_updated_at"),
            count("*").alias("entity_rows"),
        )
    )
    detail_stats = (
        filter_has_uuid(details)
        .groupBy("entity_uuid")
        .agg(
            F.max("ingested_at").alias("last_ingested_at"),
            count("*").alias("detail_rows"),
        )
    )
    state = (
        when(col("entity_rows").isNull(), "orphan")
        .when(col("detail_rows").isNull(), "missing")
        .when(col("last_updated_at") > col("last_ingested_at"), "stale")
        .otherwise("current")
    )
    return entity_stats.join(detail_stats, "entity_uuid", "full").select(
        "entity_uuid",
        "last_updated_at",
        "last_ingested_at",
        zeroifnull("detail_rows").alias("detail_rows"),
        state.alias("state"),
    )
