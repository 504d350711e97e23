"""Maintain the details tables: load logged responses, upsert the latest details and rotate encryption keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from tidemark.functions.crypto import Cipher
from tidemark.operators.details import (
    PAYLOAD_COLUMNS,
    detail_rows,
    encrypt_responses,
    get_latest_scoped_responses,
)
from tidemark.operators.entities import get_pending_entities, filter_has_uuid
from tidemark.operators.lookups import SCOPED_KEY
from tidemark.scratch import checkpoint_dataframe
from tidemark.sources.tables import (
    HASH_SHARDS,
    BatchTable,
    KeyedTable,
    Table,
    hash_shard,
)

LATEST_DETAILS_SCHEMA = (
    "entity_uuid string, raw_payload string, ingested_at timestamp_ntz, origin string"
)


def load_logged_responses(
    entities: DataFrame,
    requests: DataFrame,
    details: BatchTable,
    cipher: Cipher,
    match_on: Sequence[str] = SCOPED_KEY,
) -> DataFrame:
    """Append logged responses for entities without details and return the appended rows.

    Reruns are idempotent, because an entity with stored details is no longer pending.
    """
    new_details = detail_rows(
        get_pending_entities(entities, details.read()),
        encrypt_responses(requests, cipher),
        match_on,
    )
    return details.read_batches(details.append(new_details))


def latest_details_table(
    spark: SparkSession, path: str, num_shards: int = HASH_SHARDS
) -> KeyedTable:
    """Return the table of the latest details per entity. Ties prefer ``stored`` over ``fetched``."""
    keys = ["entity_uuid"]
    order = ["ingested_at", "raw_payload", "origin"]
    return KeyedTable(
        spark,
        path,
        LATEST_DETAILS_SCHEMA,
        keys=keys,
        newest_by=order,
        shard=hash_shard(keys, num_shards),
    )


def merge_stored_details(details: DataFrame, target: KeyedTable) -> None:
    """Upsert rows from the append-only details table into ``target`` without decrypting them."""
    target.merge(
        filter_has_uuid(details).select(
            "entity_uuid", *PAYLOAD_COLUMNS, lit("stored").alias("origin")
        )
    )


def merge_lookup_results(
    entities: DataFrame, requests: DataFrame, target: KeyedTable, cipher: Cipher
) -> None:
    """Upsert logged responses, matching each only to entities with the same tenant and lookup type."""
    responses = get_latest_scoped_responses(
        entities, encrypt_responses(requests, cipher)
    )
    target.merge(responses.withColumn("origin", lit("fetched")))


def rekey_details(
    details: DataFrame,
    old_cipher: Cipher,
    new_cipher: Cipher,
    target: Table,
    quarantine: Table,
) -> None:
    """Re-encrypt ``details`` into ``target`` with ``new_cipher``. Undecryptable rows go to ``quarantine`` unchanged.

    Decryption and encryption run once, in a single expression, so plaintext is never shuffled or stored.
    """
    df = checkpoint_dataframe(
        details.withColumn(
            "rekeyed", new_cipher.encrypt(old_cipher.decrypt(col("raw_payload")))
        )
    )
    rekeyed = col("rekeyed")
    quarantine.replace(df.filter(rekeyed.isNull()).drop("rekeyed").hint("rebalance"))
    target.replace(
        df.filter(rekeyed.isNotNull())
        .withColumn("raw_payload", rekeyed)
        .drop("rekeyed")
    )


def encrypt_lookup_results(requests: DataFrame, key: bytes, target: Table) -> None:
    """Overwrite ``target`` with all logged responses, each encrypted with AES-GCM and its own random IV."""
    encrypted = encrypt_responses(requests, Cipher(key)).select(
        "request_id",
        "element_pos",
        "ingested_at",
        col("raw_payload").alias("sealed_payload"),
    )
    target.replace(
        encrypted.withColumn(
            "n_bytes", (octet_length("sealed_payload") / 2).cast("bigint")
        )
    )
