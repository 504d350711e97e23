"""Entity and encrypted detail plans: snapshot refresh, pending entities, loads, maintenance and audits."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import stored_details
from tidemark.jobs.backlog import BacklogProcessor
from tidemark.jobs.collector import details_table
from tidemark.jobs.entity_snapshot import refresh_snapshot, snapshot_table
from tidemark.operators import details, entities
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path
from tidemark.sources.datasets import read_table_repartitioned, read_table
from tidemark.sources.tables import BatchTable, Table

MIN_BACKLOG_PAGES = 3


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_segments")


def _read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_details")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "lookup_requests")


def copy_details_table(spark: SparkSession, data_dir: str) -> BatchTable:
    """Create a details table in a new scratch directory, seeded from ``entity_details``."""
    table = details_table(spark, new_scratch_path(spark, "entity-details"))
    table.append(_read_details(spark, data_dir), "initial")
    return table


def entity_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the snapshot twice from its three segments and return it."""
    snapshot = snapshot_table(spark, new_scratch_path(spark, "entity-snapshot"))
    for _ in range(2):
        refresh_snapshot(
            snapshot, entities.split_segments(_read_segments(spark, data_dir))
        )
    return snapshot.read()


def pending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entity rows that have no stored details."""
    return entities.get_pending_entities(
        _read_segments(spark, data_dir), _read_details(spark, data_dir)
    )


def pending_entity_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one page of the oldest pending entity rows."""
    return entities.get_oldest_page(pending_entities(spark, data_dir))


def entity_details_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged responses for pending entities and return the new encrypted rows."""
    return stored_details.load_logged_responses(
        _read_segments(spark, data_dir),
        _read_requests(spark, data_dir),
        copy_details_table(spark, data_dir),
        sample.DETAILS_CIPHER,
        details.CROSS_TENANT_JOIN_KEYS,
    )


def entity_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backlog entity's page and stored rows after stopping at the first page and resuming."""
    details_path = copy_details_table(spark, data_dir).path
    state_dir = new_scratch_path(spark, "backlog")
    responses = details.encrypt_responses(
        _read_requests(spark, data_dir), sample.DETAILS_CIPHER
    )
    for max_pages in (1, None):
        processor = BacklogProcessor(details_table(spark, details_path), state_dir)
        processor.plan(_read_segments(spark, data_dir), min_pages=MIN_BACKLOG_PAGES)
        processor.run(
            processor.fetch_recorded(responses, details.CROSS_TENANT_JOIN_KEYS),
            max_pages,
        )
    return processor.outcome()


def entity_details_tenant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tenant-scoped lookup results into the stored details and return each entity's latest details."""
    latest_table = stored_details.latest_details_table(
        spark, new_scratch_path(spark, "newest-details")
    )
    stored_details.merge_stored_details(_read_details(spark, data_dir), latest_table)
    stored_details.merge_lookup_results(
        _read_segments(spark, data_dir),
        _read_requests(spark, data_dir),
        latest_table,
        sample.DETAILS_CIPHER,
    )
    return latest_table.read()


def entity_details_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the stored details and flag corrupt rows."""
    return details.decrypt_details(
        read_table_repartitioned(spark, data_dir, "entity_details"),
        sample.DETAILS_CIPHER,
    )


def entity_details_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details re-encrypted with the next key, quarantining corrupt rows."""
    output_dir = new_scratch_path(spark, "rekeyed-details")
    target = Table(spark, f"{output_dir}/details")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    details_df = read_table_repartitioned(spark, data_dir, "entity_details")
    stored_details.rekey_details(
        details_df,
        sample.DETAILS_CIPHER,
        sample.NEXT_DETAILS_CIPHER,
        target,
        quarantine,
    )
    return target.read()


def entity_details_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity's details as missing, stale, current or orphaned."""
    return details.classify_freshness(
        _read_segments(spark, data_dir), _read_details(spark, data_dir)
    )


def entity_segment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that would be duplicated in the snapshot."""
    return entities.find_segment_conflicts(_read_segments(spark, data_dir))


def shared_lookup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys shared across scopes, where joining on the key alone would mismatch payloads."""
    return entities.find_shared_keys(_read_segments(spark, data_dir))


def entity_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to a group of records that refer to the same external object."""
    return entities.resolve_identity_groups(_read_segments(spark, data_dir))
