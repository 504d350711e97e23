"""Find entities with missing details and audit the entity snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    sort_array,
    struct,
    when,
)

from tidemark.functions.times import hour_number
from tidemark.operators.graph import connected_components
from tidemark.operators.joins import null_safe_join, null_safe_anti_join
from tidemark.operators.lookups import SCOPE, SCOPED_KEY
from tidemark.operators.ordering import with_row_number

ENTITY_IDS = ("group_id", "entity_id", "entity_uuid")
ENTITY_COLUMNS = (*ENTITY_IDS, "created_at", "updated_at", *SCOPED_KEY)
SEGMENTS = ("a", "b", "c")
PLACEHOLDER_KEYS = ("", "unknown")
PAGE_SIZE = 100_000


def split_segments(
    entities: DataFrame, segments: Sequence[str] = SEGMENTS
) -> list[DataFrame]:
    """Split a combined table on its ``segment`` column into the snapshot's input DataFrames."""
    return [
        entities.filter(col("segment") == segment).drop("segment")
        for segment in segments
    ]


def filter_has_uuid(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``entity_uuid``."""
    return df.filter(col("entity_uuid").isNotNull())


def get_pending_entities(entities: DataFrame, details: DataFrame) -> DataFrame:
    """Return entity rows whose ``entity_uuid`` has no stored details, using null-safe equality."""
    return null_safe_anti_join(
        entities.select(*ENTITY_COLUMNS), details, ["entity_uuid"]
    )


def get_oldest_page(df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the ``page_size`` oldest entity rows by ``created_at``, breaking ties on the other columns.

    A plain top-k would send up to a full page from every task to a single task. Instead, cumulative counts per
    creation hour determine a cutoff hour, and only rows up to and including that hour are ranked.
    """
    hour = hour_number(col("created_at"))
    cumulative_count = F.sum("count").over(Window.orderBy(asc_nulls_last("hour")))
    cutoff_hour = (
        df.groupBy(hour.alias("hour"))
        .count()
        .withColumn("is_full", cumulative_count >= page_size)
        .agg(F.min(when(col("is_full"), col("hour"))))
        .scalar()
    )
    order_by = [
        asc_nulls_last(name)
        for name in dict.fromkeys(["created_at", "entity_uuid", *df.columns])
    ]
    candidates = df.filter(coalesce(hour <= cutoff_hour, cutoff_hour.isNull()))
    return (
        with_row_number(candidates, order_by).filter(col("rn") <= page_size).drop("rn")
    )


def find_segment_conflicts(entities: DataFrame) -> DataFrame:
    """Find entities with multiple rows, and report their segments and distinct variant counts."""
    # Duplicates are rare, so filtering on a plain count avoids the expensive distinct counts for most rows.
    duplicate_uuids = (
        filter_has_uuid(entities)
        .groupBy("entity_uuid")
        .count()
        .filter(col("count") > 1)
    )
    return (
        null_safe_join(entities, duplicate_uuids, ["entity_uuid"], "left_semi")
        .groupBy("entity_uuid")
        .agg(
            count("*").alias("n_rows"),
            array_join(sort_array(collect_set("segment")), ",").alias("segments"),
            count_distinct(struct(*ENTITY_COLUMNS)).alias("n_variants"),
            count_distinct(struct(*SCOPED_KEY)).alias("n_lookups"),
        )
    )


def find_shared_keys(entities: DataFrame) -> DataFrame:
    """Find lookup keys used by more than one tenant or lookup type."""
    # A struct is never null, so a null tenant or lookup type counts as a distinct value.
    return (
        entities.filter(col("lookup_key").isNotNull())
        .groupBy("lookup_key")
        .agg(
            count_distinct(struct(*SCOPE)).alias("n_scopes"),
            count_distinct(struct("tenant_id")).alias("n_tenants"),
            count_distinct("entity_uuid").alias("n_entities"),
        )
        .filter(col("n_scopes") > 1)
    )


def resolve_identity_groups(entities: DataFrame) -> DataFrame:
    """Group entities that share a scoped lookup key, directly or transitively.

    Each entity is linked to the smallest UUID with the same key, which needs one edge per row rather than all pairs.
    """
    entities_with_uuid = filter_has_uuid(entities)
    entity_keys = entities_with_uuid.filter(
        ~col("lookup_key").isin(*PLACEHOLDER_KEYS)
    ).select("entity_uuid", *SCOPED_KEY)
    shared_keys = (
        entity_keys.groupBy(*SCOPED_KEY)
        .agg(
            F.min("entity_uuid").alias("first_holder"),
            F.max("entity_uuid").alias("last_holder"),
        )
        .filter(col("first_holder") != col("last_holder"))
    )
    edges = null_safe_join(entity_keys, shared_keys, SCOPED_KEY).select(
        "entity_uuid", "first_holder"
    )
    components = connected_components(edges).toDF("entity_uuid", "root_uuid")
    group_sizes = components.groupBy("root_uuid").agg(
        (count("*") + 1).alias("group_size")
    )
    entity_roots = (
        entities_with_uuid.select("entity_uuid")
        .distinct()
        .join(components, "entity_uuid", "left")
        .withColumn("root_uuid", coalesce("root_uuid", "entity_uuid"))
    )
    return null_safe_join(entity_roots, group_sizes, ["root_uuid"], "left").fillna(
        {"group_size": 1}
    )
