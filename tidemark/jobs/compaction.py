"""Compact the event history by merging the duplicate rows produced by overlapping hourly loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    size,
    unix_date,
)
from pyspark.sql.types import StructType

from tidemark.operators.columns import values_to_df
from tidemark.operators.staging import HISTORY_SCHEMA
from tidemark.sources.tables import BatchTable, KeyedTable

_LOAD_TIMESTAMP_COLUMN = "snapshot_loaded_at"


def compact_history(history: BatchTable, target_dir: str) -> DataFrame:
    """Incrementally compact new ``history`` batches into ``target_dir`` and return the compacted history.

    Only batches added since the last compaction are read, and only the affected ``updated_at`` dates are rewritten.
    Each compaction records its batch list up front, so an interrupted one resumes without double-counting rows.
    """
    spark = history.spark
    table = _compacted_table(history.spark, target_dir)
    compactions = BatchTable(spark, f"{target_dir}/compactions", "name string")
    merge_aggs = {
        "stamps": array_distinct(flatten(collect_list("stamps"))),
        "n_copies": F.sum("n_copies"),
    }

    def collect_batch_names(manifest: DataFrame) -> set[str]:
        return {name for (name,) in manifest.collect()}

    def apply_compaction(compaction_id: str) -> str:
        groups = history.read_batches(
            *collect_batch_names(compactions.read_batches(compaction_id))
        ).groupBy(*table.keys)
        compacted = groups.agg(
            collect_set(_LOAD_TIMESTAMP_COLUMN).alias("stamps"),
            count("*").alias("n_copies"),
        )
        table.accumulate(compacted, compaction_id, merge_aggs)
        return "done"

    compactions.summaries("fold", apply_compaction)
    if new_batches := set(history.batches()) - collect_batch_names(compactions.read()):
        compactions.append(values_to_df(spark, sorted(new_batches), "name", "string"))
        compactions.summaries("fold", apply_compaction)
    return read_compacted_history(spark, target_dir)


def read_compacted_history(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return each deduplicated row with its first and last load timestamps, load count and occurrence count."""
    table = _compacted_table(spark, target_dir)
    return table.read().select(
        *table.keys,
        array_min("stamps").alias("first_loaded_at"),
        array_max("stamps").alias("last_loaded_at"),
        size("stamps").cast("bigint").alias("n_loads"),
        "n_copies",
    )


def _compacted_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the compacted table. Rows keep all load timestamps (usually two), as a load can span compactions."""
    key_fields = [
        field
        for field in StructType.fromDDL(HISTORY_SCHEMA)
        if field.name != _LOAD_TIMESTAMP_COLUMN
    ]
    metadata_fields = StructType.fromDDL(
        "stamps array<timestamp_ntz>, n_copies bigint, last_step string"
    )
    return KeyedTable(
        spark,
        f"{target_dir}/rows",
        StructType([*key_fields, *metadata_fields]),
        keys=[field.name for field in key_fields],
        newest_by=["n_copies"],
        shard=unix_date(col("updated_at").cast("date")),
    )
