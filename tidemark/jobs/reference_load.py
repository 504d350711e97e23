"""Load spreadsheet folders into the daily reference snapshot and maintain the keyed table of reference records."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.times import at, format_run_label
from tidemark.jobs.quality_report import Issues, find_issues
from tidemark.operators import reference_records, sheets
from tidemark.operators.columns import values_to_df
from tidemark.operators.joins import null_safe_anti_join
from tidemark.scratch import materialize_to_parquet
from tidemark.session import run_concurrently
from tidemark.sources.catalog import CatalogTable
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.files import find
from tidemark.sources.tables import (
    HASH_SHARDS,
    BatchTable,
    KeyedTable,
    Table,
    hash_shard,
)

SNAPSHOT_SCHEMA = SCHEMAS["reference_snapshots"]


@dataclass(frozen=True)
class ReferenceLoadResult:
    """A load's per-file validation results, typed rows with lineage, and saved data quality issues."""

    verdicts: DataFrame
    loaded: DataFrame
    issues: Issues
    bad_cells: DataFrame
    failed_folders: DataFrame


def snapshot_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the snapshot table with its stored schema, creating it with the default schema if it does not exist."""
    BatchTable(spark, path, SNAPSHOT_SCHEMA).create()
    return BatchTable(spark, path)


def run_reference_load(
    files: DataFrame,
    rows: DataFrame,
    target: BatchTable | CatalogTable,
    issues_dir: str,
    run_at: datetime,
    *,
    folders: Sequence[str] | None = None,
    worksheet: str | int = sheets.DEFAULT_WORKSHEET,
    repair_first: bool = False,
) -> ReferenceLoadResult:
    """Append a snapshot of each of ``folders`` (by default, all in ``files``) and save any data quality issues.

    The schema of ``target`` defines the expected columns and types. Cells that cannot be cast are stored as null
    and reported. Invalid files are skipped without affecting the others, and folders with no valid file are
    reported as failed. A retry with the same ``run_at`` and ``issues_dir`` never appends a folder twice.
    """
    fields = [
        field
        for field in target.schema
        if field.name not in ("folder_id", *sheets.LINEAGE_COLUMNS)
    ]
    worksheets = sheets.Worksheets(
        sheets.filter_spreadsheets(files, folders),
        rows,
        worksheet,
        [f.name for f in fields],
    )
    verdicts = materialize_to_parquet(worksheets.verdicts())
    records = materialize_to_parquet(worksheets.records(run_at, verdicts))
    deduplicated = reference_records.deduplicate_records(records, repair_first)
    loaded = reference_records.cast_columns(deduplicated, fields)

    run_dir = f"{issues_dir}/{format_run_label(run_at)}"
    requested_folders = (
        files
        if folders is None
        else values_to_df(target.spark, folders, "folder_id", "string")
    )
    valid_folders = verdicts.filter(col("verdict") != "reject").select("folder_id")
    failed_folders = null_safe_anti_join(
        requested_folders.select("folder_id").distinct(), valid_folders, ["folder_id"]
    )
    *quality_outputs, _ = run_concurrently(
        target.spark,
        lambda: find_issues(verdicts, records).saved_to(run_dir),
        lambda: _materialize(
            reference_records.bad_cells(deduplicated, fields), f"{run_dir}/bad_cells"
        ),
        lambda: _materialize(failed_folders, f"{run_dir}/failed_folders"),
        lambda: _append_idempotently(
            loaded,
            valid_folders.distinct(),
            target,
            f"{run_dir}/loaded_folders",
            run_at,
        ),
    )
    return ReferenceLoadResult(verdicts, loaded, *quality_outputs)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    table = Table(df.sparkSession, path, df.schema.toNullable())
    table.replace(df)
    return table.read()


def _append_idempotently(
    df: DataFrame,
    folders: DataFrame,
    target: BatchTable | CatalogTable,
    manifest_dir: str,
    run_at: datetime,
) -> None:
    """Append the rows for ``folders``, skipping folders committed by an earlier attempt at this run.

    The target does not need a folder column. Before appending, each attempt writes a folder manifest keyed by the
    target's row count for the run. An attempt was committed if and only if that count has since increased.
    """
    existing = target.read()
    if "snapshot_dt" in existing.columns:
        snapshot_dt = at(run_at.replace(microsecond=0)).cast(
            existing.schema["snapshot_dt"].dataType
        )
        existing = existing.filter(col("snapshot_dt") == snapshot_dt)
    existing_count = existing.count()
    for attempt in find(target.spark, manifest_dir, "after-*"):
        if int(attempt.removeprefix("after-")) < existing_count:
            df = null_safe_anti_join(
                df,
                Table(target.spark, f"{manifest_dir}/{attempt}").read(),
                ["folder_id"],
            )
    _materialize(folders, f"{manifest_dir}/after-{existing_count}")
    target.append(df.select(*(f"`{name}`" for name in target.schema.names)))


def records_table(
    spark: SparkSession, path: str, num_shards: int = HASH_SHARDS
) -> KeyedTable:
    """Return the records table, keyed by folder and repaired ID. Lineage columns are kept to order later merges."""
    schema = f"{SNAPSHOT_SCHEMA}, repaired boolean, file_seq bigint, file_id string, row_idx bigint"
    keys = reference_records.RECORD_KEY
    order = reference_records.ROW_ORDER
    return KeyedTable(
        spark,
        path,
        schema,
        keys=keys,
        newest_by=order,
        shard=hash_shard(keys, num_shards),
    )


def merge_records(records: DataFrame, table: KeyedTable) -> None:
    """Repair IDs and upsert sheet records, keeping the last row in file order regardless of arrival order."""
    flagged = records.withColumn("repaired", reference_records.has_invalid_id())
    table.merge(reference_records.repair_ids(flagged))
