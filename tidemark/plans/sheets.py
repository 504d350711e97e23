"""Spreadsheet plans: header parsing, validation, loading and reports on the loaded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tidemark.functions.times import at
from tidemark.jobs import reference_load
from tidemark.jobs.quality_report import find_issues, publish_quality_report
from tidemark.operators import reference_records
from tidemark.operators.sheets import (
    RECORD_COLUMNS,
    Worksheets,
    suggest_header_fixes,
    filter_spreadsheets,
)
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path, materialize_to_parquet
from tidemark.sources.datasets import read_table


def _read_sheets(spark: SparkSession, data_dir: str) -> Worksheets:
    files = filter_spreadsheets(read_table(spark, data_dir, "sheet_files"))
    return Worksheets(files, read_table(spark, data_dir, "sheet_rows"))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_sheets(spark, data_dir).records(sample.SHEET_LOAD)


def sheet_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cell positions to column names for each spreadsheet."""
    return _read_sheets(spark, data_dir).header_map()


def sheet_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spreadsheet's validation result (accepted, warning or rejected) and the reason."""
    issue_columns = [
        array_join(name, ",").alias(name)
        for name in ("duplicates", "unexpected", "missing")
    ]
    validation_df = _read_sheets(spark, data_dir).verdicts()
    return validation_df.select(
        "file_id", "folder_id", "file_name", "verdict", "reason", *issue_columns
    )


def sheet_header_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for headers that cause spreadsheets to be rejected."""
    return suggest_header_fixes(_read_sheets(spark, data_dir).verdicts())


def sheet_conformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all valid spreadsheets, conformed to the standard schema but not yet deduplicated."""
    return _read_records(spark, data_dir).drop("file_seq")


def reference_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Monday's load for all folders and return the snapshot."""
    files, rows = (
        read_table(spark, data_dir, name) for name in ("sheet_files", "sheet_rows")
    )
    output_dir = new_scratch_path(spark, "reference-load")
    target = reference_load.snapshot_table(spark, f"{output_dir}/snapshot")
    reference_load.run_reference_load(
        files, rows, target, f"{output_dir}/issues", sample.SHEET_LOAD
    )
    return target.read()


def reference_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish data quality reports for folders with a rejected file and return the overview."""
    sheets = _read_sheets(spark, data_dir)
    validation_df = materialize_to_parquet(sheets.verdicts())
    issues = find_issues(
        validation_df, sheets.records(sample.SHEET_LOAD, validation_df)
    )
    report_dir = new_scratch_path(spark, "quality-report")
    outbox = sample.create_outbox(spark)
    return publish_quality_report(
        issues, report_dir, outbox, sample.CHANNEL, sample.SHEET_LOAD
    ).overview()


def reference_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with duplicate IDs within a folder, flagging which is kept and whether the others differ."""
    sheets = _read_sheets(spark, data_dir)
    records = sheets.records(
        sample.SHEET_LOAD, materialize_to_parquet(sheets.verdicts())
    )
    return reference_records.with_dedup_flags(
        materialize_to_parquet(reference_records.find_duplicate_records(records))
    ).select(
        "folder_id",
        "file_id",
        "row_idx",
        "record_id",
        "record_name",
        "n_copies",
        "kept",
        "differs",
    )


def reference_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repaired IDs that are duplicated in the snapshot and would cause join fan-out."""
    return reference_records.find_id_collisions(_read_records(spark, data_dir))


def reference_records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records from files added before Sunday's load, then the rest, and return one row per key."""
    sheets = _read_sheets(spark, data_dir)
    records = materialize_to_parquet(sheets.records(sample.SHEET_LOAD))
    table = reference_load.records_table(
        spark, new_scratch_path(spark, "reference-records")
    )
    in_previous_load = col("added_at") < at(sample.PREVIOUS_SHEET_LOAD)
    for files in (
        sheets.files.filter(in_previous_load),
        sheets.files.filter(~in_previous_load),
    ):
        reference_load.merge_records(records.join(files, "file_id", "left_semi"), table)
    return table.read().select("folder_id", *RECORD_COLUMNS, "source_file", "repaired")


def reference_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between Sunday's and Monday's snapshots."""
    sheets = _read_sheets(spark, data_dir)
    validation_df = materialize_to_parquet(sheets.verdicts())
    previous_files = validation_df.filter(
        col("added_at") < at(sample.PREVIOUS_SHEET_LOAD)
    )
    return reference_records.diff_snapshots(
        before=reference_records.build_snapshot(
            sheets.records(sample.PREVIOUS_SHEET_LOAD, previous_files)
        ),
        after=reference_records.build_snapshot(
            sheets.records(sample.SHEET_LOAD, validation_df)
        ),
    )


def reference_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity periods (SCD Type 2) for each record version in the stored daily snapshots."""
    return reference_records.build_validity_periods(
        read_table(spark, data_dir, "reference_snapshots")
    )


def reference_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality, padding and length for each standard column per folder."""
    return reference_records.profile_columns(_read_records(spark, data_dir))


def reference_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the snapshot's amounts by folder, quarter and currency."""
    return reference_records.compute_quarterly_totals(
        reference_records.build_snapshot(_read_records(spark, data_dir))
    )
