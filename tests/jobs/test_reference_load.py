"""Tests for the spreadsheet reference load and its data quality report."""

import pytest

from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.jobs.quality_report import Issues, publish_quality_report
from tidemark.jobs.reference_load import run_reference_load, snapshot_table
from tidemark.sources.tables import BatchTable

MONDAY = ts("2024-02-05 08:30")
TUESDAY = ts("2024-02-06 08:30")
NARROW_SCHEMA = "folder_id string, record_id string, record_name string, size int, snapshot_dt timestamp_ntz"


def make_sheet_tables(*folders_and_grids):
    files, rows = [], []
    for index, (folder_id, grid) in enumerate(folders_and_grids):
        files.append(
            (
                f"f{index}",
                f"list {index}",
                index,
                ["Data"],
                folder_id,
                "spreadsheet",
                False,
                MONDAY,
            )
        )
        rows += [(f"f{index}", "Data", *row) for row in enumerate(grid)]
    return make_df("sheet_files", files), make_df("sheet_rows", rows)


def test_load_conforms_to_target_schema_and_appends_one_snapshot_per_run(spark, folder):
    BatchTable(spark, f"{folder}/snapshot", NARROW_SCHEMA).create()
    target = snapshot_table(spark, f"{folder}/snapshot")
    tables = make_sheet_tables(
        ("good", [["size", "Name", "ID"], ["1", "old", "a_1"], ["2", "new", "a_1"]]),
        ("flawed", [["Name", "Region"], ["b", "north"]]),
        ("other", [["Name"], ["c"]]),
    )
    for run_at in (MONDAY, MONDAY, TUESDAY):
        result = run_reference_load(
            *tables,
            target,
            f"{folder}/issues",
            run_at,
            folders=["good", "flawed", "absent"],
        )
    assert_rows_equal(
        target.read(),
        [("good", "a_1", "new", 2, MONDAY), ("good", "a_1", "new", 2, TUESDAY)],
    )
    assert collect_sorted_column(result.failed_folders, "folder_id") == [
        "absent",
        "flawed",
    ]
    assert_rows_equal(
        result.issues.bad_files.select("file_id", "unexpected"), [("f1", ["region"])]
    )
    assert collect_sorted_column(result.issues.duplicates, "size") == ["1", "2"]


@pytest.mark.parametrize(
    ("switches", "reported"),
    [
        ({}, ["rejects"]),
        ({"report_bad_files": False}, []),
        (
            {"report_warning_files": True, "report_duplicates": True},
            ["rejects", "repeats", "warnings"],
        ),
    ],
)
def test_report_flags_filter_folders_but_not_sections(
    folder, outbox, switches, reported
):
    def make_section(*folder_ids):
        return make_df("folder_id string", [(folder_id,) for folder_id in folder_ids])

    issues = Issues(
        make_section("rejects"),
        make_section("rejects", "warnings"),
        make_section("rejects", "repeats"),
    )
    for _ in range(2):
        report = publish_quality_report(
            issues, f"{folder}/report", outbox, "ops", MONDAY, **switches
        )
    for name, section_df in report.sections().items():
        expected = [
            folder_id
            for folder_id in collect_sorted_column(issues.sections()[name], "folder_id")
            if folder_id in reported
        ]
        assert collect_sorted_column(section_df, "folder_id") == expected
    messages_df = outbox.read(labels="folder_id string")
    assert collect_sorted_column(messages_df, "folder_id") == reported
    assert all(
        uri.startswith(f"{folder}/report/")
        for uri in collect_sorted_column(messages_df, "attachment_uri")
    )
