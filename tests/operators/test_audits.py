"""Tests for the audit and history operators, using inputs small enough to verify by hand."""

import json
from datetime import date

from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.operators import item_history, reference_records, status_changes
from tidemark.operators.payload_drift import detect_payload_drift

RECORD_SCHEMA = "folder_id string, record_id string, record_name string"


def day(day_of_month):
    return day_of_month and ts(f"2024-01-{day_of_month:02}")


def hour(time_of_day):
    return ts(f"2024-02-01 {time_of_day}")


def make_events(*rows):
    """Build an events DataFrame for source 1 from ``(status, created, landed)`` tuples."""
    event_rows = (
        {"status_code": code, "created_at": hour(created), "landed_at": hour(landed)}
        for code, created, landed in rows
    )
    return make_df(
        "source_events",
        [{"event_id": i, "source_id": 1, **row} for i, row in enumerate(event_rows)],
    )


def make_item_history(*rows):
    """Build an item history DataFrame from ``(item_id, status, day_of_month)`` tuples."""
    return make_df(
        "item_history",
        [
            {"item_id": item_id, "status": status, "updated_at": day(day_of_month)}
            for item_id, status, day_of_month in rows
        ],
    )


def test_stalled_items_exclude_terminal_statuses_case_insensitively():
    baseline_rows = [
        (1, "Ready", 1),
        (1, "completed", 2),
        (1, "REJECTED", 3),
        (1, "Draft", 4),
    ]
    intervals_df = item_history.build_status_intervals(
        make_item_history(
            *baseline_rows, (2, "Ready", 1), (3, "completed", 1), (4, "REJECTED", 1)
        )
    )
    assert_rows_equal(
        item_history.find_stalled_items(intervals_df, day(11)),
        [(2, "Ready", day(1), 240, 24)],
    )


def test_daily_counts_use_status_as_of_midnight():
    history_df = make_item_history(
        (1, "Ready", 1), (1, "Blocked", 3), (2, "Ready", 2), (2, "Blocked", 9)
    )
    counts_df = item_history.count_daily_statuses(
        history_df, date(2024, 1, 2), date(2024, 1, 3)
    ).drop("topic")
    expected = [(2, "Ready", 2), (3, "Ready", 1), (3, "Blocked", 1)]
    assert_rows_equal(
        counts_df,
        [(date(2024, 1, day_of_month), *rest) for day_of_month, *rest in expected],
    )


def test_shared_cursor_can_skip_version_from_another_workspace():
    schema = "workspace_id string, item_id long, updated_at timestamp_ntz, captured_at timestamp_ntz"
    items_df = make_df(
        schema, [("clock ahead", 1, day(9), day(1)), ("on time", 2, day(2), day(2))]
    )
    assert collect_sorted_column(
        status_changes.find_cursor_gaps(items_df, make_item_history()), "workspace_id"
    ) == ["on time"]
    assert (
        status_changes.find_cursor_gaps(
            items_df, make_item_history(), per_workspace=True
        ).count()
        == 0
    )


def test_snapshots_are_compared_as_multisets_per_id():
    before = [
        ("f", "same", None),
        ("f", "gone", "x"),
        ("f", "edited", "x"),
        ("f", "doubled", "x"),
    ]
    after = [
        ("f", "same", None),
        ("f", "new", "x"),
        ("f", "edited", "X"),
        ("f", "doubled", "x"),
        ("f", "doubled", "x"),
    ]
    snapshot_dfs = (make_df(RECORD_SCHEMA, rows) for rows in (before, after))
    assert_rows_equal(
        reference_records.diff_snapshots(
            *snapshot_dfs, ["record_id", "record_name"]
        ).drop("folder_id"),
        [
            ("gone", "removed", 1, 0),
            ("new", "added", 0, 1),
            ("edited", "changed", 1, 1),
            ("doubled", "changed", 1, 2),
        ],
    )


def test_detects_collision_between_repaired_and_existing_ids():
    schema = f"{RECORD_SCHEMA}, category string, actuality string, file_seq long, file_id string, row_idx long"
    rows = [("a_b", "other", None), ("7", " a ", "b"), ("8", "c", "d")]
    records_df = make_df(
        schema,
        [("f", *row, None, 1, "file", row_idx) for row_idx, row in enumerate(rows)],
    )
    assert_rows_equal(
        reference_records.find_id_collisions(records_df), [("f", "a_b", 2, 1)]
    )


def test_reappearing_version_starts_new_validity_period():
    rows = [
        ("a", None, 1),
        ("a", None, 5),
        ("a", None, 5),
        ("a", "x", 6),
        ("b", "y", 7),
        ("a", None, 8),
    ]
    snapshots_df = make_df(
        f"{RECORD_SCHEMA}, snapshot_dt timestamp_ntz",
        [("f", *row, day(n)) for *row, n in rows],
    )
    assert_rows_equal(
        reference_records.build_validity_periods(
            snapshots_df, ["record_id", "record_name"]
        ).drop("folder_id"),
        [
            ("a", None, day(1), day(6), 2, "changed"),
            ("a", "x", day(6), day(7), 1, "removed"),
            ("b", "y", day(7), day(8), 1, "removed"),
            ("a", None, day(8), None, 1, None),
        ],
    )


def test_payload_drift_distinguishes_new_paths_from_new_types():
    first_payload = [
        {"requested_id": "k", "a": [1, 2]},
        {"requested_id": "k"},
        "no answer",
    ]
    body_by_day = {
        1: json.dumps(first_payload),
        2: '[{"requested_id":"k","a":null,"a":[true],"\\u007e/":{}}]',
    }
    requests_df = make_df(
        "lookup_requests",
        [
            {"run_at": day(n), "statuses": [200], "body": body_by_day[n]}
            for n in body_by_day
        ],
    )
    assert_rows_equal(
        detect_payload_drift(requests_df),
        [
            (day(1), "/requested_id", "string", 2, 2, "new_path"),
            (day(1), "/a", "array", 1, 2, "new_path"),
            (day(1), "/a/*", "number", 1, 2, "new_path"),
            (day(2), "/requested_id", "string", 1, 1, None),
            (day(2), "/a", "array", 1, 1, None),
            (day(2), "/a", "null", 1, 1, "new_type"),
            (day(2), "/a/*", "boolean", 1, 1, "new_type"),
            (day(2), "/~0~1", "object", 1, 1, "new_path"),
        ],
    )
