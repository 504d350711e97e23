"""Test the plans that parse tracker JSON against plain Python reference implementations."""

from datetime import timedelta

import pytest

from tests import brute_force
from tests.brute_force import (
    select_fields,
    group_rows,
    get_latest_row,
    get_valid_polled_items,
    read_rows,
    status_changes,
)
from tests.support import assert_rows_equal, ts
from tidemark.plans import streams, tracker, work_items


@pytest.mark.parametrize(
    "plan",
    [
        tracker.tracker_item_rows,
        tracker.tracker_item_attributes,
        tracker.tracker_item_times,
    ],
)
def test_item_columns(spark, data_dir, plan):
    result = plan(spark, data_dir)
    assert_rows_equal(
        result, select_fields(get_valid_polled_items(data_dir), result.columns)
    )


def test_rejected_items(spark, data_dir):
    result = tracker.tracker_item_rejects(spark, data_dir)
    assert_rows_equal(
        result,
        select_fields(
            [row for row in brute_force.polled(data_dir) if row.reason], result.columns
        ),
    )


def test_poll_audit(spark, data_dir):
    expected = []
    for poll in read_rows(data_dir, "item_payloads"):
        envelope, elements = brute_force.envelope(poll.body)
        n_items = sum(isinstance(element, dict) for element in elements)
        expected.append(
            (
                poll.poll_id,
                poll.workspace_id,
                poll.captured_at,
                envelope,
                len(elements),
                n_items,
            )
        )
    assert_rows_equal(tracker.tracker_poll_audit(spark, data_dir), expected)


def test_modified_since(spark, data_dir):
    update_times = [
        row.updated_at for row in read_rows(data_dir, "item_history") if row.updated_at
    ]
    cursor = (
        max(update_times) - timedelta(seconds=1) if update_times else ts("2024-02-02")
    )
    result = tracker.tracker_modified_since(spark, data_dir)
    modified_items = [
        item for item in get_valid_polled_items(data_dir) if item.updated_at >= cursor
    ]
    assert_rows_equal(
        result,
        [(*row, cursor) for row in select_fields(modified_items, result.columns[:-1])],
    )


def test_cursor_gaps(spark, data_dir):
    stored = set(
        group_rows(
            [row for row in read_rows(data_dir, "item_history") if row.updated_at],
            "item_id",
            "updated_at",
        )
    )
    update_times = {updated_at for _, updated_at in stored}
    seen = set()
    expected = []
    for (captured_at,), items in sorted(
        group_rows(get_valid_polled_items(data_dir), "captured_at").items()
    ):
        new_keys = (
            set(group_rows(items, "workspace_id", "item_id", "updated_at")) - seen
        )
        if update_times:
            cursor = max(update_times) - timedelta(seconds=1)
            expected += [
                (*key, captured_at, cursor)
                for key in new_keys
                if key[1:] not in stored and key[2] < cursor
            ]
        seen |= new_keys
        update_times |= {item.updated_at for item in items}
    assert_rows_equal(tracker.tracker_cursor_gaps(spark, data_dir), expected)


def test_status_changes_against_history(spark, data_dir):
    result = work_items.work_item_status_changes(spark, data_dir)
    assert_rows_equal(
        result, select_fields(status_changes(data_dir, []), result.columns)
    )


def test_streaming_status_changes(spark, data_dir):
    result = streams.stream_status_changes(spark, data_dir)
    assert_rows_equal(
        result,
        select_fields(
            status_changes(data_dir, ["captured_at", "poll_id"]), result.columns
        ),
    )


def test_alert_messages(spark, data_dir):
    def format_status(item):
        if item.status == "Completed":
            return f"completed {'with' if item.rollout_flag == 'yes' else 'without'} rollout enabled"
        verb = {"In Progress": "moved to", "Rejected": "was"}.get(item.status, "is")
        return f"{verb} {item.status.lower().replace(' ', '-')}"

    alerts = [
        change
        for change in status_changes(data_dir, ["captured_at"])
        if change.alertable
    ]
    expected = []
    for poll, items in group_rows(
        alerts, "poll_id", "workspace_id", "captured_at"
    ).items():
        lines = [
            f"#### Work item status changes as of {poll[2]:%Y-%m-%d %H:%M:%S} UTC:"
        ]
        for number, item in enumerate(items, start=1):
            lines.append(
                f"{number}. Item <{item.item_url}|{item.item_name}> topic *{item.topic}* {format_status(item)}"
            )
        expected.append((*poll, len(items), "\n".join(lines) + "\n"))
    assert_rows_equal(work_items.work_item_alerts(spark, data_dir), expected)


def test_history_load(spark, data_dir):
    result = work_items.work_item_history_load(spark, data_dir)
    assert_rows_equal(
        result,
        select_fields(
            read_rows(data_dir, "item_history") + get_valid_polled_items(data_dir),
            result.columns,
        ),
    )


def test_state_upsert(spark, data_dir):
    order_by = (
        "updated_at",
        "captured_at",
        "status",
        "item_name",
        "topic",
        "rollout_flag",
        "item_url",
    )
    versions = group_rows(
        read_rows(data_dir, "item_history") + get_valid_polled_items(data_dir),
        "item_id",
    )
    result = work_items.work_item_state_upsert(spark, data_dir)
    assert_rows_equal(
        result,
        select_fields(
            [get_latest_row(rows, *order_by) for rows in versions.values()],
            result.columns,
        ),
    )
