"""Tests for poll ingestion and status change alerts, including recovery from interrupted runs."""

import json

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    make_df,
    recorded_scans,
    stop_before,
    ts,
)
from tidemark.jobs.work_items import (
    StatusHistory,
    read_queued_messages,
    run_status_alerts,
)

RUN_AT = ts("2024-02-03")


def make_poll(poll_id, status, updated_day):
    """Build a poll row whose payload contains item 1 and an item with no ID."""
    item = {
        "id": 1,
        "updated_at": f"2024-01-{updated_day:02}",
        "attributes": {"status": status},
    }
    return (poll_id, "ws", ts(f"2024-01-20 {poll_id:02}:00"), json.dumps([item, {}]))


def test_failure_between_outbox_and_history_writes_creates_no_duplicates(
    spark, folder, outbox
):
    polls = [
        make_poll(1, "Ready", 10),
        make_poll(2, "Blocked", 5),
        make_poll(3, "Ready", 11),
        make_poll(4, "Completed", 12),
    ]
    interrupted_history = StatusHistory(spark, f"{folder}/history")
    with stop_before(interrupted_history.versions, "append"):
        run_status_alerts(
            make_df("item_payloads", polls[:2]),
            interrupted_history,
            outbox,
            "ops",
            RUN_AT,
        )

    history = StatusHistory(spark, interrupted_history.folder)
    for landed_polls in (polls[:2], polls, polls):
        cursor = run_status_alerts(
            make_df("item_payloads", landed_polls), history, outbox, "ops", RUN_AT
        )
    assert collect_sorted_column(read_queued_messages(outbox), "poll_id") == [1, 2, 4]
    assert collect_sorted_column(history.versions.read(), "status") == [
        "Blocked",
        "Completed",
        "Ready",
        "Ready",
    ]
    assert_rows_equal(
        history.quarantine.read().select("poll_id", "reason"),
        [(poll_id, "no_id") for poll_id in (1, 2, 3, 4)],
    )
    assert cursor == ts("2024-01-11 23:59:59")


def test_polls_are_loaded_without_alert_channel(spark, folder, outbox):
    history = StatusHistory(spark, f"{folder}/history")
    assert history.cursor(RUN_AT) == ts("2024-02-02")
    run_status_alerts(
        make_df("item_payloads", [make_poll(1, "Ready", 10)]),
        history,
        outbox,
        "",
        RUN_AT,
    )
    assert (outbox.read().count(), history.versions.read().count()) == (0, 1)


def test_out_of_order_polls_are_loaded_exactly_once(spark, folder):
    history = StatusHistory(spark, folder)
    polls = [make_poll(poll_id, "Ready", poll_id) for poll_id in (1, 2, 3)]
    for landed_polls in (polls[1:2], polls):
        history.load(make_df("item_payloads", landed_polls))
    batches = history.versions.batches()
    history.load(make_df("item_payloads", polls))
    assert (history.versions.read().count(), history.versions.batches()) == (3, batches)


def test_incremental_run_does_not_scan_stored_versions(spark, folder, outbox):
    polls = [
        make_poll(1, "Ready", 10),
        make_poll(2, "Ready", 11),
        make_poll(3, "Blocked", 12),
    ]
    for landed_polls in (polls[:1], polls):
        with recorded_scans() as scanned_paths:
            history = StatusHistory(spark, f"{folder}/history")
            cursor = run_status_alerts(
                make_df("item_payloads", landed_polls), history, outbox, "ops", RUN_AT
            )
    assert not any(path.startswith(history.versions.path) for path in scanned_paths)
    assert (collect_sorted_column(read_queued_messages(outbox), "poll_id"), cursor) == (
        [1, 3],
        ts("2024-01-11 23:59:59"),
    )
