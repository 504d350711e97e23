"""Tests for the hourly monitor and weekly digest jobs."""

from datetime import date

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    evaluate_column_function,
    make_df,
    ts,
)
from tidemark.jobs.hourly_monitor import (
    known_sources,
    read_queued_alerts,
    run_hourly_monitor,
)
from tidemark.jobs.weekly_digest import read_queued_emails, run_weekly_digest
from tidemark.operators.digest import week_subject

MONDAY = ts("2024-02-05 06:10")
TO = ["team@example.invalid"]
CC = ["leads@example.invalid"]


def test_monitor_checks_last_complete_hour_once(outbox):
    failed_event = {
        "event_id": 1,
        "source_id": 1,
        "status_code": 2,
        "created_at": ts("2024-02-01 09:59"),
    }
    for rows, minute in (
        ([failed_event], "04"),
        ([failed_event, {**failed_event, "source_id": 2}], "30"),
    ):
        run_at = ts(f"2024-02-01 12:{minute}+02:00")
        run_hourly_monitor(
            make_df("source_events", rows),
            outbox,
            "ops",
            source_ids=[1, 2],
            run_at=run_at,
        )
    assert_rows_equal(
        read_queued_alerts(outbox).select("source_id", "hour_start", "level"),
        [
            (1, ts("2024-02-01 09:00"), "critical"),
            (2, ts("2024-02-01 09:00"), "no_data"),
        ],
    )


def test_monitor_checks_known_sources_with_no_remaining_events(folder, outbox):
    for source_id, day in ((1, "01"), (2, "02")):
        events_df = make_df(
            "source_events",
            [{"source_id": source_id, "landed_at": ts(f"2024-02-{day}")}],
        )
        sources = known_sources(events_df, f"{folder}/sources")
    run_hourly_monitor(events_df, outbox, "ops", source_ids=sources, run_at=MONDAY)
    assert collect_sorted_column(read_queued_alerts(outbox), "source_id") == [1, 2]


def test_week_subject_at_month_boundaries():
    labels = {
        "2024-01-01": "week 1 of January 01.01.2024-05.01.2024",
        "2024-01-29": "week 5 of January / week 1 of February 29.01.2024-02.02.2024",
        "2024-02-26": "week 5 of February 26.02.2024-01.03.2024",
        "2024-03-04": "week 1 of March 04.03.2024-08.03.2024",
        "2024-09-30": "week 1 of October 30.09.2024-04.10.2024",
        "2024-10-07": "week 2 of October 07.10.2024-11.10.2024",
        "2024-12-30": "week 5 of December / week 1 of January 30.12.2024-03.01.2025",
    }
    subjects = evaluate_column_function(
        week_subject, map(date.fromisoformat, labels), "date"
    )
    assert subjects == [f"Work item digest {label}" for label in labels.values()]


def make_open_items(*names):
    return make_df(
        "digest_items", [{"item_name": name, "status": "backlog"} for name in names]
    )


def test_digest_is_queued_once_per_week_even_if_items_change(outbox):
    run_weekly_digest(make_open_items(), outbox, TO, CC, run_at=MONDAY)
    assert read_queued_emails(outbox).count() == 0
    for names, run_at in (("abc", MONDAY), ("abcde", ts("2024-02-11 23:00"))):
        run_weekly_digest(
            make_open_items(*names), outbox, TO, CC, run_at=run_at, items_per_mail=2
        )
    emails_df = read_queued_emails(outbox)
    assert_rows_equal(
        emails_df.select("mail_no", "n_items", "to_recipients", "cc_recipients"),
        [(1, 2, TO, CC), (2, 1, TO, CC)],
    )
    assert len(set(collect_sorted_column(emails_df, "message_id"))) == 2


def test_html_in_item_names_is_escaped_by_default(outbox):
    run_weekly_digest(make_open_items("<script>"), outbox, TO, run_at=MONDAY)
    assert "1. &lt;script&gt; " in read_queued_emails(outbox).first().body
