"""Test which messages the outbox enqueues and which it skips."""

import pytest

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    make_df,
    recorded_scans,
    ts,
)

NOON = ts("2024-02-05 12:00")
EVENING = ts("2024-02-05 18:00")


def post(outbox, messages, channels, kind="alert", created_at=NOON):
    df = make_df("a string, b string, body string", messages)
    outbox.post_chat(
        df, kind=kind, about=["a", "b"], channels=channels, created_at=created_at
    )


def test_stored_messages_are_not_duplicated_or_updated(outbox):
    post(outbox, [("x", None, "first")], "ops")
    post(
        outbox,
        [("x", None, "reworded"), (None, "x", "other")],
        ["ops", "ops", "owners"],
        created_at=EVENING,
    )
    assert_rows_equal(
        outbox.read("alert").select("channel_id", "body", "created_at"),
        [
            ("ops", "first", NOON),
            ("ops", "other", EVENING),
            ("owners", "reworded", EVENING),
            ("owners", "other", EVENING),
        ],
    )


def test_empty_channels_and_bodies_are_skipped(outbox):
    post(outbox, [("x", "y", "text")], "")
    post(outbox, [("x", "y", ""), ("x", "z", None)], "ops")
    assert outbox.read().count() == 0


def test_messages_are_not_deduplicated_across_kinds(outbox):
    for kind in ("alert", "report"):
        post(outbox, [("x", "y", "text")], "ops", kind)
    assert len(set(collect_sorted_column(outbox.read(), "message_id"))) == 2


@pytest.mark.parametrize("to", [[], "team@example.invalid"])
def test_mail_requires_non_empty_recipient_list(outbox, to):
    with pytest.raises(ValueError, match="recipients"):
        outbox.post_mail(
            make_df("a int, body string", []),
            kind="mail",
            about=["a"],
            to=to,
            created_at=NOON,
        )


def test_post_scans_only_matching_day_partitions(outbox):
    for days in ([1, 2, 3], [3, 4]):
        df = make_df(
            "time timestamp_ntz, body string",
            [(ts(f"2024-02-0{day}"), "text") for day in days],
        )
        with recorded_scans() as scanned_paths:
            outbox.post_chat(
                df,
                kind="alert",
                about=["time"],
                day="time",
                channels="ops",
                created_at=NOON,
            )
    assert len([path for path in scanned_paths if path.startswith(outbox.path)]) == 1
    assert outbox.read().count() == 4
