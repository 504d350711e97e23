"""Tests for message delivery with send failures and interrupted runs. All messages are synthetic."""

import os

import pytest

from tests.support import assert_rows_equal, collect_sorted_column, make_df, ts
from tidemark.jobs.delivery import DeliveryLog

RUN_TIMES = [ts(f"2024-02-05 0{hour}:00") for hour in range(4)]


def chat(message_id, body="text", **columns):
    return {
        "message_id": message_id,
        "channel_id": "ops",
        "body": body,
        "created_at": RUN_TIMES[0],
        **columns,
    }


def test_pending_messages_are_attempted_once_per_run(spark, folder, tmp_path):
    def fake_send(message):
        with (tmp_path / "sent").open("a") as send_log:
            send_log.write(f"{message.message_id}\n")
        return {"text": 204, "second time": [500, 200][message.attempt - 1]}[
            message.body
        ]

    email = chat(
        2, "second time", channel_id="", to_recipients=[None, "team@example.invalid"]
    )
    rows = [
        chat(1),
        chat(1),
        email,
        chat(3, "?"),
        chat(4, ""),
        chat(5, channel_id=None),
        chat(6, created_at=RUN_TIMES[3]),
    ]
    messages_df = make_df("outbox_messages", rows)
    for run_at in (RUN_TIMES[0], *RUN_TIMES[:3]):
        DeliveryLog(spark, folder).run(messages_df, fake_send, run_at, connections=2)
    assert_rows_equal(
        DeliveryLog(spark, folder).states(messages_df),
        [
            (1, "chat", "delivered", 1, RUN_TIMES[0]),
            (2, "mail", "delivered", 2, RUN_TIMES[1]),
            (3, "chat", "failed", 2, None),
            (4, "chat", "skipped", 0, None),
            (5, None, "skipped", 0, None),
            (6, "chat", "queued", 0, None),
        ],
    )
    assert sorted((tmp_path / "sent").read_text().split()) == ["1", "2", "2", "3", "3"]


@pytest.mark.parametrize(("is_killed", "n_in_doubt"), [(False, 1), (True, 3)])
def test_interrupted_run_delivers_at_most_once(
    spark, folder, tmp_path, is_killed, n_in_doubt
):
    def fake_send(message):
        with (tmp_path / "sent").open("a") as send_log:
            send_log.write(f"{message.message_id}\n")
        if len((tmp_path / "sent").read_text().split()) == 5:
            if is_killed:
                os._exit(1)
            raise KeyboardInterrupt
        return 200

    messages_df = make_df("outbox_messages", map(chat, range(9)))
    delivery_log = DeliveryLog(spark, folder, messages_per_portion=3)
    with pytest.raises(Exception, match="KeyboardInterrupt|exited unexpectedly"):
        delivery_log.run(messages_df, fake_send, RUN_TIMES[0], connections=1)
    delivery_log.run(messages_df, fake_send, RUN_TIMES[0], connections=1)
    sent_ids = (tmp_path / "sent").read_text().split()
    assert len(sent_ids) == len(set(sent_ids))
    assert (
        collect_sorted_column(delivery_log.states(messages_df), "state")
        == ["delivered"] * (9 - n_in_doubt) + ["in_doubt"] * n_in_doubt
    )
