"""Test late-data cutoffs, clock skew, state eviction and micro-batch replay."""

from functools import partial

import pytest

from tests.jobs.test_work_items import make_poll
from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    make_df,
    stop_before,
    ts,
)
from tidemark.jobs.work_items import state_table
from tidemark.scratch import get_checkpoint_dir
from tidemark.sources.datasets import SCHEMAS
from tidemark.sources.files import find
from tidemark.streaming import entities, events, work_items
from tidemark.streaming.replay import replay
from tidemark.streaming.runner import read_landing_stream, start


@pytest.fixture
def deliver(spark, folder, set_conf):
    """Provide a helper that writes rows to the landing folder, runs a job on them and returns its state row count."""
    set_conf({"spark.sql.shuffle.partitions": "2"})

    def run(job, table, rows):
        make_df(table, rows).write.mode("append").parquet(f"{folder}/landing")
        query = job(
            read_landing_stream(spark, f"{folder}/landing", SCHEMAS[table]),
            checkpoint=f"{folder}/progress",
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    return run


def make_event(event_id, event_time, landing_time):
    event_at = ts(f"2024-03-10 {event_time}")
    landed_at = ts(f"2024-03-10 {landing_time}")
    return (event_id, 1, None, None, None, None, 1, event_at, event_at, landed_at)


def test_replay_delivers_all_rows_in_order_across_restarts(folder):
    events_df = make_df(
        "source_events",
        [make_event(n, "01:00", f"0{n // 2}:00") for n in reversed(range(12))],
    )
    batches = {}

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: batches.update({batch_id: df.collect()})
        )
        return start(writer, f"{folder}/progress")

    replay(events_df, "landed_at", start_query)
    assert_rows_equal([row for batch in batches.values() for row in batch], events_df)
    assert {
        batch_id: sorted(row.event_id for row in batch)
        for batch_id, batch in batches.items()
    } == {
        0: [0, 1, 2, 3],
        1: [4, 5, 6, 7],
        2: [8, 9, 10, 11],
    }


def test_restart_without_new_input_appends_nothing(spark, folder):
    make_df("source_events", [make_event(1, "01:00", "01:00")] * 2).write.parquet(
        f"{folder}/landing"
    )
    dimensions = make_df("dim_source", [(1, "Shop")]), make_df("dim_category", [])
    for _ in range(2):
        stream_df = read_landing_stream(
            spark, f"{folder}/landing", SCHEMAS["source_events"], files_per_batch=1
        )
        query = events.start_unified_records(
            stream_df, *dimensions, f"{folder}/out", f"{folder}/progress"
        )
        query.awaitTermination()
    assert collect_sorted_column(
        spark.read.parquet(f"{folder}/out"), "source_name"
    ) == ["Shop", "Shop"]


def test_hourly_windows_close_by_landing_time_only(spark, folder, deliver):
    metrics = events.get_metrics_table(spark, f"{folder}/metrics")
    ingest = partial(
        deliver, partial(events.start_hourly_metrics, metrics=metrics), "source_events"
    )
    ingest(
        [
            make_event(1, "02:30", "02:31"),
            make_event(2, "20:00", "02:40"),
            make_event(3, "02:59", "03:04"),
        ]
    )
    ingest(
        [
            make_event(1, "02:30", "03:04"),
            make_event(4, "02:10", "03:04"),
            make_event(5, "02:10", "03:04:00.000001"),
        ]
    )
    n_state_rows = ingest([make_event(2, "20:00", "09:00")])
    assert_rows_equal(
        metrics.read().select("hour_start", "cnt_total", "cnt_success"),
        [(ts("2024-03-10 02:00"), 3, 4), (ts("2024-03-10 20:00"), 1, 2)],
    )
    assert n_state_rows == len(["the open hour", "its one event"])


def test_dedup_state_is_retained_exactly_for_allowed_lateness(spark, folder, deliver):
    ingest = partial(
        deliver,
        partial(events.start_replay_dedup, versions_path=f"{folder}/out"),
        "source_events",
    )
    ingest(
        [
            make_event(1, "01:00", "01:00"),
            make_event(2, "20:00", "01:30"),
            make_event(3, "03:00", "03:00"),
        ]
    )
    ingest(
        [
            make_event(1, "01:00", "03:00"),
            make_event(4, "01:00", "03:00"),
            make_event(5, "01:00", "03:00:00.000001"),
        ]
    )
    n_state_rows = ingest(
        [
            make_event(2, "20:00", "09:00"),
            make_event(1, "09:00", "09:00"),
            make_event(1, "09:00:00.5", "09:01"),
        ]
    )
    assert collect_sorted_column(spark.read.parquet(f"{folder}/out"), "event_id") == [
        1,
        1,
        1,
        2,
        3,
        4,
    ]
    assert n_state_rows == 3


@pytest.mark.parametrize("stopped_step", ["append", "merge"])
def test_replayed_micro_batch_emits_transitions_exactly_once(
    spark, folder, deliver, stopped_step
):
    state = state_table(spark, f"{folder}/state")
    transitions = work_items.get_transitions_table(spark, f"{folder}/out")
    job = partial(work_items.start_status_changes, state=state, transitions=transitions)
    with stop_before(transitions if stopped_step == "append" else state, stopped_step):
        deliver(
            job,
            "item_payloads",
            [make_poll(1, "Ready", 10), make_poll(2, "Blocked", 5)],
        )
    deliver(
        job, "item_payloads", [make_poll(3, "Ready", 11), make_poll(4, "Completed", 12)]
    )
    assert_rows_equal(
        transitions.read().select("poll_id", "status_old", "status_new"),
        [(1, None, "Ready"), (2, "Ready", "Blocked"), (4, "Ready", "Completed")],
    )


def test_outage_flag_is_cleared_by_later_successes(spark, folder, deliver):
    status_table = entities.get_lookup_status_table(spark, f"{folder}/status")
    scratch_before = find(spark, get_checkpoint_dir(spark), "{spool,scope}-*")
    for statuses, is_outage in (([500], True), ([200] * 6, False)):
        requests = [
            {"run_at": ts("2024-02-04"), "statuses": [code]} for code in statuses
        ]
        n_state_rows = deliver(
            partial(entities.start_lookup_outages, status=status_table),
            "lookup_requests",
            requests,
        )
        assert (collect_sorted_column(status_table.read(), "outage"), n_state_rows) == (
            [is_outage],
            0,
        )
    assert find(spark, get_checkpoint_dir(spark), "{spool,scope}-*") == scratch_before
