"""Tests for the watermark check, the lookback window, and backfill parity with individual runs."""

from datetime import timedelta
from unittest.mock import patch

import pytest

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    make_df,
    stop_before,
    ts,
)
from tidemark.jobs import staged_load
from tidemark.jobs.compaction import compact_history
from tidemark.jobs.staged_load import (
    history_table,
    run_backfill,
    run_staged_load,
    watermark_table,
)
from tidemark.plans.events import LoadStopped, stop_after
from tidemark.sources import files
from tidemark.sources.tables import BatchTable


def today(clock):
    return clock and ts(f"2024-02-01 {clock}")


def make_inputs(*event_times):
    """Build input tables with one event per (updated_at, landed_at) pair. Each event matches two dim_source rows."""
    events = [
        {
            "event_id": event_id,
            "source_id": 1,
            "updated_at": today(updated_at),
            "landed_at": today(landed_at),
        }
        for event_id, (updated_at, landed_at) in enumerate(event_times)
    ]
    return {
        "source_events": make_df("source_events", events),
        "dim_source": make_df("dim_source", [(1, "a"), (1, "b")]),
        "dim_category": make_df("dim_category", []),
    }


def test_lookback_window_includes_lower_bound_and_future_updates(spark, folder):
    tables = make_inputs(
        ("08:25", "09:00"),
        ("08:24:59", "09:00"),
        ("23:00", "10:25"),
        ("10:00", "10:26"),
        (None, "09:00"),
    )
    report = run_staged_load(tables, folder, today("10:25"))
    assert report == staged_load.LoadReport(
        True, {"stage_1": 2, "stage_2": 4, "stage_3": 4}
    )
    assert collect_sorted_column(history_table(spark, folder).read(), "event_id") == [
        0,
        0,
        2,
        2,
    ]
    assert_rows_equal(
        watermark_table(spark, folder).read(),
        [("source_events", 4, None, today("23:00"), today("10:25"))],
    )


def test_load_is_skipped_without_updates_newer_than_watermark(spark, folder):
    tables = make_inputs((None, "08:00"), ("09:00", "09:00"), ("09:00", "10:00"))
    reports = [
        run_staged_load(tables, folder, today(run_time))
        for run_time in ("08:25", "09:25", "10:25")
    ]
    assert [report.loaded for report in reports] == [False, True, False]


def test_missing_sql_file_fails_before_loading(tmp_path):
    with pytest.raises(FileNotFoundError):
        staged_load.sql_stages(
            [*staged_load.STANDARD_SQL_FILES, ("extra", tmp_path / "missing.sql")]
        )


def test_backfill_matches_sequential_runs_and_is_idempotent(spark, folder):
    tables = make_inputs(
        ("08:00", "08:10"),
        ("07:50", "09:00"),
        ("10:00", "10:25"),
        ("06:00", "10:00"),
        ("12:00", "11:00"),
    )
    lookback = timedelta(hours=3)
    sequential_dir = f"{folder}/single"
    backfill_dir = f"{folder}/whole"
    for hour in ("08", "09", "10", "11"):
        run_staged_load(
            tables,
            sequential_dir,
            today(f"{hour}:25"),
            lookback=lookback,
            stages=staged_load.sql_stages(),
        )

    with pytest.raises(LoadStopped):
        run_staged_load(
            tables,
            backfill_dir,
            today("08:25"),
            lookback=lookback,
            after_stage=stop_after("stage_3"),
        )
    for end_time in ("10:25", "11:25", "11:25"):
        run_backfill(
            tables, backfill_dir, today("08:25"), today(end_time), lookback=lookback
        )

    for get_table in (history_table, watermark_table):
        assert_rows_equal(
            get_table(spark, backfill_dir).read(),
            get_table(spark, sequential_dir).read(),
        )
    assert collect_sorted_column(
        watermark_table(spark, backfill_dir).read(), "loaded_at"
    ) == list(map(today, ["08:25", "10:25", "11:25"]))


def test_catch_up_adds_each_missed_version_once(folder):
    tables = make_inputs(("10:00", "10:00"), ("05:00", "10:10"), (None, "10:20"))
    run_staged_load(tables, folder, today("10:25"))
    added_ids = [
        collect_sorted_column(
            staged_load.run_catch_up(tables, folder, today("11:00")), "event_id"
        )
        for _ in range(2)
    ]
    assert added_ids == [[1, 1, 2, 2], []]


def test_catch_up_skips_rows_covered_by_next_load(folder):
    tables = make_inputs(("09:25", "10:40"), ("09:24:59", "10:40"))
    assert collect_sorted_column(
        staged_load.run_catch_up(tables, folder, today("11:20")), "event_id"
    ) == [1, 1]


def test_backfill_fills_gaps_before_and_between_existing_loads_once(spark, folder):
    tables = make_inputs(
        *((f"{hour}:00", f"{hour}:00") for hour in (10, 11, 12, 13, 14))
    )
    for run_time in ("12:25", "14:25"):
        with patch.object(
            BatchTable, "_scan", autospec=True, side_effect=BatchTable._scan
        ) as scan_spy:
            report = run_staged_load(tables, folder, today(run_time))
    assert report.row_counts["stage_3"] == 8
    assert [call.args[0].path for call in scan_spy.call_args_list].count(
        f"{folder}/stage_3"
    ) == len(["the new batch"])

    for _ in range(2):
        run_backfill(tables, folder, today("10:25"), today("14:25"))
    load_counts_df = (
        history_table(spark, folder).read().groupBy("snapshot_loaded_at").count()
    )
    assert_rows_equal(
        load_counts_df,
        [(today("10:25"), 2), *((today(f"{hour}:25"), 4) for hour in (11, 12, 13, 14))],
    )
    assert collect_sorted_column(
        watermark_table(spark, folder).read(), "row_count"
    ) == [1, 2, 3, 4, 5]


def test_interrupted_compaction_does_not_double_count_rows(spark, folder):
    history = history_table(spark, folder)

    def append_snapshots(*load_times):
        rows = [
            {"metric_value": float("nan"), "snapshot_loaded_at": today(load_time)}
            for load_time in load_times
        ]
        history.append(make_df(history.schema.toDDL(), rows))

    append_snapshots("10:25", "10:25", "11:25")
    with stop_before(files, "write_file"):
        compact_history(history, f"{folder}/compacted")
    append_snapshots("11:25", "09:25")
    compacted_df = compact_history(history, f"{folder}/compacted")
    assert_rows_equal(
        [row[-4:] for row in compacted_df.collect()],
        [(today("09:25"), today("11:25"), 3, 5)],
    )
