"""Test plans with partly unspecified output: message IDs, load times, which duplicate is kept, and estimates."""

import json
from collections import Counter
from datetime import timedelta

from tests.brute_force import select_fields, group_rows, read_rows
from tests.support import assert_matches_sql, assert_rows_equal, records, run_sql, ts
from tidemark.functions.times import utc_now
from tidemark.plans import exports, monitoring, monitoring_sql, streams


def test_outbox_keeps_first_alert_per_channel_source_and_hour(spark, data_dir):
    expected = {}
    for run_at in (ts("2024-01-30 12:04"), ts("2024-02-05 00:04")):
        landed_subquery = f"(FROM source_events WHERE landed_at <= '{run_at}')"
        _, levels = run_sql(
            data_dir,
            monitoring_sql.HOURLY_ALERT_LEVELS.replace(
                "source_events", landed_subquery
            ),
        )
        for source_id, hour_start, *_, level in levels:
            if level != "ok" and hour_start + timedelta(hours=1) <= run_at:
                for channel in ("ops", "owners"):
                    expected.setdefault(
                        (channel, source_id, hour_start), (level, run_at)
                    )

    messages = monitoring.alert_outbox_append(spark, data_dir).collect()
    actual = select_fields(
        messages, ["channel_id", "source_id", "hour_start", "level", "created_at"]
    )
    assert_rows_equal(actual, [key + value for key, value in expected.items()])
    assert len({message.message_id for message in messages} - {None}) == len(messages)
    assert all(message.kind == "hourly_alert" and message.body for message in messages)


def test_streaming_history_contains_each_row_exactly_once(spark, data_dir):
    started_at = utc_now() - timedelta(seconds=1)
    history_df = streams.stream_unified_records(spark, data_dir)
    actual_df = history_df.drop("snapshot_loaded_at")
    join_sql = "source_events LEFT JOIN dim_source USING (source_id) LEFT JOIN dim_category USING (category_id)"
    assert_matches_sql(
        actual_df, data_dir, f"SELECT {', '.join(actual_df.columns)} FROM {join_sql}"
    )
    load_times = history_df.select("snapshot_loaded_at").distinct().collect()
    assert all(started_at <= loaded_at <= utc_now() for (loaded_at,) in load_times)


def test_streaming_dedup_emits_each_version_once(spark, data_dir):
    result = streams.stream_replay_dedup(spark, data_dir)
    condition = "event_id IS NOT NULL AND landed_at <= updated_at + INTERVAL 2 HOUR"
    _, eligible = run_sql(
        data_dir, f"SELECT * EXCLUDE (landed_at) FROM source_events WHERE {condition}"
    )
    emitted = result.collect()
    assert_rows_equal(
        select_fields(emitted, ["event_id", "updated_at"]),
        {(row[0], row[-1]) for row in eligible},
    )
    assert {repr(tuple(row)) for row in emitted} <= set(map(repr, eligible))


def test_json_export_round_trips_records(spark, data_dir):
    expected = records(data_dir, "item_history")
    for record in expected:
        for column in ("updated_at", "captured_at"):
            record[column] = record[column] and record[column].isoformat(
                timespec="milliseconds"
            )
    result = exports.json_records_export(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in result], [record.values() for record in expected]
    )
    assert all(
        list(json.loads(row.record).items()) == list(row.asDict().items())[:-1]
        for row in result
    )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT ['source_day', 'source', 'day', 'all'][grouping(source_id, day) + 1], source_id, day,
                  count(*) AS n, count(DISTINCT event_id), count(DISTINCT actor_id)
           FROM (SELECT *, created_at::DATE AS day FROM source_events)
           WHERE source_id IS NOT NULL AND day IS NOT NULL GROUP BY CUBE (source_id, day) HAVING n > 0""",
    )
    estimates = monitoring.approx_distinct_rollup(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in estimates], [row[:4] for row in exact_rows])
    exact_counts = {row[:3]: row[4:] for row in exact_rows}
    for row in estimates:
        for estimate, count in zip(row[4:], exact_counts[row[:3]], strict=True):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    events_by_source = group_rows(
        [row for row in read_rows(data_dir, "source_events") if row.updated_at],
        "source_id",
    )
    result = monitoring.approx_landing_delay_quantiles(spark, data_dir).collect()
    assert_rows_equal(select_fields(result, ["source_id"]), events_by_source)
    for row in result:
        delays = [
            (event.landed_at - event.updated_at).total_seconds()
            for event in events_by_source[row.source_id,]
        ]
        assert (row.n_rows, row.n_over_lookback) == (
            len(delays),
            sum(delay > 7200 for delay in delays),
        )
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert sum(delay < estimate for delay in delays) <= (
                quantile + 0.002
            ) * len(delays)
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.002
            ) * len(delays)


def test_top_error_actors_include_all_heavy_hitters_and_exclude_infrequent_actors(
    spark, data_dir
):
    events = read_rows(data_dir, "source_events")
    error_counts = Counter(
        row.actor_id
        for row in events
        if row.status_code == 2 and row.actor_id is not None
    )
    total = error_counts.total()
    result = monitoring.approx_top_error_actors(spark, data_dir).collect()
    assert {
        actor for actor, count in error_counts.items() if count >= 0.005 * total
    } <= {r.actor_id for r in result}
    for row in result:
        assert row.total_errors == total
        assert error_counts[row.actor_id] >= 0.0025 * total
        assert abs(row.approx_errors - error_counts[row.actor_id]) <= 0.0025 * total
