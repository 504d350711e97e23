"""Tests for holdout accuracy on the largest sample, data leakage from holdout rows, and degenerate inputs."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import group_rows, get_latest_row, read_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_column,
    get_dataset_dir,
    make_df,
    run_sql,
    ts,
)
from tidemark.functions.times import HOUR, at
from tidemark.models.error_risk import error_risk
from tidemark.models.lead_time import predict_lead_times
from tidemark.models.outcome_odds import (
    compute_completion_probabilities,
    compute_probabilities_from_transitions,
)
from tidemark.models.volume import detect_volume_anomalies, forecast_volume
from tidemark.plans import models, sample
from tidemark.sources.datasets import read_table

TRAIN_TEST_CUTOFF = sample.EVENT_TRAINING_END
HOURLY_VOLUMES_SQL = """
SELECT source_id, date_trunc('hour', created_at) AS hour_start, count(DISTINCT event_id) AS n
FROM source_events WHERE source_id IS NOT NULL AND created_at >= '2024-01-22' GROUP BY ALL
"""


def test_forecast_outperforms_per_source_mean_baseline(spark):
    data_dir = get_dataset_dir("sf0.1")
    means_sql = f"SELECT source_id, sum(n) / 240 FROM ({HOURLY_VOLUMES_SQL}) WHERE hour_start < '{TRAIN_TEST_CUTOFF}' GROUP BY ALL"
    mean_by_source = dict(run_sql(data_dir, means_sql)[1])
    forecast_rows = models.hourly_volume_forecast(spark, data_dir).collect()
    squared_error = sum(
        (row.actual_events - row.expected_events) ** 2 for row in forecast_rows
    )
    assert squared_error <= 0.85 * sum(
        (row.actual_events - mean_by_source[row.source_id]) ** 2
        for row in forecast_rows
    )


def test_forecast_covers_known_sources_and_ignores_holdout_and_duplicate_rows(
    spark, data_dir
):
    forecast_df = models.hourly_volume_forecast(spark, data_dir)
    expected_sql = f"""
    SELECT source_id, hour_start, coalesce(n, 0) AS actual_events
    FROM (SELECT source_id, unnest(range(TIMESTAMP '{TRAIN_TEST_CUTOFF}', TIMESTAMP '2024-02-05', INTERVAL 1 HOUR)) hour_start
          FROM (SELECT DISTINCT source_id FROM ({HOURLY_VOLUMES_SQL}) WHERE hour_start < '{TRAIN_TEST_CUTOFF}'))
    LEFT JOIN ({HOURLY_VOLUMES_SQL}) USING (source_id, hour_start)
    """
    assert_matches_sql(forecast_df.drop("expected_events"), data_dir, expected_sql)
    assert all(
        0 <= prediction < math.inf
        for prediction in collect_sorted_column(forecast_df, "expected_events")
    )

    train_df = read_table(spark, data_dir, "source_events").where(
        col("created_at") < at(TRAIN_TEST_CUTOFF)
    )
    train_only_forecast_df = forecast_volume(
        train_df.union(train_df), sample.FIRST_HOUR, TRAIN_TEST_CUTOFF, sample.LAST_HOUR
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual_events"), forecast_df.drop("actual_events")
    )


def test_detects_injected_anomalies_without_flagging_idle_nights():
    hours = [sample.FIRST_HOUR + offset * HOUR for offset in range(14 * 24)]
    injected_volumes = {
        ts("2024-02-01 10:00"): 0,
        ts("2024-02-02 11:00"): 8,
        ts("2024-02-03 03:00"): 30,
    }
    volumes = {
        hour: 40 if 8 <= hour.hour < 18 else 0 for hour in hours
    } | injected_volumes
    rows = [
        (event_id, 1, 1, hour)
        for hour, volume in volumes.items()
        for event_id in range(volume)
    ]
    events_df = make_df(
        "event_id bigint, source_id bigint, status_code int, created_at timestamp_ntz",
        rows,
    )
    anomalies_df = detect_volume_anomalies(
        forecast_volume(events_df, hours[0], TRAIN_TEST_CUTOFF, hours[-1])
    )
    assert_rows_equal(
        anomalies_df.select("hour_start", "kind"),
        zip(injected_volumes, ["silent", "thin", "storm"], strict=True),
    )


def test_error_risk_meets_auc_and_calibration_thresholds(spark):
    scored_pdf = models.event_error_risk(spark, get_dataset_dir("sf0.1")).toPandas()
    n_positive = scored_pdf.is_error.sum()
    n_negative = (~scored_pdf.is_error).sum()
    roc_auc = (
        (
            scored_pdf.error_risk.rank()[scored_pdf.is_error].sum()
            - n_positive * (n_positive + 1) / 2
        )
        / n_positive
        / n_negative
    )
    assert roc_auc >= 0.68
    assert scored_pdf.error_risk.mean() == pytest.approx(
        scored_pdf.is_error.mean(), abs=0.05
    )


def test_error_risk_is_valid_probability_without_label_leakage(spark, data_dir):
    events_df = read_table(spark, data_dir, "source_events")
    status_col = col("status_code")
    scored_df = models.event_error_risk(spark, data_dir)
    holdout_clause = f"FROM source_events WHERE status_code IN (1, 2) AND created_at >= '{TRAIN_TEST_CUTOFF}'"
    sql = f"SELECT event_id, source_id, created_at, status_code = 2 AS is_error {holdout_clause}"
    assert_matches_sql(scored_df.drop("error_risk"), data_dir, sql)
    assert all(
        0 <= risk <= 1 for risk in collect_sorted_column(scored_df, "error_risk")
    )

    flipped_labels_df = events_df.withColumn(
        "status_code",
        when(col("created_at") < at(TRAIN_TEST_CUTOFF), status_col).otherwise(
            3 - status_col
        ),
    )
    assert_rows_equal(
        error_risk(flipped_labels_df, TRAIN_TEST_CUTOFF).drop("is_error"),
        scored_df.drop("is_error"),
    )


def test_error_risk_handles_training_set_without_errors():
    rows = [
        {"status_code": 1, "created_at": created_at}
        for created_at in (ts("2024-01-01"), ts("2024-01-02"), TRAIN_TEST_CUTOFF)
    ]
    assert collect_sorted_column(
        error_risk(make_df("source_events", rows), TRAIN_TEST_CUTOFF), "error_risk"
    ) == [0.25]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_lead_time_model_outperforms_median_baseline(spark, size):
    train_clause = "FROM digest_items WHERE created_at <= completed_at AND completed_at < '2023-12-01'"
    _, [(median_days,)] = run_sql(
        get_dataset_dir(size),
        f"SELECT median(epoch(completed_at - created_at)) / 86400 {train_clause}",
    )
    completed_pdf = (
        models.work_item_lead_time_model(spark, get_dataset_dir(size))
        .toPandas()
        .dropna(subset="actual_days")
    )
    log_actual = np.log1p(completed_pdf.actual_days)
    assert (
        abs(np.log1p(completed_pdf.predicted_days) - log_actual).mean()
        <= 0.85 * abs(np.log1p(median_days) - log_actual).mean()
    )


def test_lead_time_is_predicted_for_every_new_item(spark, data_dir):
    predictions_df = models.work_item_lead_time_model(spark, data_dir)
    actual_days_sql = "CASE WHEN created_at <= completed_at THEN epoch_us(completed_at - created_at) / 86400e6 END"
    sql = f"SELECT item_url, item_name, created_at, {actual_days_sql} AS actual_days FROM digest_items"
    assert_matches_sql(
        predictions_df.drop("predicted_days"),
        data_dir,
        f"{sql} WHERE created_at >= '2023-12-01'",
    )
    assert all(
        0 <= days < math.inf
        for days in collect_sorted_column(predictions_df, "predicted_days")
    )


def test_lead_time_model_handles_single_training_example():
    train_row = {"created_at": ts("2024-01-01"), "completed_at": ts("2024-01-04")}
    items_df = make_df(
        "digest_items",
        [train_row, {"item_name": "new", "created_at": TRAIN_TEST_CUTOFF}],
    )
    assert collect_sorted_column(
        predict_lead_times(items_df, TRAIN_TEST_CUTOFF), "predicted_days"
    ) == pytest.approx([3])


def test_completion_probabilities_match_fixed_point_iteration(spark, data_dir):
    valid_rows = [
        row
        for row in read_rows(data_dir, "item_history")
        if row.updated_at and row.status is not None
    ]
    version_groups = sorted(group_rows(valid_rows, "item_id", "updated_at").items())
    versions = [
        get_latest_row(rows, "captured_at", "status") for _, rows in version_groups
    ]
    transition_counts = Counter(
        (prev.status, curr.status)
        for prev, curr in pairwise(versions)
        if prev.item_id == curr.item_id
    )
    outgoing_counts = {
        row.status: {
            dst: n
            for (src, dst), n in transition_counts.items()
            if src == row.status != dst
        }
        for row in versions
    }

    probabilities = {status: float(status == "Completed") for status in outgoing_counts}
    for _ in range(2_000):
        for status, dst_counts in outgoing_counts.items():
            if dst_counts and status not in ("Completed", "Rejected"):
                probabilities[status] = sum(
                    n * probabilities[dst] for dst, n in dst_counts.items()
                ) / sum(dst_counts.values())
    expected = [
        (status, sum(outgoing_counts[status].values()), probabilities[status])
        for status in outgoing_counts
    ]
    assert_rows_equal(models.work_item_outcome_odds(spark, data_dir), expected)


@pytest.mark.parametrize("block_size", [2, 512])
def test_completion_probabilities_with_closed_cycle_and_reopened_item(block_size):
    status_paths = [
        ["Draft", "Ready", "Completed", "Draft", "Rejected", "Ready"],
        ["Ready", "Ping", "Pong", "Ping"],
    ]
    history_rows = [
        {"item_id": item_id, "status": status, "updated_at": ts(f"2024-01-0{day}")}
        for item_id, path in enumerate(status_paths)
        for day, status in enumerate(path, start=1)
    ]
    probabilities_df = compute_completion_probabilities(
        make_df("item_history", history_rows), block_size
    )
    expected = {
        "Draft": 0.25,
        "Ready": 0.5,
        "Completed": 1.0,
        "Rejected": 0.0,
        "Ping": 0.0,
        "Pong": 0.0,
    }
    assert_rows_equal(
        probabilities_df.select("status", "p_completed"), expected.items()
    )


def test_completion_probabilities_with_long_chain_and_nearly_closed_cycle():
    chain = ["Rejected", *(f"step {i}" for i in range(1, 1_500)), "Completed"]
    transitions = [
        edge
        for low, high in pairwise(chain)
        for edge in ((low, high, 1), (high, low, 1))
    ]
    transitions += [
        ("Ping", "Pong", 39_996),
        ("Ping", "Completed", 3),
        ("Ping", "Rejected", 1),
        ("Pong", "Ping", 1),
    ]
    probabilities_df = compute_probabilities_from_transitions(
        make_df("status string, next_status string, n_moves long", transitions)
    )
    expected = [
        *((status, i / 1_500) for i, status in enumerate(chain)),
        ("Ping", 0.75),
        ("Pong", 0.75),
    ]
    assert_rows_equal(probabilities_df.select("status", "p_completed"), expected)
