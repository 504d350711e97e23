"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.support import get_dataset_dir, get_executed_plan, ts
from tidemark.operators import staging
from tidemark.plans import entities, events, lookups, sheets, tracker, work_items
from tidemark.sources.datasets import read_table

pytestmark = pytest.mark.usefixtures("as_if_large", "untruncated_plans")


@pytest.fixture
def untruncated_plans(set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def source_events(spark):
    return read_table(spark, get_dataset_dir("sf0.001"), "source_events")


@pytest.mark.parametrize(
    "plan",
    [
        events.current_daily_totals,
        entities.entity_details_decrypt,
        lookups.signed_post_requests,
        lookups.unanswered_lookup_keys,
        sheets.reference_quarter_totals,
        work_items.work_item_status_changes,
        work_items.work_item_status_intervals,
    ],
)
def test_plan_avoids_python_udfs_forced_broadcasts_cross_joins_and_single_partitions(
    spark, plan
):
    plan_text = get_executed_plan(plan(spark, get_dataset_dir("sf0.001")))
    assert not re.search(
        "Python|Pandas|Arrow|Broadcast|Cartesian|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "plan", [sheets.sheet_conformed_rows, tracker.tracker_item_rows]
)
def test_wide_projection_codegen_stays_under_jit_method_size_limit(spark, plan, capsys):
    df = plan(spark, get_dataset_dir("sf0.001"))
    df.collect()
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_lookback_filters_are_pushed_down_to_scan(source_events):
    run_at = ts("2024-02-01 14:25")
    plan_text = get_executed_plan(
        staging.filter_recently_updated(
            staging.filter_landed_by(source_events, run_at), run_at
        )
    )
    assert "GreaterThanOrEqual(updated_at,2024-02-01T12:25)" in plan_text
    assert "LessThanOrEqual(landed_at,2024-02-01T14:25)" in plan_text


def test_incremental_watermark_scans_only_rows_landed_since_previous_snapshot(
    source_events,
):
    first_run = ts("2024-02-01 14:25")
    second_run = ts("2024-02-01 15:25")
    previous_snapshot = staging.build_watermark_snapshot(
        source_events, first_run
    ).first()
    incremental_df = staging.build_watermark_snapshot(
        source_events, second_run, previous_snapshot
    )
    assert "GreaterThan(landed_at,2024-02-01T14:25)" in get_executed_plan(
        incremental_df
    )
    assert (
        incremental_df.collect()
        == staging.build_watermark_snapshot(source_events, second_run).collect()
    )


def test_filters_do_not_duplicate_json_parsing(spark):
    plan_text = get_executed_plan(
        tracker.tracker_modified_since(spark, get_dataset_dir("sf0.001"))
    )
    assert plan_text.count("from_json(") == len(
        ["reply", "envelope", "listing", "item"]
    )
