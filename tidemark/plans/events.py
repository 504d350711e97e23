"""Event load plans: the freshness-gated staged load, backfill, audits and latest event versions."""

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.times import HOUR, at
from tidemark.jobs import staged_load
from tidemark.jobs.compaction import compact_history
from tidemark.jobs.current_events import current_events_table, merge_events
from tidemark.operators import staging
from tidemark.operators.current_events import current_events, compute_daily_totals
from tidemark.plans import sample
from tidemark.scratch import new_scratch_path, checkpoint_dataframe
from tidemark.sources.datasets import read_table

FIRST_RUN = datetime(2024, 2, 1, 14, 25)
SECOND_RUN = FIRST_RUN + HOUR
CATCH_UP_RUN = datetime(2024, 2, 5, 1, 0)
FIRST_COMPACTION = datetime(2024, 2, 4)
BATCH_CUTOFFS = (datetime(2024, 1, 29), datetime(2024, 2, 4))


class LoadStopped(Exception):
    """Raised to abort a load between stages."""


def stop_after(table_name: str) -> Callable[[str], None]:
    """Return an ``after_stage`` callback that aborts the load once ``table_name`` is written."""

    def abort_on_match(written_table: str) -> None:
        if written_table == table_name:
            raise LoadStopped(written_table)

    return abort_on_match


def _read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("source_events", "dim_source", "dim_category")
    }


def unified_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after two hourly loads and a rerun of the second, which the freshness gate skips."""
    inputs = _read_inputs(spark, data_dir)
    target_dir = new_scratch_path(spark, "unified-records")
    for run_at in (FIRST_RUN, SECOND_RUN, SECOND_RUN):
        staged_load.run_staged_load(inputs, target_dir, run_at)
    return staged_load.history_table(spark, target_dir).read()


def unified_records_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tables after two loads from SQL files, aborting and restarting the second load twice."""
    inputs = _read_inputs(spark, data_dir)
    target_dir = new_scratch_path(spark, "unified-records")
    stages = staged_load.sql_stages()
    staged_load.run_staged_load(inputs, target_dir, FIRST_RUN, stages=stages)
    for after_stage in (stop_after("stage_2"), stop_after("stage_3"), None):
        with suppress(LoadStopped):
            staged_load.run_staged_load(
                inputs, target_dir, SECOND_RUN, stages=stages, after_stage=after_stage
            )
    return staged_load.audit_tables(spark, target_dir, stages)


def unified_records_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two weeks of freshness-gated hourly loads in one pass and return the history."""
    target_dir = new_scratch_path(spark, "unified-records")
    staged_load.run_backfill(
        _read_inputs(spark, data_dir), target_dir, sample.FIRST_LOAD, sample.LAST_LOAD
    )
    return staged_load.history_table(spark, target_dir).read()


def unified_records_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all event versions missing from the backfilled history and return the added rows."""
    inputs = _read_inputs(spark, data_dir)
    target_dir = new_scratch_path(spark, "unified-records")
    staged_load.run_backfill(inputs, target_dir, sample.FIRST_LOAD, sample.LAST_LOAD)
    return staged_load.run_catch_up(inputs, target_dir, CATCH_UP_RUN)


def unified_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the backfilled history, compacting once before its last day and once after."""
    backfill_df = unified_records_backfill(spark, data_dir)
    output_dir = new_scratch_path(spark, "compaction")
    history = staged_load.history_table(spark, output_dir)
    is_before_cutoff = col("snapshot_loaded_at") < at(FIRST_COMPACTION)
    for in_batch in (is_before_cutoff, ~is_before_cutoff):
        history.append(backfill_df.filter(in_batch))
        compacted = compact_history(history, f"{output_dir}/compacted")
    return compacted


def load_watermark_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly check's statistics and readiness, appending ready checks to a watermark table."""
    runs = staging.HourlyRuns(sample.FIRST_LOAD, sample.LAST_LOAD)
    checks = checkpoint_dataframe(
        staging.build_watermark_log(read_table(spark, data_dir, "source_events"), runs)
    )
    watermarks = staged_load.watermark_table(
        spark, new_scratch_path(spark, "unified-records")
    )
    watermarks.append(staging.get_ready_watermarks(checks))
    return checks


def source_freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source's watermark has advanced since the second-to-last load."""
    return staging.check_source_freshness(
        read_table(spark, data_dir, "source_events"), sample.LAST_LOAD - HOUR
    )


def lookback_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that the two-hour lookback window can never capture."""
    return staging.find_missed_by_lookback(read_table(spark, data_dir, "source_events"))


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source and category IDs whose dimension joins would yield missing names or duplicate rows."""
    return staging.find_dimension_key_issues(*_read_inputs(spark, data_dir).values())


def current_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches in landing order, replay the second and return the latest event versions."""
    events = read_table(spark, data_dir, "source_events")
    landed_at = col("landed_at")
    lower, upper = map(at, BATCH_CUTOFFS)
    first = landed_at < lower
    second = (landed_at >= lower) & (landed_at < upper)
    third = landed_at >= upper
    table = current_events_table(spark, new_scratch_path(spark, "current-events"))
    for in_batch in (first, second, third, second):
        merge_events(events.filter(in_batch), table)
    return table.read()


def current_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals over the latest version of each event."""
    events, sources, categories = _read_inputs(spark, data_dir).values()
    return compute_daily_totals(current_events(events), sources, categories)
