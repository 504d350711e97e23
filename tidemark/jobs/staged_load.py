"""Load recently updated events hourly through staging tables into a timestamped history table.

A run loads data only if the source has advanced past the stored watermark. The new watermark is committed last,
so an interrupted run does not cause its retry to be skipped.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tidemark.functions.times import as_utc, at, format_run_label
from tidemark.operators import staging
from tidemark.operators.columns import union_by_name
from tidemark.operators.joins import null_safe_anti_join
from tidemark.scratch import checkpoint_dataframe
from tidemark.sources.tables import BatchTable, Table

log = logging.getLogger(__name__)

HISTORY_TABLE = "stage_3"
WATERMARK_TABLE = "watermark"


@dataclass(frozen=True)
class RunContext:
    """Context for a stage query: the run timestamp, lookback window, and input and upstream tables by name."""

    run_at: datetime
    lookback: timedelta
    tables: Mapping[str, DataFrame]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its target table, query and write mode (append or overwrite)."""

    table: str
    query: Callable[[RunContext], DataFrame]
    appends: bool = False

    def target(self, spark: SparkSession, target_dir: str) -> Table | BatchTable:
        """Return the stage's table in ``target_dir``."""
        return (BatchTable if self.appends else Table)(
            spark, f"{target_dir}/{self.table}"
        )


@dataclass(frozen=True)
class LoadReport:
    """Whether the watermark check passed and, if so, each stage table's total row count after the load."""

    loaded: bool
    row_counts: Mapping[str, int] = field(default_factory=dict)


def _filter_recent_events(run: RunContext) -> DataFrame:
    return staging.filter_recently_updated(
        run.tables[staging.SOURCE_TABLE], run.run_at, run.lookback
    )


def _join_dimension_names(run: RunContext) -> DataFrame:
    return staging.with_dimension_names(
        run.tables["stage_1"], run.tables["dim_source"], run.tables["dim_category"]
    )


def _add_load_timestamp(run: RunContext) -> DataFrame:
    return staging.with_load_timestamp(run.tables["stage_2"], at(run.run_at))


STANDARD_STAGES = (
    Stage("stage_1", _filter_recent_events),
    Stage("stage_2", _join_dimension_names),
    Stage(HISTORY_TABLE, _add_load_timestamp, appends=True),
)

_SQL_FOLDER = Path(__file__).parent / "stages"
STANDARD_SQL_FILES = (
    ("stage_1", _SQL_FOLDER / "recent_events.sql"),
    ("stage_2", _SQL_FOLDER / "named_events.sql"),
    (HISTORY_TABLE, _SQL_FOLDER / "stamped_events.sql"),
)


def sql_stages(
    files: Sequence[tuple[str, str | Path]] = STANDARD_SQL_FILES,
) -> list[Stage]:
    """Build stages from ``(table, SQL file)`` pairs. The last stage appends and the others overwrite.

    Queries reference inputs and upstream stages as ``{name}``, escape literal braces by doubling them, and can use
    ``:run_at`` and ``:updated_since``. Files are read eagerly, so a missing one fails before any table is modified.
    """

    def load_query(path: str | Path) -> Callable[[RunContext], DataFrame]:
        sql_text = Path(path).read_text(encoding="utf-8")

        def run_query(run: RunContext) -> DataFrame:
            params = {
                "run_at": at(run.run_at),
                "updated_since": at(run.run_at - run.lookback),
            }
            return run.tables[staging.SOURCE_TABLE].sparkSession.sql(
                sql_text, args=params, **run.tables
            )

        return run_query

    return [
        Stage(table, load_query(path), appends=position == len(files))
        for position, (table, path) in enumerate(files, start=1)
    ]


def history_table(spark: SparkSession, target_dir: str) -> BatchTable:
    """Return the timestamped history table that the standard stages append to."""
    return BatchTable(spark, f"{target_dir}/{HISTORY_TABLE}", staging.HISTORY_SCHEMA)


def watermark_table(spark: SparkSession, target_dir: str) -> BatchTable:
    """Return the watermark table, with one row per completed load."""
    return BatchTable(
        spark, f"{target_dir}/{WATERMARK_TABLE}", staging.WATERMARK_SCHEMA
    )


def _read_watermarks(
    watermarks: BatchTable, run_at: datetime
) -> tuple[datetime | None, Row | None]:
    """Return the maximum ``updated_at`` across completed loads and the latest watermark row as of ``run_at``."""
    if not watermarks.exists():
        return None, None
    eligible_loaded_at = when(col("loaded_at") <= at(run_at), col("loaded_at"))
    return (
        watermarks.read()
        .agg(F.max("max_updated_at"), max_by(struct("*"), eligible_loaded_at))
        .first()
    )


def run_staged_load(
    inputs: Mapping[str, DataFrame],
    target_dir: str,
    run_at: datetime,
    *,
    lookback: timedelta = staging.LOOKBACK,
    stages: Sequence[Stage] = STANDARD_STAGES,
    after_stage: Callable[[str], None] | None = None,
) -> LoadReport:
    """Run ``stages`` over ``inputs``, which must include ``source_events`` and any other inputs the stages read.

    Retry an interrupted run with the same ``run_at``: overwrite stages are rebuilt, and append stages are
    idempotent per run. ``after_stage`` is called with each table's name after the table is written.
    """
    events = staging.filter_landed_by(inputs[staging.SOURCE_TABLE], run_at)
    watermarks = watermark_table(events.sparkSession, target_dir)
    high_watermark, previous_watermark = _read_watermarks(watermarks, run_at)
    # Capture the watermark first so that it cannot cover rows that arrive in a live source during the load.
    snapshot = staging.build_watermark_snapshot(events, run_at, previous_watermark)
    new_watermark = snapshot.filter(
        staging.has_watermark_advanced(col("max_updated_at"), at(high_watermark))
    ).first()
    if new_watermark is None:
        log.info("The source has not advanced past its watermark; nothing to load")
        return LoadReport(loaded=False)

    tables = {**inputs, staging.SOURCE_TABLE: events}
    row_counts = {}
    for stage in stages:
        start_time = time.monotonic()
        df = stage.query(RunContext(run_at, lookback, tables))
        target = stage.target(events.sparkSession, target_dir)
        if stage.appends:
            target.append(df, format_run_label(run_at))
        else:
            target.replace(df)
        if stage is not stages[-1]:
            tables[stage.table] = target.read()
        row_counts[stage.table] = target.count()
        log.info(
            "%s holds %d rows (%.1f s)",
            stage.table,
            row_counts[stage.table],
            time.monotonic() - start_time,
        )
        if after_stage:
            after_stage(stage.table)
    watermark_data = pa.Table.from_pylist([new_watermark.asDict()])
    watermarks.append(
        events.sparkSession.createDataFrame(watermark_data, watermarks.schema),
        format_run_label(run_at),
    )
    return LoadReport(loaded=True, row_counts=row_counts)


def run_backfill(
    inputs: Mapping[str, DataFrame],
    target_dir: str,
    first_run: datetime,
    last_run: datetime,
    *,
    lookback: timedelta = staging.LOOKBACK,
) -> None:
    """Backfill history and watermarks as if the standard hourly loads had run from ``first_run`` to ``last_run``.

    Scans the source twice regardless of the number of runs. Each run's watermark check considers only earlier
    loads, so historical gaps can be filled. Completed runs are skipped, so a backfill can be rerun or resumed.
    """
    events = inputs[staging.SOURCE_TABLE]
    runs = staging.HourlyRuns(as_utc(first_run), as_utc(last_run))
    spark = events.sparkSession
    history = history_table(spark, target_dir)
    watermarks = watermark_table(spark, target_dir)

    ready_watermarks = staging.get_ready_watermarks(
        staging.build_watermark_log(events, runs, watermarks.read())
    )
    new_watermarks = checkpoint_dataframe(
        null_safe_anti_join(ready_watermarks, watermarks.read(), ["loaded_at"])
    )
    load_timestamps = history.read().select(col("snapshot_loaded_at").alias("run_at"))
    loaded_runs = load_timestamps.filter(
        col("run_at").between(at(runs.first), at(runs.last))
    )
    pending = null_safe_anti_join(
        new_watermarks.select(col("loaded_at").alias("run_at")), loaded_runs, ["run_at"]
    )
    slices = staging.build_lookback_slices(events, runs, pending, lookback)
    history.append(
        staging.with_dimension_names(
            slices, inputs["dim_source"], inputs["dim_category"]
        )
    )
    watermarks.append(new_watermarks)


def run_catch_up(
    inputs: Mapping[str, DataFrame],
    target_dir: str,
    run_at: datetime,
    landed_since: datetime = datetime.min,
    *,
    lookback: timedelta = staging.LOOKBACK,
) -> DataFrame:
    """Append the event versions missed by the hourly loads and return the appended rows.

    Hourly loads miss rows that land too late for the lookback window, have a null ``updated_at``, or land while
    the watermark check is skipping loads. Rows still within the next load's ``lookback`` are left for that load.
    Use a ``run_at`` that matches no hourly run, so that load timestamps distinguish catch-up from hourly loads.
    """
    is_outside_window = coalesce(
        col("updated_at") < staging.next_run(at(run_at)) - lit(lookback), lit(True)
    )
    events = staging.filter_landed_by(inputs[staging.SOURCE_TABLE], run_at).filter(
        is_outside_window
    )
    history = history_table(events.sparkSession, target_dir)
    landed = events.filter(col("landed_at") >= at(landed_since)).select(
        *staging.EVENT_COLUMNS
    )
    loaded = history.read().filter(col("snapshot_loaded_at") >= at(landed_since))
    missed = null_safe_anti_join(landed, loaded, staging.EVENT_COLUMNS).distinct()
    enriched = staging.with_dimension_names(
        missed, inputs["dim_source"], inputs["dim_category"]
    )
    return history.read_batches(
        history.append(staging.with_load_timestamp(enriched, at(run_at)))
    )


def audit_tables(
    spark: SparkSession, target_dir: str, stages: Sequence[Stage] = STANDARD_STAGES
) -> DataFrame:
    """Return the row count and maximum ``updated_at`` for each stage table and the watermark table."""
    targets = {stage.table: stage.target(spark, target_dir) for stage in stages}
    watermarks = (
        watermark_table(spark, target_dir)
        .read()
        .select(col("max_updated_at").alias("updated_at"))
    )
    stage_dfs = {
        name: table.read() if table.exists() else watermarks.limit(0)
        for name, table in targets.items()
    }
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("updated_at").alias("max_updated_at"),
        )
        for name, df in {**stage_dfs, WATERMARK_TABLE: watermarks}.items()
    )
