"""Steps of the hourly event load: freshness check, lookback filter, dimension lookups and load timestamp."""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tidemark.functions.times import (
    HOUR,
    MICROSECOND,
    at,
    every_hour,
    hour_number,
    hour_start,
)
from tidemark.operators.columns import union_by_name

SOURCE_TABLE = "source_events"
LOOKBACK = timedelta(hours=2)
RUN_OFFSET = timedelta(minutes=25)

EVENT_COLUMNS = (
    "event_id",
    "source_id",
    "category_id",
    "actor_id",
    "metric_value",
    "metric_unit",
    "status_code",
    "created_at",
    "updated_at",
)
HISTORY_SCHEMA = (
    "event_id bigint, source_id bigint, source_name string, category_id bigint, category_name string, "
    "actor_id bigint, metric_value double, metric_unit string, status_code int, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, snapshot_loaded_at timestamp_ntz"
)
WATERMARK_SCHEMA = (
    "table_name string, row_count bigint, max_created_at timestamp_ntz, max_updated_at timestamp_ntz, "
    "loaded_at timestamp_ntz"
)


def next_run(time: Column, offset: timedelta = RUN_OFFSET) -> Column:
    """Return the first run time at or after ``time``, for runs scheduled ``offset`` past every hour."""
    # Each hourly bucket starts just after one run and ends on the next, so a row landing at run time is included.
    return hour_start(time, (offset + MICROSECOND) % HOUR) + lit(HOUR - MICROSECOND)


@dataclass(frozen=True)
class HourlyRuns:
    """An hourly run schedule from ``first`` to ``last``, inclusive."""

    first: datetime
    last: datetime

    def __post_init__(self) -> None:
        if self.last < self.first or (self.last - self.first) % HOUR:
            raise ValueError(
                "The last run must be a whole number of hours after the first"
            )

    def times(self, spark: SparkSession) -> DataFrame:
        """Return one row per run with its ``run_at`` timestamp."""
        return spark.range(1).select(
            explode(every_hour(at(self.first), at(self.last))).alias("run_at")
        )

    def first_to_see(self, landed_at: Column) -> Column:
        """Return the first scheduled run at or after ``landed_at``, assuming the row landed by the last run."""
        offset = self.first - self.first.replace(minute=0, second=0, microsecond=0)
        return greatest(next_run(landed_at, offset), at(self.first))


def filter_landed_by(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows that landed at or before ``as_of``."""
    return events.filter(col("landed_at") <= at(as_of))


def filter_recently_updated(
    events: DataFrame, run_at: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the events updated at or after ``run_at - lookback``, with no upper bound."""
    return events.filter(col("updated_at") >= at(run_at - lookback)).select(
        *EVENT_COLUMNS
    )


def with_dimension_names(
    events: DataFrame, sources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left join the dimensions to add ``source_name`` and ``category_name`` after their id columns.

    An unmatched id gets a null name, and a duplicate dimension key fans the event out into multiple rows.
    """
    columns = list(events.columns)
    for dimension, key, name in (
        (sources, "source_id", "source_name"),
        (categories, "category_id", "category_name"),
    ):
        events = events.join(dimension.select(key, name), key, "left")
        columns.insert(columns.index(key) + 1, name)
    return events.select(*columns)


def with_load_timestamp(records: DataFrame, loaded_at: Column) -> DataFrame:
    """Add ``snapshot_loaded_at``, which identifies each load in the history table."""
    return records.withColumn("snapshot_loaded_at", loaded_at)


def has_watermark_advanced(
    source_watermark: Column, stored_watermark: Column
) -> Column:
    """Check whether the source watermark exists and is later than the stored one, if any. Never returns null."""
    return coalesce(source_watermark > stored_watermark, source_watermark.isNotNull())


def _watermark_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        F.max("created_at").alias("max_created_at"),
        F.max("updated_at").alias("max_updated_at"),
    ]


def build_watermark_snapshot(
    events: DataFrame,
    loaded_at: datetime,
    previous: Row | None = None,
    table_name: str = SOURCE_TABLE,
) -> DataFrame:
    """Build the source's watermark row. If ``previous`` is given, only rows that landed after it are read."""
    if previous is None:
        stats = filter_landed_by(events, loaded_at).agg(*_watermark_aggregates())
    else:
        increment = (
            filter_landed_by(events, loaded_at)
            .filter(col("landed_at") > at(previous.loaded_at))
            .agg(*_watermark_aggregates())
        )
        maxima = {
            name: greatest(name, at(previous[name]))
            for name in ("max_created_at", "max_updated_at")
        }
        stats = increment.withColumns(
            {"row_count": col("row_count") + previous.row_count, **maxima}
        )
    return stats.select(
        lit(table_name).alias("table_name"), "*", at(loaded_at).alias("loaded_at")
    )


def build_watermark_log(
    events: DataFrame,
    runs: HourlyRuns,
    stored: DataFrame | None = None,
    table_name: str = SOURCE_TABLE,
) -> DataFrame:
    """Compute the watermark as of each of ``runs``, and whether the run is ``ready`` to load.

    A run's watermark must exceed those of all earlier runs, including ``stored`` watermarks loaded before it. A single
    scan aggregates rows by the first run that can read them, so the running totals process only one row per run.
    """
    run_times = runs.times(events.sparkSession).withColumn("stored_mark", at(None))
    if stored is not None:
        next_run_at = runs.first_to_see(col("loaded_at") + lit(MICROSECOND))
        stored_watermarks = stored.filter(col("loaded_at") < at(runs.last)).select(
            next_run_at, "max_updated_at"
        )
        run_times = (
            run_times.union(stored_watermarks)
            .groupBy("run_at")
            .agg(F.max("stored_mark").alias("stored_mark"))
        )
    run_stats = (
        filter_landed_by(events, runs.last)
        .withColumn("run_at", runs.first_to_see(col("landed_at")))
        .groupBy("run_at")
        .agg(*_watermark_aggregates())
    )
    window = Window.orderBy("run_at")
    watermark = F.max("max_updated_at").over(window)
    prev_watermark = F.max("max_updated_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return run_times.join(run_stats, "run_at", "left").select(
        "run_at",
        lit(table_name).alias("table_name"),
        zeroifnull(F.sum("row_count").over(window)).alias("row_count"),
        F.max("max_created_at").over(window).alias("max_created_at"),
        watermark.alias("max_updated_at"),
        has_watermark_advanced(
            watermark, greatest(prev_watermark, F.max("stored_mark").over(window))
        ).alias("ready"),
    )


def get_ready_watermarks(watermark_log: DataFrame) -> DataFrame:
    """Convert the ready runs from ``build_watermark_log`` into watermark table rows."""
    return (
        watermark_log.filter("ready")
        .drop("ready")
        .withColumnRenamed("run_at", "loaded_at")
    )


def build_lookback_slices(
    events: DataFrame,
    runs: HourlyRuns,
    runs_to_load: DataFrame,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each event once per run in ``runs_to_load`` that would load it, with ``run_at`` as the load timestamp.

    Each row is exploded into the few hours between its landing and the end of its lookback window, then joined to
    the runs by hour. Any number of runs therefore takes a single scan and no shuffle.
    """
    landed_at = col("landed_at")
    updated_at = col("updated_at")
    run_at = col("run_at")
    first_hour = hour_number(greatest(landed_at, at(runs.first)))
    last_hour = least(
        hour_number(updated_at) + math.ceil(lookback / HOUR), hour_number(at(runs.last))
    )
    candidates = (
        filter_landed_by(events, runs.last)
        .filter(updated_at >= at(runs.first - lookback))
        .withColumn(
            "hour",
            explode(when(first_hour <= last_hour, sequence(first_hour, last_hour))),
        )
    )
    # There is at most one run per hour in the range, so the bounds are small enough to broadcast.
    bounds = runs_to_load.select(
        run_at,
        hour_number(run_at).alias("hour"),
        (run_at - lit(lookback)).alias("since"),
    )
    matched = candidates.join(broadcast(bounds), "hour").filter(
        (landed_at <= run_at) & (updated_at >= col("since"))
    )
    return with_load_timestamp(matched, run_at).select(
        *EVENT_COLUMNS, "snapshot_loaded_at"
    )


def check_source_freshness(events: DataFrame, last_load: datetime) -> DataFrame:
    """Return each source's watermark as of ``last_load``, its current watermark, and whether it is ready to load."""
    is_new = col("landed_at") > at(last_load)
    return (
        events.groupBy("source_id")
        .agg(
            F.max(when(~is_new, col("updated_at"))).alias("stored_mark"),
            F.max("updated_at").alias("source_mark"),
            count_if(is_new).alias("new_rows"),
        )
        .withColumn(
            "ready", has_watermark_advanced(col("source_mark"), col("stored_mark"))
        )
    )


def find_missed_by_lookback(
    events: DataFrame, offset: timedelta = RUN_OFFSET, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find the rows missed by every hourly load, with the first run that could read them and the ``reason``."""
    updated_at = col("updated_at")
    reason = when(updated_at.isNull(), "no_updated_at").when(
        updated_at < col("first_run_at") - lit(lookback), "too_late"
    )
    return (
        events.withColumn("first_run_at", next_run(col("landed_at"), offset))
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def find_dimension_key_issues(
    events: DataFrame, sources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find source and category ids that would cause missing names or join fan-out in ``with_dimension_names``."""
    keys = ["dimension", "key_id"]
    event_key_counts = (
        events.select(
            col("source_id").alias("source"), col("category_id").alias("category")
        )
        .unpivot([], ["source", "category"], *keys)
        .groupBy(*keys)
        .agg(count("*").alias("event_rows"))
    )
    dimension_names = union_by_name(
        table.select(lit(dimension), f"{dimension}_id", f"{dimension}_name").toDF(
            *keys, "name"
        )
        for dimension, table in (("source", sources), ("category", categories))
    )
    dimension_keys = dimension_names.groupBy(*keys).agg(
        count("*").alias("matches"), F.max("name").alias("name")
    )
    match_count = zeroifnull("matches")
    issue = (
        when(col("key_id").isNull(), "null_key")
        .when(match_count == 0, "unmatched")
        .when(match_count > 1, "repeated")
        .when(coalesce("name", lit("")) == "", "no_name")
    )
    return (
        event_key_counts.join(dimension_keys, keys, "left")
        .select(
            *keys,
            issue.alias("issue"),
            "event_rows",
            match_count.alias("dimension_rows"),
            (col("event_rows") * greatest(match_count - 1, lit(0))).alias("extra_rows"),
        )
        .filter(col("issue").isNotNull())
    )
