"""Views of the append-only work item history: current state, status intervals, daily counts and transitions."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    floor,
    greatest,
    lead,
    lit,
    lower,
    sequence,
    when,
)

from tidemark.functions.times import at, seconds_between
from tidemark.operators.joins import null_safe_join
from tidemark.operators.ordering import get_latest_per_key, with_lag_and_lead

HISTORY_COLUMNS = (
    "item_id",
    "item_name",
    "topic",
    "status",
    "rollout_flag",
    "item_url",
    "updated_at",
    "captured_at",
)
VERSION_ORDER = ("updated_at", "captured_at", "status")
FINAL_STATUSES = ("completed", "rejected")
STALL_QUANTILE = 0.9


def get_current_state(history: DataFrame) -> DataFrame:
    """Return the latest version of each item. A late-arriving older version does not replace a newer one."""
    return get_latest_per_key(history, ["item_id"], VERSION_ORDER)


def _build_timeline(history: DataFrame) -> DataFrame:
    """Deduplicate to one status per item and update time, and add the ``previous`` and ``next`` status."""
    versions = history.filter(col("updated_at").isNotNull()).select(
        "item_id", *VERSION_ORDER
    )
    deduplicated = get_latest_per_key(
        versions, ["item_id", "updated_at"], ["captured_at"]
    ).drop("captured_at")
    return with_lag_and_lead(deduplicated, ["item_id"], "updated_at", ["status"])


def build_status_intervals(history: DataFrame) -> DataFrame:
    """Build the intervals each item spent in a single status. An item's last interval is open-ended."""
    is_interval_start = col("previous").isNull() | ~col("previous.status").eqNullSafe(
        col("status")
    )
    interval_starts = (
        _build_timeline(history)
        .filter(is_interval_start)
        .select("item_id", "status", "updated_at")
    )
    start = col("updated_at")
    end = col("next.updated_at")
    return with_lag_and_lead(
        interval_starts, ["item_id"], "updated_at", ["updated_at", "status"]
    ).select(
        "item_id",
        "status",
        start.alias("valid_from"),
        end.alias("valid_to"),
        col("next.status").alias("next_status"),
        seconds_between(start, end).cast("bigint").alias("seconds"),
    )


def find_stalled_items(
    intervals: DataFrame, as_of: datetime, quantile: float = STALL_QUANTILE
) -> DataFrame:
    """Find unfinished items whose time in their current status exceeds the threshold for that status.

    The threshold, ``usual_hours``, is the exact ``quantile`` of the durations of the status's closed ``intervals``.
    It is computed from counts per whole hour, so a status's intervals are never collected in a single task. An item
    is finished when its status is completed or rejected (case-insensitive).
    """
    hours = floor(
        seconds_between(col("valid_from"), coalesce("valid_to", at(as_of))) / 3600
    )
    durations = intervals.withColumn("hours", hours.cast("bigint"))
    status_window = Window.partitionBy("status")
    cumulative_fraction = F.sum("count").over(status_window.orderBy("hours")) / F.sum(
        "count"
    ).over(status_window)
    thresholds = (
        durations.filter(
            col("valid_to").isNotNull() & ~lower("status").isin(*FINAL_STATUSES)
        )
        .groupBy("status", "hours")
        .count()
        .withColumn("is_enough", cumulative_fraction >= quantile)
        .groupBy("status")
        .agg(F.min(when(col("is_enough"), col("hours"))).alias("usual_hours"))
    )
    return (
        null_safe_join(
            durations.filter(col("valid_to").isNull()), thresholds, ["status"]
        )
        .filter(col("hours") > col("usual_hours"))
        .select(
            "item_id",
            "status",
            col("valid_from").alias("since"),
            "hours",
            "usual_hours",
        )
    )


def count_status_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between each pair of different statuses, ignoring versions with a null ``status``.

    To ensure every status appears, a status with any occurrence not followed by a transition also gets a row
    with a null ``next_status`` and a count of zero.
    """
    status = col("status")
    next_status = col("next.status")
    return (
        _build_timeline(history.filter(status.isNotNull()))
        .withColumn("next_status", when(next_status != status, next_status))
        .groupBy("status", "next_status")
        .agg(count("next_status").alias("n_moves"))
    )


def count_daily_statuses(
    history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count items per topic and status at the end of each day in the range.

    To avoid exploding items to one row per day, each state contributes +1 to its group on its start day and -1
    on its end day, and the counts are running sums. Both windows have at most one row per day in each partition.
    """
    group_cols = ["topic", "status"]
    end_exclusive = last_day + timedelta(days=1)
    versions = history.filter(
        col("updated_at") < at(datetime.combine(end_exclusive, time()))
    ).select(
        "item_id",
        greatest(col("updated_at").cast("date"), lit(first_day)).alias("day"),
        *VERSION_ORDER,
        "topic",
    )
    states = get_latest_per_key(versions, ["item_id", "day"], VERSION_ORDER).select(
        *group_cols,
        col("day").alias("begins"),
        lead("day").over(Window.partitionBy("item_id").orderBy("day")).alias("ends"),
    )
    deltas = (
        states.unpivot(group_cols, ["begins", "ends"], "edge", "day")
        .filter(col("day").isNotNull())
        .groupBy(*group_cols, "day")
        .agg(F.sum(when(col("edge") == "begins", 1).otherwise(-1)).alias("change"))
    )
    group_window = Window.partitionBy(*group_cols).orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(group_window), 1), lit(last_day))
    return (
        deltas.withColumns(
            {"n_items": F.sum("change").over(group_window), "until": valid_until}
        )
        .filter(col("n_items") > 0)
        .select(explode(sequence("day", "until")).alias("day"), *group_cols, "n_items")
    )
