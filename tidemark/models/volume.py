"""Forecast hourly event volume per source, to distinguish outages and drops from normal low-traffic hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    greatest,
    hour,
    least,
    lit,
    log,
    median,
    signum,
    sqrt,
    weekday,
    when,
    zeroifnull,
)

from tidemark.functions.times import at, every_hour
from tidemark.operators.monitoring import SOURCE_HOUR, created_in_hours, hourly_counts
from tidemark.scratch import checkpoint_dataframe

# Weight, in events, of the global seasonality prior when estimating a single source's seasonality.
PRIOR_EVENTS = 20.0
# About one hour in 15,000 falls this many standard deviations from its expected volume by chance.
ANOMALY_THRESHOLD = 4.0


def _smoothed_ratio(
    observed: Column, baseline: Column, prior: Column | float = 1.0
) -> Column:
    """Return ``observed / baseline``, shrunk toward ``prior`` when event counts are low."""
    return (zeroifnull(observed) + PRIOR_EVENTS * prior) / (
        zeroifnull(baseline) + PRIOR_EVENTS
    )


def forecast_volume(
    events: DataFrame,
    first_hour: datetime,
    forecast_from: datetime,
    last_hour: datetime,
) -> DataFrame:
    """Train on the hours before ``forecast_from``, and return actual and expected event counts for the rest.

    The forecast is a source's mean volume times hour-of-day and weekend seasonal factors. Spikes are clipped
    before training, and the factors of low-volume sources are shrunk toward the global seasonality.
    """
    start = col("hour_start")
    actual = col("actual_events")
    is_training = start < at(forecast_from)
    counts_df = checkpoint_dataframe(
        hourly_counts(created_in_hours(events, first_hour, last_hour))
    )
    hourly_df = (
        counts_df.filter(is_training)
        .select("source_id")
        .distinct()
        .withColumn("hour_start", explode(every_hour(at(first_hour), at(last_hour))))
        .join(counts_df, SOURCE_HOUR, "left")
        .select(
            *SOURCE_HOUR,
            zeroifnull("cnt_total").alias("actual_events"),
            hour(start).alias("hour_of_day"),
            (weekday(start) >= 5).alias("is_weekend"),
        )
        # All windows below can reuse this partitioning, and each holds at most one row per hour.
        .repartition("source_id")
    )

    median_volume = median(when(is_training, actual)).over(
        Window.partitionBy("source_id", "hour_of_day")
    )
    spike_threshold = 1.25 * median_volume + 4 * sqrt(median_volume + 1)
    baseline_df = checkpoint_dataframe(
        hourly_df.withColumn(
            "observed", when(is_training, least(actual, spike_threshold))
        )
        .withColumn(
            "source_mean", avg("observed").over(Window.partitionBy("source_id"))
        )
        .withColumn("flat", when(is_training, col("source_mean")))
    )

    fitted_df = baseline_df
    expected = col("source_mean")
    for season in ("hour_of_day", "is_weekend"):
        priors = baseline_df.groupBy(season).agg(
            _smoothed_ratio(F.sum("observed"), F.sum("flat")).alias(f"all_{season}")
        )
        window = Window.partitionBy("source_id", season)
        # Safe to broadcast: each seasonal column has at most 24 distinct values.
        fitted_df = fitted_df.join(broadcast(priors), season)
        expected *= _smoothed_ratio(
            F.sum("observed").over(window),
            F.sum("flat").over(window),
            col(f"all_{season}"),
        )
    return fitted_df.select(
        *SOURCE_HOUR, actual, expected.alias("expected_events")
    ).filter(~is_training)


def detect_volume_anomalies(
    forecast: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the anomalous hours in a ``forecast_volume`` result, labeled ``silent``, ``thin`` or ``storm``.

    The score is the signed square root of the Poisson deviance, which approximates a z-score even for small counts.
    """
    actual = col("actual_events")
    expected = col("expected_events")
    # Clamp the mean so that a source's first event does not get an infinite score.
    mean = greatest(expected, lit(0.05))
    deviance = 2 * (zeroifnull(actual * log(actual / mean)) - (actual - mean))
    score = signum(actual - mean) * sqrt(F.abs(deviance))
    anomaly_type = (
        when(actual == 0, "silent").when(actual < expected, "thin").otherwise("storm")
    )
    return forecast.withColumns({"score": score, "kind": anomaly_type}).filter(
        F.abs("score") >= min_score
    )
