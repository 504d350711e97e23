"""Deduplicate events to their latest version and compute daily totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tidemark.operators.monitoring import STATUS_ERROR, STATUS_SUCCESS
from tidemark.operators.ordering import get_latest_per_key
from tidemark.operators.staging import with_dimension_names

VERSION_ORDER = ("updated_at", "landed_at")


def drop_null_event_ids(events: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_id``, since they are not a version of any event."""
    return events.filter(col("event_id").isNotNull())


def current_events(events: DataFrame) -> DataFrame:
    """Return the latest row per event by ``updated_at``, breaking ties by the latest ``landed_at``."""
    return get_latest_per_key(drop_null_event_ids(events), ["event_id"], VERSION_ORDER)


def compute_daily_totals(
    latest_events: DataFrame, sources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count events and sum finite amounts per day, source, category and unit.

    Dimension names are deduplicated by id and joined after aggregation, so duplicate keys cannot inflate totals.
    """
    amount = col("metric_value")
    totals = latest_events.groupBy(
        col("created_at").cast("date").alias("event_date"),
        "source_id",
        "category_id",
        "metric_unit",
    ).agg(
        count("*").alias("n_events"),
        count_if(col("status_code") == STATUS_SUCCESS).alias("n_success"),
        count_if(col("status_code") == STATUS_ERROR).alias("n_errors"),
        F.round(F.sum(when(F.abs(amount) < float("inf"), amount)), 6).alias(
            "total_value"
        ),
    )
    return with_dimension_names(
        totals,
        sources.groupBy("source_id").agg(F.min("source_name").alias("source_name")),
        categories.groupBy("category_id").agg(
            F.min("category_name").alias("category_name")
        ),
    )
