"""Model plans that train on a table's earlier rows and score the rest."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.models.error_risk import error_risk
from tidemark.models.lead_time import predict_lead_times
from tidemark.models.outcome_odds import compute_completion_probabilities
from tidemark.models.volume import detect_volume_anomalies, forecast_volume
from tidemark.plans import sample
from tidemark.sources.datasets import read_table


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January and return each source's forecast and actual hourly event counts for February."""
    events = read_table(spark, data_dir, "source_events")
    return forecast_volume(
        events, sample.FIRST_HOUR, sample.EVENT_TRAINING_END, sample.LAST_HOUR
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find February hours in which a source's volume was far below or above its forecast."""
    return detect_volume_anomalies(hourly_volume_forecast(spark, data_dir))


def event_error_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January and predict the failure probability of each February event with a known outcome."""
    return error_risk(
        read_table(spark, data_dir, "source_events"), sample.EVENT_TRAINING_END
    )


def work_item_lead_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual lead times for items created from December onward."""
    return predict_lead_times(
        read_table(spark, data_dir, "digest_items"), sample.LEAD_TIME_TRAINING_END
    )


def work_item_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each status, the probability that an item is completed before it is rejected."""
    return compute_completion_probabilities(read_table(spark, data_dir, "item_history"))
