"""Predict each event's error probability, to distinguish incidents from a high-risk traffic mix."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hour,
    least,
    lit,
    log1p,
    nanvl,
    zeroifnull,
)

from tidemark.functions.times import at
from tidemark.operators.monitoring import STATUS_ERROR, STATUS_SUCCESS

# Feature hashing fixes the model size regardless of actor cardinality and handles unseen ids.
NUM_HASH_FEATURES = 2**16
# Inverse variance of the prior on each id's log-odds coefficient.
PRIOR_PRECISION = 8.0
# Amounts above e^10 are usually data errors and would dominate the fit.
MAX_LOG_AMOUNT = 10.0
# Training stops at this convergence tolerance. Spark's iteration limit is effectively disabled.
TOLERANCE = 1e-4
UNLIMITED = 2**31 - 1


def _with_features(events: DataFrame) -> DataFrame:
    amount = nanvl("metric_value", lit(None))
    categorical_columns = [
        "source_id",
        "category_id",
        "actor_id",
        "metric_unit",
        "hour_of_day",
        "has_amount",
    ]
    hasher = FeatureHasher(
        inputCols=[*categorical_columns, "log_amount"],
        categoricalCols=categorical_columns,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    derived_columns = {
        "hour_of_day": hour("created_at"),
        "has_amount": amount.isNotNull(),
        "log_amount": least(log1p(F.abs(zeroifnull(amount))), lit(MAX_LOG_AMOUNT)),
    }
    return hasher.transform(events.withColumns(derived_columns))


def error_risk(events: DataFrame, score_from: datetime) -> DataFrame:
    """Train on success and error events created before ``score_from``, and score those created since.

    The model is an L2-regularized logistic regression on source, category, actor, unit, hour and amount.
    If the training data lacks either class, every row gets the smoothed error rate.
    """
    labeled_df = events.filter(
        col("status_code").isin(STATUS_SUCCESS, STATUS_ERROR)
    ).withColumn("is_error", col("status_code") == STATUS_ERROR)
    is_training = col("created_at") < at(score_from)
    training_df = labeled_df.filter(is_training)
    scoring_df = labeled_df.filter(~is_training)

    n_rows, n_errors = training_df.agg(count("*"), count_if("is_error")).first()
    risk = lit((n_errors + 1) / (n_rows + 2))
    if 0 < n_errors < n_rows:
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / n_rows,
            standardization=False,
            maxIter=UNLIMITED,
            tol=TOLERANCE,
        )
        model = estimator.fit(
            _with_features(training_df).withColumn(
                "label", col("is_error").cast("double")
            )
        )
        scoring_df = model.transform(_with_features(scoring_df))
        risk = vector_to_array(col("probability"))[1]
    return scoring_df.select(
        "event_id", "source_id", "created_at", "is_error", risk.alias("error_risk")
    )
