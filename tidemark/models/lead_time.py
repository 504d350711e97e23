"""Predict lead times for new work items."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
)

from tidemark.functions.times import at
from tidemark.operators.digest import lead_days
from tidemark.scratch import checkpoint_dataframe

NUM_HASH_FEATURES = 2**16
# Shrink each word and board coefficient toward zero, as if about this many extra items had shown no effect.
PRIOR_ITEMS = 2.0
# Training stops at this convergence tolerance. Spark's iteration limit is effectively disabled.
TOLERANCE = 1e-4
UNLIMITED = 2**31 - 1
FEATURE_COLUMNS = ["first_word", "board"]


def _with_features(items: DataFrame) -> DataFrame:
    path = regexp_replace("item_url", r"\A[^/]*//[^/]*", "")
    return items.withColumns(
        {
            "first_word": lower(regexp_extract("item_name", r"\p{L}+", 0)),
            "board": regexp_extract(path, r"[^/?#]+", 0),
        }
    )


def predict_lead_times(items: DataFrame, predict_from: datetime) -> DataFrame:
    """Train on items completed before ``predict_from``, and predict lead time in days for those created since.

    The model is a ridge regression of ``ln(1 + days)`` on the title's first word and the board in the URL.
    Items with the same features are pre-aggregated, which gives the same fit from far fewer rows.
    """
    features_df = _with_features(items).withColumn("actual_days", lead_days())
    training_df = checkpoint_dataframe(
        features_df.filter(
            (col("completed_at") < at(predict_from)) & col("actual_days").isNotNull()
        )
        .groupBy(*FEATURE_COLUMNS)
        .agg(avg(log1p("actual_days")).alias("label"), count("*").alias("n_items"))
    )
    new_items = features_df.filter(col("created_at") >= at(predict_from))

    n_items, min_label, max_label = training_df.agg(
        F.sum("n_items"), F.min("label"), F.max("label")
    ).first()
    log_days = lit(min_label or 0.0)
    if min_label != max_label:
        hasher = FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )
        estimator = LinearRegression(
            weightCol="n_items",
            regParam=PRIOR_ITEMS / n_items,
            standardization=False,
            maxIter=UNLIMITED,
            tol=TOLERANCE,
        )
        new_items = estimator.fit(hasher.transform(training_df)).transform(
            hasher.transform(new_items)
        )
        log_days = least(greatest("prediction", lit(min_label)), lit(max_label))
    return new_items.select(
        "item_url",
        "item_name",
        "created_at",
        "actual_days",
        expm1(log_days).alias("predicted_days"),
    )
