"""Replay a stored table through a streaming job, for example to backfill its output from an archive."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.times import at
from tidemark.scratch import new_scratch_path
from tidemark.session import setting
from tidemark.sources import files
from tidemark.streaming.runner import read_landing_stream

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Bounds on rows per partition in a replay batch. Below the minimum, state commit overhead dominates. Above the
# maximum, the state accumulated before the watermark advances could overload an executor.
MIN_ROWS_PER_PARTITION = 50_000
MAX_ROWS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4


def _assign_batch_number(df: DataFrame, time_col: str, num_batches: int) -> Column:
    """Bucket rows into roughly equal batches by ``time_col``. Rows with the same timestamp share a batch."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(time_col, quantiles, accuracy=30 * num_batches)
        ).first()[0]
        or []
    )
    batch_number = when(col(time_col).isNull(), 0)
    for i, upper_bound in enumerate(upper_bounds[:-1]):
        batch_number = batch_number.when(col(time_col) <= at(upper_bound), i)
    return batch_number.otherwise(num_batches - 1)


def replay(
    df: DataFrame,
    time_col: str,
    start_job: Callable[[DataFrame], StreamingQuery],
    *,
    min_deliveries: int = 3,
    keeps_state: bool = False,
) -> None:
    """Replay ``df`` unchanged through a streaming job, in batches ordered by ``time_col`` with nulls first.

    The job processes each batch, stops, and restarts from its checkpoint alone. Adaptive query execution cannot
    repartition streaming state, so with ``keeps_state`` the shuffle partition count is sized to the input.
    """
    spark, num_rows = df.sparkSession, df.count()
    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    num_batches = max(
        min_deliveries, math.ceil(num_rows / num_partitions / MAX_ROWS_PER_PARTITION)
    )
    if keeps_state:
        num_partitions = min(
            num_partitions,
            max(MIN_PARTITIONS, num_rows // num_batches // MIN_ROWS_PER_PARTITION),
        )

    folder = new_scratch_path(spark, "replay")
    batched_df = df.withColumn(
        "delivery", _assign_batch_number(df, time_col, num_batches)
    )
    batched_df.write.partitionBy("delivery").parquet(folder)
    pending_batches = sorted(
        int(name.removeprefix("delivery="))
        for name in files.find(spark, folder, "delivery=*")
    )

    def run_query() -> None:
        with setting(spark, _SHUFFLE_PARTITIONS_KEY, num_partitions):
            query = start_job(
                read_landing_stream(spark, f"{folder}/landed-*", df.schema)
            )
        query.awaitTermination()

    for batch_number in pending_batches:
        files.rename(
            spark,
            f"{folder}/delivery={batch_number}",
            f"{folder}/landed-{batch_number}",
        )
        run_query()
    if not pending_batches:
        run_query()
