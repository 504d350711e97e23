"""Skew-resistant alternatives to ordered window functions.

A window partitioned by a key sends all rows for that key to one task. These operators produce the same results,
but split each key's rows into smaller partitions and combine only one or two rows from each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tidemark.functions.times import hour_number
from tidemark.operators.columns import union_by_name
from tidemark.operators.joins import null_safe_join
from tidemark.scratch import checkpoint_dataframe


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns in schema order.

    Nulls sort lowest and null keys form their own group. Every column is compared, so the result does not depend
    on input order, and each task partially aggregates its rows before the shuffle.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tie_breakers)).alias("_winner")
    )
    return latest.select(*keys, "_winner.*").select(*df.columns)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    within: Sequence[str] = (),
    output_col: str = "rn"
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from 1 for each ``within`` group, sorted by ``order_by``.

    Rows are range-partitioned, and each row's position is offset by its group's row count in earlier partitions.
    Range boundaries are sampled, so the sorted rows are checkpointed before they are counted.
    """
    sorted_df = checkpoint_dataframe(
        df.withColumn("_origin", spark_partition_id())
        # The source partition id lets a long run of equal rows spread across several range partitions.
        .repartitionByRange(*within, *order_by, "_origin")
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    partition_keys = [*within, "_slice"]
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_slice")
    ) - col("_size")
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(count("*").alias("_size"), F.min("_position").alias("_first"))
        .select(*partition_keys, (preceding_count - col("_first") + 1).alias("_shift"))
    )
    if not within:
        # Safe to broadcast: without groups there is one offset per shuffle partition, regardless of row count.
        offsets = broadcast(offsets)
    row_number = col("_position") + col("_shift")
    return null_safe_join(sorted_df, offsets, partition_keys, "left").select(
        *df.columns, row_number.alias(output_col)
    )


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``next`` structs of ``value_cols`` from each key's adjacent rows, or null if there is none.

    ``time_col`` must be unique within a key. Most neighbours are found within hourly buckets. Only the first and
    last row of each bucket enter the window partition that spans all of a key's hours.
    """
    value_struct = struct(*value_cols)
    hour = hour_number(col(time_col))
    hour_window = Window.partitionBy(*keys, "_hour").orderBy(time_col)
    with_hourly_neighbours = df.withColumn("_hour", hour).withColumns(
        {
            "previous": lag(value_struct).over(hour_window),
            "next": lead(value_struct).over(hour_window),
        }
    )
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_settled_in").orderBy(time_col)
    return (
        with_hourly_neighbours.withColumn(
            "_settled_in", when(has_both_neighbours, col("_hour"))
        )
        .withColumns(
            {
                "previous": coalesce(
                    "previous", lag(value_struct).over(boundary_window)
                ),
                "next": coalesce("next", lead(value_struct).over(boundary_window)),
            }
        )
        .drop("_hour", "_settled_in")
    )


def compute_preceding_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """For each distinct key and ``order_by`` value, compute the max ``value_col`` over the key's strictly earlier rows.

    The first ``order_by`` column must be a timestamp. The running maximum is computed within hourly buckets, each
    seeded with an extra row holding the maximum of the key's earlier hours.
    """
    aggregated = (
        df.groupBy(*keys, *order_by)
        .agg(F.max(value_col).alias(value_col))
        .withColumns({"_hour": hour_number(col(order_by[0])), "_is_step": lit(True)})
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        aggregated.groupBy(*keys, "_hour")
        .agg(F.max(value_col).alias(value_col), lit(False).alias("_is_step"))
        .withColumn(
            value_col,
            F.max(value_col).over(preceding_frame.partitionBy(*keys).orderBy("_hour")),
        )
    )
    hour_window = preceding_frame.partitionBy(*keys, "_hour").orderBy(
        "_is_step", *order_by
    )
    running_max = union_by_name([aggregated, seed_rows]).withColumn(
        value_col, F.max(value_col).over(hour_window)
    )
    return running_max.filter("_is_step").select(*keys, *order_by, value_col)
