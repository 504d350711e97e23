"""Joins that preserve parallelism on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tidemark.scratch import checkpoint_dataframe, materialize_to_parquet

ROWS_PER_SALT_BUCKET = 2_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also use this to join a DataFrame to its own aggregate. A plain join would reuse the aggregate's partitioning,
    and adaptive query execution (AQE) only splits a skewed key when both sides come directly from a shuffle.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` whose join key exists in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` whose join key does not exist in ``right``, using null-safe equality."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_anti")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a null-safe inner join on keys that may be heavily skewed on both sides.

    AQE sizes tasks by their input, so it misses a key whose few megabytes expand into billions of output rows.
    Each side of such a key is salted into buckets, and each pair of buckets is joined independently. Both inputs
    are computed once and checkpointed to the shared directory.

    Neither input is broadcast. A checkpointed DataFrame's size is only an estimate made before it was computed,
    and a job that joins page by page would otherwise collect all its rows on one machine, one small page at a time.
    """
    left, right = (
        checkpoint_dataframe(df.withColumn("_row", monotonically_increasing_id()))
        for df in (left, right)
    )
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    hot_keys = materialize_to_parquet(
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_is_left") / rows_per_bucket).alias("_left"),
            ceil(count_if(~col("_is_left")) / rows_per_bucket).alias("_right"),
        )
        .filter(col("_left") * col("_right") > 1)
    )
    if hot_keys.isEmpty():
        return null_safe_join(left.drop("_row"), right.drop("_row").hint("merge"), keys)

    # An explicit partition count stops AQE from coalescing the salted partitions, which look small by input size.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, keys, "left")
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, pmod(xxhash64("_row"), col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            # Identical key types on both sides, including nullability, let the join reuse this partitioning.
            .withColumn("_tile", struct(*keys, "_left", "_right").cast(hot_keys.schema))
            .drop("_row", "_left", "_right")
            .repartition(num_partitions, "_tile")
        )

    salted_right = salt_and_repartition(right, "_right", "_left").drop(*keys)
    return (
        salt_and_repartition(left, "_left", "_right")
        .join(salted_right.hint("merge"), "_tile")
        .drop("_tile")
    )
