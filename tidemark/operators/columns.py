"""Helpers for adding columns, aligning schemas and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructType


def values_to_df(
    spark: SparkSession, values: Sequence[object], name: str, data_type: str
) -> DataFrame:
    """Create a single-column DataFrame from a short list of values, such as the sources to check."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit(list(values)).cast(f"array<{data_type}>")).alias(name)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, filling missing ones with null. Raise on unknown or duplicate names."""
    columns = df.columns
    invalid_columns = sorted(
        {
            name
            for name in columns
            if name not in schema.names or columns.count(name) > 1
        }
    )
    if invalid_columns:
        raise ValueError(
            f"Columns that are repeated or not in the target: {', '.join(invalid_columns)}"
        )
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            (col(f"`{field.name}`") if field.name in columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_by_position(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Union ``dfs``, mapping their columns to ``schema`` by position regardless of name."""
    for position, df in enumerate(dfs, start=1):
        if len(df.columns) != len(schema):
            raise ValueError(
                f"Input {position} has {len(df.columns)} columns, the target has {len(schema)}"
            )
    return union_by_name(
        conform_to_schema(df.toDF(*schema.names), schema) for df in dfs
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines a column's expression into every filter that uses it, which
    would re-parse a document for each predicate on its fields. A generator acts as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
