"""Shared test helpers for building small DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import assert_true, col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.datasets import SCHEMAS


def get_dataset_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def ts(text: str) -> datetime:
    """Parse an ISO 8601 string as a naive UTC datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL or an input table name; columns missing from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[dict | Sequence]) -> DataFrame:
    """Build a DataFrame in the active session using ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an input table as dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column, nulls first."""
    return [value for (value,) in sort_rows(df.select(column))]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as a sorted list of tuples. Floats are compared last so rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [
            *exact_key,
            *((math.isnan(value), value) for value in row if isinstance(value, float)),
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def evaluate_column_function(
    function: Callable[[Column], Column], values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    indexed_df = make_df(f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            indexed_df.select("place", function(col("value"))).collect()
        )
    ]


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails only when a task processes rows, simulating a job killed mid-run."""
    return df.where(assert_true(spark_partition_id() < 0, "stopped").isNull())


@contextmanager
def stop_before(target: object, method: str) -> Iterator[None]:
    """Patch ``method`` on ``target`` to raise, and assert that the enclosed job fails with that error."""
    with patch.object(target, method, side_effect=InterruptedError("stopped")):
        with pytest.raises(Exception, match="stopped"):
            yield


@contextmanager
def recorded_scans() -> Iterator[list[str]]:
    """Yield a list that records every path passed to ``DataFrameReader.parquet`` within the block."""
    scanned_paths = []
    original_parquet = DataFrameReader.parquet

    def record_scan(
        reader: DataFrameReader, *paths: str, **options: object
    ) -> DataFrame:
        scanned_paths.extend(paths)
        return original_parquet(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", record_scan):
        yield scanned_paths
