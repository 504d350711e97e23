"""Rebuild the entity snapshot from its segments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.columns import union_by_position
from tidemark.sources.datasets import ENTITY_SCHEMA
from tidemark.sources.tables import Table, create_empty_dataframe


def snapshot_table(spark: SparkSession, path: str) -> Table:
    """Return the snapshot table, which uses the eight-column entity schema."""
    return Table(spark, path, ENTITY_SCHEMA)


def refresh_snapshot(target: Table, inputs: Sequence[DataFrame]) -> None:
    """Overwrite ``target`` with the union of ``inputs``, matching columns to the target schema by position.

    An input with a different column count is rejected before anything is written. Empty inputs produce
    an empty snapshot, and a failed refresh preserves the previous snapshot.
    """
    target.replace(
        union_by_position(
            inputs or [create_empty_dataframe(target.spark, target.schema)],
            target.schema,
        )
    )
