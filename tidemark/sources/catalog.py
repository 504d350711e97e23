"""Spark catalog tables used as job sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators.columns import conform_to_schema
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.session import setting


@dataclass(frozen=True)
class CatalogTable:
    """An existing catalog table, identified by ``name``. Writes match columns by name and never alter its definition."""

    spark: SparkSession
    name: str

    @property
    def schema(self) -> StructType:
        """The table schema registered in the catalog."""
        return self.read().schema

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Unknown columns raise an error before anything is written."""
        conform_to_schema(df, self.schema).write.insertInto(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table, across all partitions, with ``df``.

        Spark truncates a file-based table before computing the new rows. The input is materialized first, so the
        existing data is still intact if the input fails or reads from the table itself.
        """
        with scratch_scope(self.spark), setting(
            self.spark, "spark.sql.sources.partitionOverwriteMode", "static"
        ):
            materialize_to_parquet(conform_to_schema(df, self.schema)).write.insertInto(
                self.name, overwrite=True
            )
