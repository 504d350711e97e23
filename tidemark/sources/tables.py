"""Parquet-backed target tables that let an interrupted job be rerun without data loss.

There is one class per write pattern: ``Table`` supports overwrite and append, ``BatchTable`` appends batches
idempotently, ``ShardedTable`` appends rows for later lookup by key, and ``KeyedTable`` upserts the latest row
per key. All of them resolve columns by name and rely on Spark's writer to commit.
Each table assumes a single writer at a time.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from posixpath import dirname
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from tidemark.operators.columns import conform_to_schema
from tidemark.operators.joins import null_safe_semi_join, null_safe_anti_join
from tidemark.operators.ordering import get_latest_per_key
from tidemark.scratch import scratch_scope, materialize_to_parquet
from tidemark.sources import files

ROWS_PER_FILE = 1_000_000
MAX_SHARDS = 4_096
HASH_SHARDS = 32


def hash_shard(keys: Sequence[str], num_shards: int = HASH_SHARDS) -> Column:
    """Return a hash-based shard ID for keys with no time ordering. Allow one shard per few GB of expected data."""
    return pmod(xxhash64(*keys), lit(num_shards))


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


class _ParquetTable(ABC):
    """A folder of Parquet files whose schema is declared, read from existing files, or set by the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows_per_file = rows_per_file
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def schema(self) -> StructType:
        """The table schema."""
        if self._schema is None:
            folders = self._folders()
            if not folders:
                raise FileNotFoundError(f"No table is stored at {self.path}")
            self._schema = self.spark.read.parquet(
                files.escape_glob(f"{self.path}/{folders[0]}")
            ).schema
        return self._schema

    def exists(self) -> bool:
        """Return whether the table has been written, even if it has no rows."""
        return bool(self._folders())

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self._folders())

    def count(self) -> int:
        """Return the row count."""
        return self.read().count()

    @abstractmethod
    def _folders(self) -> list[str]:
        """List the subfolders containing the table's data."""

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [files.escape_glob(f"{self.path}/{folder}") for folder in folders]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self._schema is None and not self.exists():
            self._schema = df.schema.toNullable()
        return conform_to_schema(df, self.schema)

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        writer = df.write.options(
            **files.STATIC_OVERWRITE_OPTIONS, maxRecordsPerFile=self.rows_per_file
        )
        return writer.mode(mode)


class Table(_ParquetTable):
    """A table that supports full overwrites and appends.

    Data is stored in a single partition, ``contents=current``. Dynamic partition overwrite replaces it only after
    the new files are complete, so an overwrite that fails midway leaves the existing rows intact.
    """

    _FOLDER = "contents=current"

    def create(self) -> Self:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._clear()
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Unknown columns are rejected before writing, and empty input is a no-op."""
        df = self._conformed(df)
        if not df.isEmpty():
            self._writer(df, "append").parquet(f"{self.path}/{self._FOLDER}")

    def replace(self, df: DataFrame, *, keep_if_empty: bool = False) -> None:
        """Overwrite the table with ``df``. With ``keep_if_empty``, empty input leaves existing rows intact."""
        df = self._conformed(df)
        previous_file = self._first_file()
        writer = self._writer(df.withColumn("contents", lit("current")), "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "contents"
        ).parquet(self.path)
        # Spark skips partitions that receive no rows and never reuses file names, so the same name means empty input.
        is_input_empty = self._first_file() == previous_file
        if is_input_empty and not (keep_if_empty and previous_file):
            self._clear()

    def _clear(self) -> None:
        self._writer(
            create_empty_dataframe(self.spark, self.schema), "overwrite"
        ).parquet(f"{self.path}/{self._FOLDER}")

    def _first_file(self) -> str | None:
        return min(
            files.find(self.spark, f"{self.path}/{self._FOLDER}", "*.parquet"),
            default=None,
        )

    def _folders(self) -> list[str]:
        return [self._FOLDER] if self._first_file() else []


class BatchTable(_ParquetTable):
    """An append-only table with one ``batch=<name>`` partition per batch.

    A batch becomes visible once committed and is never rewritten. A job that names batches after its runs
    can therefore be retried without creating duplicates.
    """

    def create(self) -> Self:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.append(create_empty_dataframe(self.spark, self.schema), "created")
        return self

    def batches(self) -> list[str]:
        """List the names of the committed batches."""
        return [folder.removeprefix("batch=") for folder in self._folders()]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return bool(
            files.list_committed_folders(self.spark, self.path, f"batch={batch_name}")
        )

    def read_batches(self, *batch_names: str) -> DataFrame:
        """Read the given committed batches."""
        return self._scan(f"batch={batch_name}" for batch_name in batch_names)

    def append(self, df: DataFrame, batch_name: str | None = None) -> str:
        """Write ``df`` as a batch unless already committed. Return ``batch_name``, which is generated if omitted."""
        batch_name = batch_name or uuid.uuid4().hex
        if not batch_name.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A batch name has only letters, digits, '-' and '_': {batch_name!r}"
            )
        df = self._conformed(df)
        if not self.has_batch(batch_name):
            self._writer(df, "overwrite").parquet(f"{self.path}/batch={batch_name}")
        return batch_name

    def summaries(self, name: str, summarize: Callable[[str], object]) -> list[str]:
        """Return a short summary per batch, calling ``summarize`` once each and caching the result in a marker file."""
        markers = files.find(self.spark, self.path, f"batch=*/_{name}-*")
        cache = dict(
            marker.removeprefix("batch=").split(f"/_{name}-") for marker in markers
        )
        for batch_name in self.batches():
            if batch_name not in cache:
                cache[batch_name] = str(summarize(batch_name))
                files.write_file(
                    self.spark,
                    f"{self.path}/batch={batch_name}/_{name}-{cache[batch_name]}",
                    b"",
                )
        return list(cache.values())

    def count(self) -> int:
        """Return the row count, scanning only batches without a cached count."""
        return sum(
            map(
                int,
                self.summaries(
                    "rows", lambda batch_name: self.read_batches(batch_name).count()
                ),
            )
        )

    def _folders(self) -> list[str]:
        return files.list_committed_folders(self.spark, self.path, "batch=*")


class _BaseShardedTable(_ParquetTable):
    """Base class for tables that support lookups by ``keys`` without a full scan.

    ``shard`` is an integer expression with the same value for all rows of a key, such as a day, an ID range or
    ``hash_shard``. It must not change over the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keys: Sequence[str],
        shard: Column | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(spark, path, schema, rows_per_file=rows_per_file)
        self.keys = keys
        self._shard = (
            hash_shard(keys) if shard is None else pmod(zeroifnull(shard), MAX_SHARDS)
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the keys in ``keys_df``, scanning only the relevant shards.

        Materialize ``keys_df`` first: it is read twice, and if Spark knows it is small, the table is not shuffled.
        """
        return null_safe_semi_join(
            self._scan(self._folders(self._shards_of(keys_df))), keys_df, self.keys
        )

    @abstractmethod
    def _folders(self, shard_ids: Sequence[int] | None = None) -> list[str]:
        """List the data subfolders for the given shards, or for all shards by default."""

    def _shards_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct shard IDs in ``df``, at most ``MAX_SHARDS`` regardless of row count."""
        return [shard_id for (shard_id,) in df.select(self._shard).distinct().collect()]

    def _by_shard(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` column and rebalance on it, so tasks do not each write a small file to every shard."""
        return df.withColumn("shard", self._shard).hint("rebalance", "shard")


class ShardedTable(_BaseShardedTable):
    """An append-only table stored as plain Parquet, partitioned as ``shard=<n>/batch=<name>``.

    Spark moves each partition folder into place as a unit, so an append is atomic per key.
    """

    def append(self, df: DataFrame) -> Self:
        """Append ``df`` as a new batch."""
        batch_df = self._by_shard(self._conformed(df)).withColumn(
            "batch", lit(f"b{uuid.uuid4().hex}")
        )
        writer = self._writer(batch_df, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("shard", "batch").parquet(self.path)
        return self

    def append_new(
        self, df: DataFrame, dedup_keys: Sequence[str] | None = None
    ) -> None:
        """Append rows with no existing match on ``dedup_keys``: the table keys (default) or a superset of them."""
        if not self.exists():
            self.append(df)
            return
        with scratch_scope(self.spark):
            incoming_df = materialize_to_parquet(self._conformed(df))
            self.append(
                null_safe_anti_join(
                    incoming_df, self.read_keys(incoming_df), dedup_keys or self.keys
                )
            )

    def exists(self) -> bool:
        """Return whether any rows have been written."""
        return bool(files.find(self.spark, self.path, "shard=*"))

    def _folders(self, shard_ids: Sequence[int] | None = None) -> list[str]:
        shard_glob = (
            "*" if shard_ids is None else f"{{{','.join(map(str, shard_ids))}}}"
        )
        return files.find(self.spark, self.path, f"shard={shard_glob}/batch=*")


class KeyedTable(_BaseShardedTable):
    """A table that keeps the latest row per key across all merges, ordered by ``newest_by``.

    Merges are copy-on-write: only changed shards are written, to a new ``version=<n>`` folder, so an interruption
    loses no data. The result is the same for late, duplicated or differently batched input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        keys: Sequence[str],
        newest_by: Sequence[str],
        shard: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema, keys=keys, shard=shard)
        self.newest_by = newest_by

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``: insert new keys and update existing keys where the incoming row is newer."""
        latest_df = get_latest_per_key(self._conformed(df), self.keys, self.newest_by)
        if not self.exists():
            self._write_version(self._by_shard(latest_df))
            return
        with scratch_scope(self.spark):
            incoming_df = materialize_to_parquet(
                latest_df.withColumn("_is_stored", lit(False))
            )
            combined_df = incoming_df.unionByName(
                self.read_keys(incoming_df).withColumn("_is_stored", lit(True))
            )
            self._put(
                get_latest_per_key(combined_df, self.keys, self.newest_by)
                .filter("NOT _is_stored")
                .drop("_is_stored")
            )

    def accumulate(
        self, increments_df: DataFrame, step: str, aggregations: Mapping[str, Column]
    ) -> None:
        """Combine ``increments_df`` (one row per key) with the existing rows using ``aggregations``.

        Requires a ``last_step`` column, which makes retrying the most recent ``step`` idempotent.
        """
        increments_df = self._conformed(
            increments_df.withColumn("last_step", lit(step))
        )
        if not self.exists():
            self._write_version(self._by_shard(increments_df))
            return
        with scratch_scope(self.spark):
            incoming_df = materialize_to_parquet(increments_df)
            is_repeat = count_if(col("last_step") == step) > 1
            totals_df = (
                incoming_df.unionByName(self.read_keys(incoming_df))
                .groupBy(*self.keys)
                .agg(
                    *(expr.alias(name) for name, expr in aggregations.items()),
                    is_repeat.alias("_is_repeat"),
                )
            )
            self._put(
                totals_df.filter("NOT _is_repeat")
                .drop("_is_repeat")
                .withColumn("last_step", lit(step))
            )

    def _put(self, df: DataFrame) -> None:
        """Upsert ``df`` unconditionally by rewriting the affected shards. Empty input is a no-op."""
        df = materialize_to_parquet(self._conformed(df))
        if changed_shards := self._shards_of(df):
            unchanged_df = null_safe_anti_join(
                self._scan(self._folders(changed_shards)), df, self.keys
            )
            self._write_version(
                unchanged_df.withColumn("shard", self._shard).unionByName(
                    self._by_shard(df)
                )
            )

    def _write_version(self, df: DataFrame) -> None:
        version_folders = files.find(self.spark, self.path, "version=*")
        version = 1 + max(
            (int(folder.removeprefix("version=")) for folder in version_folders),
            default=0,
        )
        self._writer(df, "error").partitionBy("shard").parquet(
            f"{self.path}/version={version:09d}"
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that no longer contain current rows and can be deleted by a retention job."""
        current_folders = set(self._folders())
        active_versions = {dirname(folder) for folder in current_folders}
        stale_folders = (
            folder for folder in self._all_shards() if folder not in current_folders
        )
        return sorted(
            {
                f"{self.path}/{folder if dirname(folder) in active_versions else dirname(folder)}"
                for folder in stale_folders
            }
        )

    def _all_shards(self) -> list[str]:
        committed_versions = set(
            files.list_committed_folders(self.spark, self.path, "version=*")
        )
        folders = files.find(self.spark, self.path, "version=*/shard=*")
        return [folder for folder in folders if dirname(folder) in committed_versions]

    def _folders(self, shard_ids: Sequence[int] | None = None) -> list[str]:
        """List the latest committed folder for each shard."""
        latest = {
            int(folder.rsplit("=", 1)[1]): folder for folder in self._all_shards()
        }
        return [
            latest[shard_id]
            for shard_id in (latest if shard_ids is None else shard_ids)
            if shard_id in latest
        ]
