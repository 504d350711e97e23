"""Utilities for running the library's NumPy and Arrow code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.scratch import new_scratch_path
from tidemark.sources.files import qualify_path, write_file

Batches = Iterator[pa.RecordBatch]

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 8 << 20
_initialized_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring the library is available on the executors."""
    _prepare_executors(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``, ensuring the library is available on the executors.

    The caller must bound the size of each group.
    """
    _prepare_executors(df.sparkSession)
    # Repartition explicitly so AQE does not coalesce partitions: groups are far more expensive
    # to process than their size in bytes suggests.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned_df.groupBy(*keys).applyInArrow(
        lambda group: func(group), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path for use in a task."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _prepare_executors(spark: SparkSession) -> None:
    """Distribute the library to the executors once per SparkContext.

    Also set the Arrow batch size limit, unless already configured, to keep batches of long texts small.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("tidemark"), "tidemark"):
            archive.writestr(name, source)
    path = new_scratch_path(spark, "tidemark") + ".zip"
    write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _initialized_contexts.add(spark.sparkContext)


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for item in package.iterdir():
        if item.is_dir():
            yield from _iter_source_files(item, f"{prefix}/{item.name}")
        elif item.name.endswith(".py"):
            yield f"{prefix}/{item.name}", item.read_bytes()
