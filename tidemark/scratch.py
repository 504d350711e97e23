"""Materialize intermediate results to shared cluster storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import ManagedFolder

_materialization_dir: ContextVar[str | None] = ContextVar("spool_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tidemark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that all downstream consumers see the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    Unlike ``checkpoint_dataframe``, this allows column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_parquet(df, _new_materialization_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` to Parquet and delete its intermediate Parquet materializations."""
    path = _new_materialization_path(spark)
    with scratch_scope(spark):
        return _write_and_read_parquet(build_df(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's Parquet materializations on exit, so that recurring steps do not accumulate files."""
    scope_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "scope")
    token = _materialization_dir.set(scope_dir.path)
    try:
        yield
    finally:
        _materialization_dir.reset(token)
        scope_dir.remove()


def _new_materialization_path(spark: SparkSession) -> str:
    return f"{_materialization_dir.get() or get_checkpoint_dir(spark)}/spool-{uuid.uuid4().hex}"


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
