"""Tests for checkpoint directory selection and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from tidemark.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    materialize_to_parquet,
    materialize_with_cleanup,
)
from tidemark.sources.files import is_file


def session(master, conf):
    """Build a minimal SparkSession stub for resolving the checkpoint directory."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(cluster_session, "load").startswith("hdfs:///shared/load-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, {}))


def test_local_mode_reuses_temp_checkpoint_dir():
    local_session = session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session)


def test_result_is_readable_after_intermediate_files_are_deleted(spark):
    intermediate_files = []

    def build_union():
        numbers_df = materialize_to_parquet(spark.range(3))
        intermediate_files.extend(numbers_df.inputFiles())
        return numbers_df.union(numbers_df)

    assert materialize_with_cleanup(spark, build_union).count() == 6
    assert intermediate_files and not any(
        is_file(spark, path) for path in intermediate_files
    )
