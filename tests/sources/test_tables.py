"""Test how the target table types handle reruns and failures."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_rows_equal,
    collect_sorted_column,
    get_executed_plan,
    inject_task_failure,
    make_df,
)
from tidemark.scratch import materialize_to_parquet
from tidemark.sources import files
from tidemark.sources.tables import BatchTable, KeyedTable, ShardedTable, Table

SCHEMA = "key int, version int, note string"


def rows(*values):
    return make_df(SCHEMA, values)


def test_append_resolves_columns_by_name_against_stored_schema(spark, folder):
    Table(spark, folder, SCHEMA).create()
    table = Table(spark, folder)
    table.append(make_df("note string, key int", [("a", 1)]))
    stored_files = table.read().inputFiles()
    table.append(rows())
    with pytest.raises(ValueError, match="surplus"):
        table.append(make_df("key int, surplus int", [(2, 2)]))
    assert_rows_equal(table.read(), [(1, None, "a")])
    assert table.read().inputFiles() == stored_files


def test_rows_per_file(spark, folder):
    table = Table(spark, folder, rows_per_file=2)
    table.append(spark.range(0, 5, numPartitions=1))
    assert len(table.read().inputFiles()) == 3


def test_replace_with_empty_input_truncates_unless_keep_if_empty(spark, folder):
    table = Table(spark, f"{folder}/odd [name]*")
    table.replace(rows((1, 1, "a")))
    table.replace(rows(), keep_if_empty=True)
    assert table.read().count() == 1
    table.replace(rows())
    reloaded_df = Table(spark, table.path).read()
    assert (reloaded_df.count(), reloaded_df.columns) == (0, ["key", "version", "note"])


def test_replace_preserves_rows_on_failure_and_can_read_from_same_table(spark, folder):
    table = Table(spark, folder)
    table.replace(rows((1, 1, "a"), (2, 1, "b")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_task_failure(table.read()))
    table.replace(table.read().filter("key = 2"))
    assert collect_sorted_column(table.read(), "key") == [2]


def test_reading_missing_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_batch_append_is_idempotent_and_invisible_until_committed(spark, folder):
    table = BatchTable(spark, folder, SCHEMA)
    uncommitted_writer = rows((9, 9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{folder}/batch=run-1")
    assert table.read().count() == 0
    table.append(rows((1, 1, "a")), "run-1")
    table.append(rows((2, 1, "again")), "run-1")
    assert_rows_equal(table.read(), [(1, 1, "a")])


def test_append_new_skips_existing_keys_and_writes_no_empty_batches(spark, folder):
    table = ShardedTable(spark, folder, SCHEMA, keys=["key"])
    for keys in ([1], [1, None], [None], []):
        table.append_new(rows(*((key, 1, "a") for key in keys)))
    assert (
        collect_sorted_column(table.read(), "key"),
        len(files.find(spark, folder, "*/batch=*")),
    ) == ([None, 1], 2)


def test_small_key_lookup_prunes_shards_and_uses_broadcast_join(spark, folder):
    table = ShardedTable(spark, folder, keys=["id"]).append(spark.range(1_000))
    matched_df = table.read_keys(materialize_to_parquet(spark.range(7, 8)))
    assert collect_sorted_column(matched_df, "id") == [7]
    assert len([path for path in matched_df.inputFiles() if "shard=" in path]) == 1
    assert "BroadcastHashJoin" in get_executed_plan(matched_df)


def test_path_traversal_in_batch_name_is_rejected(spark, folder):
    with pytest.raises(ValueError, match="batch name"):
        BatchTable(spark, folder, SCHEMA).append(rows(), "x/../../other")


@pytest.mark.parametrize("is_sharded", [False, True])
def test_merge_handles_late_rows_replays_and_task_failure(spark, folder, is_sharded):
    shard = col("key") if is_sharded else None
    table = KeyedTable(
        spark, folder, SCHEMA, keys=["key"], newest_by=["version"], shard=shard
    )
    initial_df = rows((1, 1, "old"), (2, 5, "kept"), (None, 1, "no key"))
    table.merge(initial_df)
    table.merge(rows((1, 2, None), (2, 4, "late"), (-3, 1, "new")))
    with pytest.raises(Exception, match="stopped"):
        table.merge(inject_task_failure(table.read()))
    table.merge(initial_df)
    table.merge(rows())
    assert_rows_equal(
        table.read(),
        [(1, 2, None), (2, 5, "kept"), (-3, 1, "new"), (None, 1, "no key")],
    )


def test_merge_rewrites_only_affected_shards(spark, folder):
    table = KeyedTable(
        spark, folder, SCHEMA, keys=["key"], newest_by=["version"], shard=col("key")
    )
    table.merge(rows((1, 1, "a"), (2, 1, "b")))
    table.merge(rows((2, 2, "c")))
    assert files.find(spark, folder, "version=*2/shard=*") == [
        "version=000000002/shard=2"
    ]
    assert table.superseded_folders() == [f"{folder}/version=000000001/shard=2"]
    table.merge(rows((1, 2, "d")))
    assert table.superseded_folders() == [f"{folder}/version=000000001"]


@pytest.mark.usefixtures("as_if_large")
def test_merge_writes_one_file_per_shard(spark, folder):
    table = KeyedTable(
        spark, folder, keys=["id"], newest_by=["version"], shard=col("id") % 20
    )
    table.merge(spark.range(1_000).withColumn("version", lit(1)))
    assert (table.read().count(), len(table.read().inputFiles())) == (1_000, 20)


def test_merge_rewrites_one_hash_shard_for_single_update_and_skips_replayed_or_stale_rows(
    spark, folder
):
    table = KeyedTable(spark, folder, SCHEMA, keys=["key"], newest_by=["version"])
    initial_df = rows(*((key, 1, "a") for key in range(100)))
    for batch_df in (initial_df, rows((7, 2, "b"), (8, 0, "late")), initial_df):
        table.merge(batch_df)
    assert files.find(spark, folder, "version=*") == [
        "version=000000001",
        "version=000000002",
    ]
    assert len(files.find(spark, folder, "version=*1/shard=*")) > 20
    assert (len(files.find(spark, folder, "version=*2/shard=*")), table.count()) == (
        1,
        100,
    )


def test_accumulate_is_idempotent_for_repeated_step(spark, folder):
    table = KeyedTable(
        spark,
        folder,
        "key int, n long, last_step string",
        keys=["key"],
        newest_by=["n"],
    )
    for step, keys in (
        ("a", [1, None]),
        ("a", [1, None]),
        ("b", [None, 2]),
        ("b", [None, 2]),
    ):
        table.accumulate(
            make_df("key int, n long", [(key, 5) for key in keys]),
            step,
            {"n": F.sum("n")},
        )
    assert_rows_equal(table.read().drop("last_step"), [(1, 5), (None, 10), (2, 5)])
