"""An incremental suffix array index, stored in levels using the logarithmic method (Bentley and Saxe, 1980).

Each new batch's suffix array is merge-scanned against every existing level and then becomes a new level. Levels with
the same number of batches are merged, like carries in a binary counter. After n batches there are at most
log2(n) + 1 levels, and each entry has been rewritten at most that many times.

Levels are sharded by a hash of the suffix prefix, so only the new batch is shuffled: one task per shard streams that
shard's files. Suffixes with the same prefix are reported and deduplicated as early as possible, starting on the map
side, so a passage shared by many documents does not cause shard skew.
"""

import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.llm import suffix_arrays
from tidemark.llm.arrays import hash_last_axis, split_batches_by_size, hash_integers
from tidemark.sources.files import (
    STATIC_OVERWRITE_OPTIONS,
    ManagedFolder,
    find,
    list_committed_folders,
    qualify_path,
    escape_glob,
)
from tidemark.tasks import Batches, resolve_arrow_filesystem, map_batches, map_groups

MATCH_SCHEMA = "doc_id long, start int, count short, lead short"

_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
_ENTRIES_PER_BLOCK = 1 << 16
_TEXT_BYTES_PER_SORT = 16 << 20


class SuffixIndex:
    """An index of ``min_length``-byte repeats, stored in ``folder``, which must be accessible to Spark and Arrow.

    Suffixes are sorted by their first ``depth`` bytes. Each shard of a batch must fit in task memory, so set ``shards``
    to one per 32 MB of text in a batch. An index must be reopened with the settings it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        min_length: int = 100,
        depth: int = 32,
    ) -> None:
        if depth % 8 or not 8 <= depth <= min_length < 1 << 15:
            raise ValueError(
                "depth must be a multiple of 8, and min_length from depth to 32,767"
            )
        settings = f"length-{min_length}-depth-{depth}-shards-{shards}"
        if conflicting_settings := set(find(spark, folder, "length-*")) - {settings}:
            raise ValueError(
                f"The index in {folder} was made with other settings: {conflicting_settings.pop()}"
            )
        self._spark = spark
        self._folder = f"{folder}/{settings}"
        self._shards = shards
        self.min_length = min_length
        self.depth = depth
        self._own_levels: dict[str, ManagedFolder] = {}

    def levels(self) -> list[tuple[str, int]]:
        """Return each level's name and batch count, oldest and largest first."""
        names = self._batches()
        sizes = [
            1 << bit
            for bit in reversed(range(len(names).bit_length()))
            if len(names) >> bit & 1
        ]
        return [
            (names[end - 1], size)
            for size, end in zip(sizes, np.cumsum(sizes), strict=True)
        ]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of ``doc_id`` and ``text``. An interrupted call leaves the index unchanged and can be retried.

        Levels written by this instance are deleted once merged. Levels from earlier runs stay on disk.
        """
        levels = self.levels()
        batch_number = sum(size for _, size in levels)
        level_uris = [
            qualify_path(self._spark, f"{self._folder}/levels/{name}")
            for name, _ in levels
        ]
        n_retained = (batch_number + 1).bit_count() - 1
        target = ManagedFolder(
            self._spark, f"{self._folder}/levels", f"batch-{batch_number:08d}"
        )
        name = target.path.rpartition("/")[2]

        partition_suffixes = partial(
            _partition_suffixes, self._shards, self.min_length, self.depth
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        payloads = map_batches(
            texts, partition_suffixes, "shard long, is_match boolean, entries binary"
        )
        # Add a row for every shard, since shards with no new suffixes still need their levels merged.
        payloads = payloads.unionByName(
            self._spark.range(self._shards).toDF("shard"), allowMissingColumns=True
        )
        update_shard = partial(
            _update_shard,
            level_uris,
            n_retained,
            qualify_path(self._spark, target.path),
            self.depth,
        )
        matches = map_groups(payloads, ["shard"], update_shard, MATCH_SCHEMA)
        matches.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            f"{self._folder}/matches/{name}"
        )

        self._own_levels[name] = target
        for merged_level, _ in levels[n_retained:]:
            if merged_level in self._own_levels:
                self._own_levels.pop(merged_level).remove()

    def discard_levels(self) -> None:
        """Delete the levels written by this instance. Matches remain readable, but no more batches can be added."""
        while self._own_levels:
            self._own_levels.popitem()[1].remove()

    def matches(self) -> DataFrame:
        """Return the runs of windows whose suffix shares its prefix with another, as ``MATCH_SCHEMA`` rows.

        Every occurrence of a repeated window is in one of these runs. A run may be returned more than once.
        """
        paths = [
            escape_glob(f"{self._folder}/matches/{name}") for name in self._batches()
        ]
        return self._spark.read.schema(MATCH_SCHEMA).parquet(*paths)

    def _batches(self) -> list[str]:
        """Return the committed batch names in order. Each batch has the same name as the level it wrote."""
        return list_committed_folders(self._spark, f"{self._folder}/matches", "batch-*")


def _partition_suffixes(
    shards: int, min_length: int, depth: int, batches: Batches
) -> Batches:
    """Sort and deduplicate each text chunk's suffixes, then serialize them and their local matches by shard."""
    for docs in split_batches_by_size(batches, "text", _TEXT_BYTES_PER_SORT):
        entries = suffix_arrays.sample_suffixes(docs, min_length, depth)
        distinct, duplicates = suffix_arrays.deduplicate_by_prefix(
            suffix_arrays.sort_suffixes(entries)
        )
        prefix_words = (
            suffix_arrays.get_prefixes(distinct).view("<u8").reshape(-1, depth // 8)
        )
        yield _serialize_by_shard(
            distinct, hash_last_axis(prefix_words) % shards, is_match=False
        )
        yield _serialize_by_shard(
            duplicates.drop_columns("head"),
            hash_integers(duplicates["doc_id"].to_numpy()) % shards,
            is_match=True,
        )


def _serialize_by_shard(
    entries: pa.RecordBatch, shards: np.ndarray, is_match: bool
) -> pa.RecordBatch:
    sort_order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[sort_order], return_index=True)
    entries, payloads = entries.take(sort_order), []
    for start, end in pairwise([*starts, len(entries)]):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), entries.schema, options=_IPC_WRITE_OPTIONS
        ) as writer:
            writer.write_batch(entries[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    columns = [
        shard_ids.astype(np.int64),
        np.full(len(shard_ids), is_match),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["shard", "is_match", "entries"])


def _update_shard(
    levels: list[str], staying: int, target: str, depth: int, parcels: pa.Table
) -> pa.Table:
    """Match a shard's new suffixes against all ``levels``, and merge the unmatched ones with ``levels[staying:]``."""
    filename = f"shard-{parcels['shard'][0]}.arrow"
    empty_docs = pa.record_batch(
        {"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())}
    )
    empty_entries = suffix_arrays.sample_suffixes(empty_docs, depth, depth)
    incoming_batches = {
        False: [empty_entries],
        True: [empty_entries.drop_columns("head")],
    }
    for payload in parcels.drop_null().to_pylist():
        incoming_batches[payload["is_match"]].extend(
            pa.ipc.open_stream(payload["entries"])
        )

    new_entries, duplicates = suffix_arrays.deduplicate_by_prefix(
        suffix_arrays.sort_suffixes(pa.concat_batches(incoming_batches[False]))
    )
    matches = [duplicates]
    for level in levels:
        new_entries, level_matches = suffix_arrays.merge_scan(
            new_entries, _read_blocks(f"{level}/{filename}")
        )
        matches += level_matches
    levels_to_merge = (
        _read_blocks(f"{level}/{filename}") for level in reversed(levels[staying:])
    )
    _write_blocks(
        target,
        filename,
        empty_entries.schema,
        reduce(suffix_arrays.merge, levels_to_merge, _split_into_blocks(new_entries)),
    )
    return pa.Table.from_batches(
        [*incoming_batches[True], *(batch.drop_columns("head") for batch in matches)]
    ).combine_chunks()


def _split_into_blocks(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        entries.slice(start, _ENTRIES_PER_BLOCK)
        for start in range(0, len(entries), _ENTRIES_PER_BLOCK)
    )


def _read_blocks(uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_filesystem(uri)
    with filesystem.open_input_stream(path) as source:
        yield from pa.ipc.open_stream(source)


def _write_blocks(
    folder_uri: str, filename: str, schema: pa.Schema, blocks: Iterator[pa.RecordBatch]
) -> None:
    """Write to a temporary file unique to this attempt, then rename it so a retried task leaves no partial output."""
    filesystem, folder = resolve_arrow_filesystem(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        with pa.ipc.new_stream(sink, schema, options=_IPC_WRITE_OPTIONS) as writer:
            for merged_block in blocks:
                for block in _split_into_blocks(merged_block):
                    writer.write_batch(block)
    filesystem.move(temp_path, f"{folder}/{filename}")
