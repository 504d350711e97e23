"""Store token ids in Arrow files as fixed-length sequences and attention masks that support zero-copy reads.

The files use the Arrow IPC file format, which is the stream format plus a footer that locates each batch. Each file
covers one ``doc_id`` range. Its documents are concatenated in ascending order and split into sequences, one per row:

- ``input_ids`` and ``attention_mask``: fixed-size lists. Only a file's last sequence has padding, which is masked.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence and their exclusive end offsets. The EOS token
  cannot serve as a delimiter because it may also occur within a text.

All batches except the last have the same row count, so any sequence can be located from its index. Each task attempt
writes its own file, and a manifest that Spark commits at the end lists the valid files.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from tidemark.llm.arrays import to_byte_strings, to_list_array, split_batches_by_size
from tidemark.llm.corpus import get_deduplicated_texts
from tidemark.llm.tokenizer import Vocabulary
from tidemark.sources.files import (
    STATIC_OVERWRITE_OPTIONS,
    list_committed_folders,
    qualify_path,
    escape_glob,
)
from tidemark.tasks import (
    Batches,
    resolve_arrow_filesystem,
    map_batches,
    get_shuffle_partitions,
)

_MANIFEST_SCHEMA = "file string, part long, n_sequences long, n_tokens long"


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings: ``end_id`` (EOS) follows each document, and ``pad_id`` pads a file's last row."""

    end_id: int
    pad_id: int = 0
    length: int = 2048
    rows_per_batch: int = 256

    def batches(
        self, documents: Iterator[tuple[int, bytes]], dtype: np.dtype
    ) -> Batches:
        """Pack ``dtype``-encoded ``documents`` into sequences, buffering at most one batch plus one document."""
        capacity = self.length * self.rows_per_batch
        eos_bytes = np.array(self.end_id, dtype).tobytes()
        buffer, doc_ends = bytearray(), {}
        for doc_id, ids in documents:
            buffer += ids + eos_bytes
            while len(buffer) > capacity * dtype.itemsize:
                yield self._batch(
                    np.frombuffer(buffer[: capacity * dtype.itemsize], dtype), doc_ends
                )
                del buffer[: capacity * dtype.itemsize]
                doc_ends = {}
            doc_ends[doc_id] = len(buffer) // dtype.itemsize
        if buffer:
            yield self._batch(np.frombuffer(buffer, dtype), doc_ends)

    def _batch(self, ids: np.ndarray, doc_ends: dict[int, int]) -> pa.RecordBatch:
        padded = np.pad(ids, (0, -len(ids) % self.length), constant_values=self.pad_id)
        row_indices, eos_offsets = np.divmod(
            np.fromiter(doc_ends.values(), np.int32) - 1, self.length
        )
        docs_per_row = np.bincount(row_indices, minlength=len(padded) // self.length)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, self.length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), self.length
                ),
                "doc_ids": to_list_array(np.fromiter(doc_ends, np.int64), docs_per_row),
                "doc_ends": to_list_array(eos_offsets + 1, docs_per_row),
            }
        )


class SequenceFile:
    """Random-access reader for one token file, for use in a training data loader. Local files are memory-mapped."""

    def __init__(self, uri: str) -> None:
        arrow_fs, path = resolve_arrow_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(arrow_fs, fs.LocalFileSystem)
            else arrow_fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._rows_per_batch = self._reader.get_batch(0).num_rows
        last_batch_index = self._reader.num_record_batches - 1
        self._rows = (
            last_batch_index * self._rows_per_batch
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(range(self._rows)[number], self._rows_per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, token_offset: int) -> Batches:
        """Yield the file's documents as ``doc_id, start, ids``, with the first starting at ``token_offset``."""
        pending_chunks: list[np.ndarray] = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            n_pending_tokens = sum(map(len, pending_chunks))
            doc_ends = batch["doc_ends"]
            pending_chunks.append(batch["input_ids"].flatten().to_numpy())
            row_starts = (
                pc.list_parent_indices(doc_ends).to_numpy()
                * batch["input_ids"].type.list_size
            )
            offsets = np.concatenate(
                [[0], n_pending_tokens + row_starts + doc_ends.flatten().to_numpy()]
            )
            if len(offsets) > 1:
                ids, remainder = np.split(
                    np.concatenate(pending_chunks).astype(np.int32), offsets[-1:]
                )
                arrays = [
                    batch["doc_ids"].flatten(),
                    token_offset + offsets[:-1],
                    to_list_array(ids, np.diff(offsets)),
                ]
                yield pa.record_batch(arrays, ["doc_id", "start", "ids"])
                token_offset = token_offset + offsets[-1]
                pending_chunks = [remainder]


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files. It must be accessible to both Spark and Arrow from every executor."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        layout: SequenceLayout,
        files: int | None = None,
    ) -> None:
        """Tokenize each ``text`` and write the ids in ``doc_id`` order, by default to one file per shuffle partition.

        A null or empty text produces only the EOS token, and long texts span multiple sequences without truncation.
        Rows are deduplicated by ``doc_id``, keeping the maximum text, and rows with a null ``doc_id`` are dropped.
        Empty input produces no token files. Other columns are ignored. A committed folder is never overwritten.
        """
        if self._is_finished():
            raise FileExistsError(f"{self.folder} already holds token files")
        sorted_docs = (
            get_deduplicated_texts(docs)
            .repartitionByRange(files or get_shuffle_partitions(self.spark), "doc_id")
            .sortWithinPartitions("doc_id")
            .withColumn("part", spark_partition_id())
        )
        write_file = partial(
            _write_file, qualify_path(self.spark, self.folder), vocabulary, layout
        )
        manifest = map_batches(sorted_docs, write_file, _MANIFEST_SCHEMA)
        manifest.write.options(**STATIC_OVERWRITE_OPTIONS).parquet(
            f"{self.folder}/manifest-{uuid.uuid4().hex}"
        )

    def manifest(self) -> DataFrame:
        """Return each file's ``uri``, ``part``, counts and corpus offsets (``first_sequence``, ``first_token``)."""
        if not self._is_finished():
            raise FileNotFoundError(f"{self.folder} holds no finished token files")
        path = f"{self.folder}/{list_committed_folders(self.spark, self.folder, 'manifest-*')[0]}"
        cumulative_window = Window.orderBy("part")
        return (
            self.spark.read.schema(_MANIFEST_SCHEMA)
            .parquet(escape_glob(path))
            .select(
                concat(lit(qualify_path(self.spark, self.folder) + "/"), "file").alias(
                    "uri"
                ),
                "part",
                "n_sequences",
                "n_tokens",
                (
                    F.sum("n_sequences").over(cumulative_window) - col("n_sequences")
                ).alias("first_sequence"),
                (F.sum("n_tokens").over(cumulative_window) - col("n_tokens")).alias(
                    "first_token"
                ),
            )
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read one row per document: ``doc_id``, its token offset in the corpus as ``start``, and its ``ids``.

        ``ids`` is an array, or packed little-endian 32-bit integers if ``as_bytes`` is set.
        """

        def read_files(batches: Batches) -> Batches:
            for file in chain.from_iterable(batch.to_pylist() for batch in batches):
                documents = SequenceFile(file["uri"]).documents(file["first_token"])
                yield from (
                    map(_cast_ids_to_binary, documents) if as_bytes else documents
                )

        files = (
            self.manifest()
            .select("uri", "first_token")
            .repartition(get_shuffle_partitions(self.spark))
        )
        return map_batches(
            files,
            read_files,
            f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}",
        )

    def _is_finished(self) -> bool:
        return bool(list_committed_folders(self.spark, self.folder, "manifest-*"))


def _cast_ids_to_binary(documents: pa.RecordBatch) -> pa.RecordBatch:
    ids = documents["ids"]
    buffers = [
        None,
        pa.py_buffer(ids.offsets.to_numpy() * 4),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return documents.drop_columns("ids").append_column(
        "ids", pa.Array.from_buffers(pa.binary(), len(ids), buffers)
    )


def _write_file(
    folder_uri: str, vocabulary: Vocabulary, layout: SequenceLayout, batches: Batches
) -> Batches:
    if (first_input_batch := next(batches, None)) is None:
        return
    codec = vocabulary.codec()
    part = first_input_batch["part"][0].as_py()
    documents = chain.from_iterable(
        zip(
            batch["doc_id"].to_pylist(),
            codec.encode(to_byte_strings(batch["text"])),
            strict=True,
        )
        for batch in split_batches_by_size(
            chain([first_input_batch], batches), "text", 256 << 10
        )
    )
    sequence_batches = layout.batches(documents, codec.dtype)
    first_batch = next(sequence_batches)
    entry = {
        "file": f"part-{part:06d}-{uuid.uuid4().hex}.arrow",
        "part": part,
        "n_sequences": 0,
        "n_tokens": 0,
    }
    arrow_fs, path = resolve_arrow_filesystem(folder_uri)
    arrow_fs.create_dir(path)
    with arrow_fs.open_output_stream(
        f"{path}/{entry['file']}"
    ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
        for batch in chain([first_batch], sequence_batches):
            writer.write_batch(batch)
            entry["n_sequences"] += batch.num_rows
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
    yield pa.RecordBatch.from_pylist([entry])
