"""Exact substring deduplication: remove long repeated strings from a corpus, keeping only the first occurrence.

Documents are added to a ``SuffixIndex`` in batches. The index returns candidate matches: runs of windows that share
a suffix prefix (``head``) with another run. Candidates are then verified over their full length. Identical runs are
deduplicated by aggregating on their 128-bit fingerprints and keeping the earliest. If several distinct runs remain
for a prefix, their bytes are shuffled to the same partition and compared window by window. A skewed prefix with many
such runs, e.g. at the boundary of a very common passage, is partitioned by window content instead.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    octet_length,
    percentile_approx,
    shiftleft,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.arrays import (
    to_byte_strings,
    flatten_to_bytes,
    to_list_array,
    split_batches_by_size,
)
from tidemark.llm.corpus import get_deduplicated_texts
from tidemark.llm.suffix_index import SuffixIndex
from tidemark.operators.joins import null_safe_join
from tidemark.scratch import new_scratch_path
from tidemark.tasks import Batches, map_batches, get_shuffle_partitions

MIN_REPEAT_BYTES = 100

_TEXT_BYTES_PER_SHARD = 32 << 20
_RUNS_PER_HEAD = 256


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_BYTES,
    depth: int = 32,
    batches: int = 4,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset in ``text``. Substrings may overlap, never cross
    documents and are matched against the original input. Returns one row per id: ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` (end-exclusive), and the ``kept`` bytes. Span boundaries may split multi-byte characters.

    Null text is treated as empty. Duplicate ids resolve to the maximum text, and rows with a null id are dropped
    because they cannot be ordered. Empty input produces empty output. Other columns are ignored. Neither ``depth``
    nor the number of ``batches`` affects the result.
    """
    spark = docs.sparkSession
    docs = get_deduplicated_texts(docs)
    quantiles = percentile_approx("doc_id", [i / batches for i in range(batches)])
    text_bytes, bounds = docs.agg(F.sum(octet_length("text")), quantiles).first()
    shards = max(
        get_shuffle_partitions(spark),
        (text_bytes or 0) // batches // _TEXT_BYTES_PER_SHARD,
    )
    index = SuffixIndex(
        spark, new_scratch_path(spark, "suffixes"), shards, min_length, depth
    )
    for low, high in pairwise(sorted({-(1 << 63), *(bounds or [])[1:], 1 << 63})):
        index.add(docs.filter(col("doc_id").between(low, high - 1)))
    index.discard_levels()
    return cut_repeats(docs, index)


def cut_repeats(
    docs: DataFrame, index: SuffixIndex, runs_per_head: int = _RUNS_PER_HEAD
) -> DataFrame:
    """Like ``remove_repeats``, but use an existing ``index``. ``docs`` must be exactly its documents, once each."""
    # All three joins must use an identical plan, including the filter, so that Spark shuffles the texts only once.
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    matched_runs = _group_runs_by_document(
        index.matches().select("doc_id", _pack_run().alias("run"))
    )

    fingerprint = partial(_fingerprint_runs, index.min_length, index.depth)
    distinct_runs = (
        map_batches(
            texts.join(matched_runs, "doc_id"),
            fingerprint,
            "high long, low long, head long, doc_id long, run long",
        )
        .groupBy("high", "low", "head")
        .agg(F.min(struct("doc_id", "run")).alias("first"))
        .select("head", "first.*")
    )
    shared_prefixes = (
        distinct_runs.groupBy("head")
        .agg(F.count("run").alias("n_runs"))
        .filter("n_runs > 1")
    )
    unique_runs = null_safe_join(
        distinct_runs, shared_prefixes, ["head"], "left_anti"
    ).drop("head")
    candidate_runs = (
        null_safe_join(distinct_runs, shared_prefixes, ["head"])
        .groupBy("doc_id")
        .agg(
            collect_list(
                array("run", when(col("n_runs") <= runs_per_head, col("head")))
            ).alias("rivals")
        )
    )
    segment_schema = "key long, doc_id long, start long, piece binary"
    segments = map_batches(
        texts.join(candidate_runs, "doc_id"),
        partial(_extract_keyed_segments, index.min_length),
        segment_schema,
    )
    segments = segments.repartition("key").sortWithinPartitions(
        "key", "doc_id", "start"
    )
    first_occurrences = map_batches(
        segments,
        partial(_find_first_occurrences, index.min_length),
        "doc_id long, run long",
    )

    original_runs = _group_runs_by_document(unique_runs.union(first_occurrences))
    texts_with_runs = texts.join(matched_runs, "doc_id", "left").join(
        original_runs.toDF("doc_id", "original"), "doc_id", "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_runs, partial(_remove_duplicate_windows, index.min_length), schema
    )


def _pack_run() -> Column:
    """Pack a run into a long: 32 bits for ``start``, 16 for ``count`` and 16 for ``lead``."""
    return (
        shiftleft(col("start").cast("long"), 32)
        + shiftleft(col("count").cast("long"), 16)
        + col("lead")
    )


def _unpack_runs(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unpack lists of runs into row indices, start offsets in the flattened byte buffer, counts and leads."""
    packed = runs.flatten().to_numpy()
    rows = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    return rows, offsets[rows] + (packed >> 32), packed >> 16 & 0xFFFF, packed & 0xFFFF


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(array_distinct(collect_list("run")).alias("runs"))


def _fingerprint_runs(min_length: int, depth: int, batches: Batches) -> Batches:
    """Hash each run's bytes and prefix, keeping the earliest run per fingerprint within each batch."""
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        data, offsets = flatten_to_bytes(batch["text"])
        rows, starts, counts, leads = _unpack_runs(batch["runs"], offsets)
        text, doc_ids = data.tobytes(), batch["doc_id"].to_numpy()[rows]
        run_slices = map(
            slice, starts.tolist(), (starts + counts + min_length - 1).tolist()
        )
        digests = b"".join(map(xxh3_128_digest, map(text.__getitem__, run_slices)))
        sort_order = np.lexsort([starts, doc_ids])
        first_indices = sort_order[
            np.unique(np.frombuffer(digests, "S16")[sort_order], return_index=True)[1]
        ]
        prefix_hashes = np.fromiter(
            (
                _key(text[pos : pos + depth])
                for pos in (starts + leads)[first_indices].tolist()
            ),
            np.int64,
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2)[first_indices].T
        runs = (starts - offsets[rows]) << 32 | counts << 16
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "head": prefix_hashes,
                "doc_id": doc_ids[first_indices],
                "run": runs[first_indices],
            }
        )


def _key(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _sliding_windows(segment: bytes, min_length: int) -> list[bytes]:
    return [
        segment[start : start + min_length]
        for start in range(len(segment) - min_length + 1)
    ]


def _extract_keyed_segments(min_length: int, batches: Batches) -> Batches:
    """Emit each candidate run's bytes keyed by prefix hash. If that is null, emit each window keyed by its own hash."""

    def iter_segments(
        text: bytes, candidate_runs: list[list[int | None]]
    ) -> Iterator[tuple[int, int, bytes]]:
        for run, prefix_hash in candidate_runs:
            start = run >> 32
            segment = text[start : start + (run >> 16 & 0xFFFF) + min_length - 1]
            if prefix_hash is None:
                yield from (
                    (_key(window), pos, window)
                    for pos, window in enumerate(
                        _sliding_windows(segment, min_length), start
                    )
                )
            else:
                yield prefix_hash, start, segment

    for batch in split_batches_by_size(batches, "text", 1 << 20):
        earliest: dict[bytes, tuple[int, int, int]] = {}
        segments_per_doc = map(
            iter_segments, to_byte_strings(batch["text"]), batch["rivals"].to_pylist()
        )
        for doc_id, segments in zip(
            batch["doc_id"].to_pylist(), segments_per_doc, strict=True
        ):
            for key, start, segment in segments:
                earliest[segment] = min(
                    earliest.get(segment, (key, doc_id, start)), (key, doc_id, start)
                )
        columns = [
            *np.array(list(earliest.values()), np.int64).T,
            pa.array(earliest.keys(), pa.binary()),
        ]
        yield pa.record_batch(columns, ["key", "doc_id", "start", "piece"])


def _find_first_occurrences(min_length: int, batches: Batches) -> Batches:
    """Emit runs of windows not seen in an earlier segment of the same key. Input must be sorted by key and position."""
    current_key, seen = None, set()
    for batch in batches:
        first_occurrences = []
        for key, doc_id, start, segment in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if key != current_key:
                current_key, seen = key, set()
            windows = _sliding_windows(segment, min_length)
            for is_duplicate, group in groupby(windows, seen.__contains__):
                count = len(list(group))
                if not is_duplicate:
                    first_occurrences.append((doc_id, start << 32 | count << 16))
                start += count
            seen.update(windows)
        yield pa.record_batch(
            list(np.array(first_occurrences, np.int64).reshape(-1, 2).T),
            ["doc_id", "run"],
        )


def _remove_duplicate_windows(min_length: int, batches: Batches) -> Batches:
    """Remove windows that belong to a matched run and are not a first occurrence."""
    for batch in split_batches_by_size(batches, "text", 4 << 20):
        data, offsets = flatten_to_bytes(batch["text"])
        # Runs in each column are disjoint and original runs lie within matched runs, so the sorted boundaries pair up.
        runs = (_unpack_runs(batch[name], offsets) for name in ("runs", "original"))
        bounds = np.sort(
            np.concatenate(
                [
                    bound
                    for _, starts, counts, _ in runs
                    for bound in (starts, starts + counts)
                ]
            )
        )
        duplicate_ranges = bounds.reshape(-1, 2)[bounds[::2] < bounds[1::2]]
        starts, ends = duplicate_ranges[:, 0], duplicate_ranges[:, 1] + min_length - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        rows = rows[is_gap[:-1]]
        starts, ends = (
            starts[is_gap[:-1]] - offsets[rows],
            ends[is_gap[1:]] - offsets[rows],
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        spans = to_list_array(spans, np.bincount(rows, minlength=batch.num_rows))
        kept_bytes = pa.array(
            map(_remove_spans, to_byte_strings(batch["text"]), spans.to_pylist()),
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": kept_bytes,
            }
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
