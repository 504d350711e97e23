"""Sparse suffix arrays stored as Arrow batches, with task-local sampling, sorting, merge scans and merging.

Suffixes are sampled using minimizers: each window of ``min_length`` bytes selects one suffix starting inside it, based
only on the window's content, and adjacent windows usually select the same one. Identical windows therefore select
suffixes with the same ``depth``-byte prefix, so sorting the sampled suffixes by prefix groups every long repeat.

Each entry holds the prefix (``head``) and the run of windows that selected the suffix: ``count`` consecutive windows
from byte offset ``start`` in ``doc_id``. ``lead`` is the suffix's byte offset within the first window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import GOLDEN_RATIO, flatten_to_bytes

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def sample_suffixes(
    docs: pa.RecordBatch, min_length: int, depth: int
) -> pa.RecordBatch:
    """Return unsorted suffix entries covering every window in the ``text`` of each ``doc_id``."""
    data, offsets = flatten_to_bytes(docs["text"])
    starts, suffixes = _select_minimizers(data, min_length, depth, offsets)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[doc_indices + 1] - min_length + 1
        )
        - starts
    )
    starts, suffixes, doc_indices, counts = (
        values[counts > 0] for values in (starts, suffixes, doc_indices, counts)
    )
    prefixes = np.ndarray(
        max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,)
    )
    return pa.record_batch(
        {
            "head": pa.Array.from_buffers(
                pa.binary(depth),
                len(suffixes),
                [None, pa.py_buffer(prefixes[suffixes])],
            ),
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "count": counts.astype(np.int16),
            "lead": (suffixes - starts).astype(np.int16),
        }
    )


def _select_minimizers(
    data: np.ndarray, min_length: int, depth: int, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of each run and its minimizer: the leftmost suffix whose first eight bytes hash lowest."""
    n_candidates = min_length - depth + 1
    results = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
        n_windows = min(_WINDOWS_PER_BATCH, len(data) - min_length + 1 - batch_start)
        prefix_words = np.ndarray(
            n_windows + n_candidates - 1, "<u8", data, offset=batch_start, strides=(1,)
        )
        ranks = prefix_words * GOLDEN_RATIO & ~_POSITION_MASK | np.arange(
            len(prefix_words), dtype=np.uint64
        )
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered = n_covered + step
        is_start = np.append(True, ranks[1:] != ranks[:-1])
        is_start[
            doc_offsets[
                slice(
                    *np.searchsorted(
                        doc_offsets, [batch_start, batch_start + n_windows]
                    )
                )
            ]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_start)
        results.append(
            batch_start
            + np.stack([starts, (ranks[starts] & _POSITION_MASK).astype(np.int64)])
        )
    return tuple(np.concatenate(results, axis=1))


def get_prefixes(entries: pa.RecordBatch) -> np.ndarray:
    """Return a zero-copy view of the ``head`` column as NumPy byte strings."""
    column = entries["head"]
    width = column.type.byte_width
    return np.frombuffer(
        column.buffers()[1] or b"", f"S{width}", len(column), column.offset * width
    )


def sort_suffixes(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Sort entries by prefix in byte order. Presorted runs are merged in linear time."""
    return entries.take(np.argsort(get_prefixes(entries), kind="stable"))


def deduplicate_by_prefix(
    sorted_entries: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first entry per prefix of a sorted array, and all entries whose prefix occurs more than once."""
    keys = get_prefixes(sorted_entries)
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    return sorted_entries.filter(~equals_previous[:-1]), sorted_entries.filter(
        equals_previous[:-1] | equals_previous[1:]
    )


def merge_scan(
    new_entries: pa.RecordBatch, level: Iterator[pa.RecordBatch]
) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
    """Merge-join sorted entries with a level's blocks. Return unmatched new entries and the matches from both sides."""
    keys = get_prefixes(new_entries)
    is_matched = np.zeros(len(new_entries), bool)
    matches = []
    for block in level:
        block_keys = get_prefixes(block)
        low = np.searchsorted(keys, block_keys[0])
        high = np.searchsorted(keys, block_keys[-1], "right")
        positions = np.searchsorted(block_keys, keys[low:high])
        is_matched[low:high] = block_keys[positions] == keys[low:high]
        matches.append(block.take(positions[is_matched[low:high]]))
    return new_entries.filter(~is_matched), [*matches, new_entries.filter(is_matched)]


def merge(
    left: Iterator[pa.RecordBatch], right: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge two sorted streams of non-empty blocks, keeping one block from each in memory."""
    right_block = next(right, None)
    while right_block is not None and (left_block := next(left, None)) is not None:
        if get_prefixes(left_block)[-1] > get_prefixes(right_block)[-1]:
            left, right, left_block, right_block = right, left, right_block, left_block
        split_index = np.searchsorted(
            get_prefixes(right_block), get_prefixes(left_block)[-1]
        )
        yield sort_suffixes(pa.concat_batches([left_block, right_block[:split_index]]))
        right_block = right_block[split_index:]
    if right_block is not None:
        yield right_block
    yield from right
    yield from left
