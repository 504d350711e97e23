"""Small NumPy and Arrow tools for code that runs in tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Well-mixed unsigned 64-bit hashes of integers, the same on every machine."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def hash_last_axis(values: np.ndarray) -> np.ndarray:
    """One hash for each innermost row of integers."""
    hashes = np.zeros(values.shape[:-1], np.uint64)
    for column in np.moveaxis(values, -1, 0):
        hashes = hash_integers(hashes ^ column.astype(np.uint64))
    return hashes


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    bytes_per_row: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``max_bytes`` of a text column, counting ``bytes_per_row`` on top."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + bytes_per_row
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def to_byte_strings(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts as UTF-8, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as a list."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
