"""Word-level token id cache with vectorized lookups over a batch of texts."""

import string
from array import array
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidemark.llm.arrays import hash_integers

_SLOT_BITS = 21
_MAX_ENTRIES = 3_000_000
_WORDS_PER_CALL = 200
# A cache key is a word's bytes padded with 0xFF, which never occurs in UTF-8. Longer words are not cached.
_KEY_BYTES = 24
_PADDING_MASKS = (
    (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None]) * np.uint8(0xFF)
).view(np.uint64)
_HASH_MULTIPLIERS = hash_integers(np.arange(_KEY_BYTES // 8)) | 1
_SEPARATOR = b" \x01 "

_OTHER, _SPACE, _LETTER, _CLOSING = range(4)
_CHARS_BY_CLASS = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _CLOSING: ".,;:!?#$%&*",
}
_BYTE_CLASSES = bytes(
    next((cls for cls in _CHARS_BY_CLASS if chr(byte) in _CHARS_BY_CLASS[cls]), _OTHER)
    for byte in range(256)
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordCache:
    """Direct-mapped cache that encodes texts word by word, calling ``encode_whole`` only on cache misses.

    Words are also split between an ASCII letter and punctuation, and their first letter is lowercased, so that
    "Word," and "word" share an entry. A hash collision evicts the slot's previous word. Memory stays near 100 MB.
    """

    def __init__(self, encode_whole: Callable[[bytes], bytes], dtype: np.dtype) -> None:
        self._encode_whole = encode_whole
        self._dtype = dtype
        self._separator_ids = np.frombuffer(encode_whole(_SEPARATOR), dtype)
        self._clear()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed token ids."""
        if len(self._ends) > _MAX_ENTRIES:
            self._clear()
        joined = bytearray(b" ").join([b"", *texts, b" " * _KEY_BYTES])
        starts, ends = _find_word_boundaries(joined)
        data = np.frombuffer(joined, np.uint8)
        data[starts] = _LOWER_CASE[data[starts]]
        entries = self._entries(bytes(joined), starts, ends)

        buffers = [None, pa.py_buffer(self._ends), pa.py_buffer(self._ids)]
        _, offsets, ids = (
            pa.Array.from_buffers(pa.large_binary(), len(self._ends) - 1, buffers)
            .take(entries)
            .buffers()
        )
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        packed = ids.to_pybytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                np.frombuffer(offsets, np.int64)[word_offsets].tolist()
            )
        ]

    def _clear(self) -> None:
        """Reset the cache. Slots hold a key and an entry index (0 if empty); ``_ends`` delimits each entry's ids."""
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8 + 1), np.uint64)
        self._ids, self._ends = bytearray(), array("q", [0, 0])

    def _entries(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefixes = np.ndarray(
            len(text) - _KEY_BYTES, f"S{_KEY_BYTES}", text, strides=(1,)
        )[starts]
        keys = prefixes.view(np.uint64).reshape(
            -1, _KEY_BYTES // 8
        ) | _PADDING_MASKS.take(ends - starts, 0, mode="clip")
        slots = (hash_integers(keys @ _HASH_MULTIPLIERS) >> (64 - _SLOT_BITS)).view(
            np.int64
        )
        *cached_keys, entries = self._slots.take(slots, 0).T
        is_miss = (entries == 0) | (ends - starts > _KEY_BYTES)
        for cached, requested in zip(cached_keys, keys.T, strict=True):
            is_miss |= cached != requested

        misses = np.flatnonzero(is_miss)
        word_slices = map(slice, starts[misses].tolist(), ends[misses].tolist())
        words = pa.array(
            map(text.__getitem__, word_slices), pa.large_binary()
        ).dictionary_encode()
        entries[misses] = len(self._ends) - 1 + words.indices.to_numpy()
        for offset in range(0, len(words.dictionary), _WORDS_PER_CALL):
            self._add(words.dictionary.slice(offset, _WORDS_PER_CALL).to_pylist())
        cacheable = misses[(ends - starts)[misses] <= _KEY_BYTES]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[cacheable]] = np.column_stack(
            [keys[cacheable], entries[cacheable]]
        )
        return entries

    def _add(self, words: list[bytes]) -> None:
        """Append one entry per word. Encode in a single call for speed, or per word if separators are ambiguous."""
        ids = np.frombuffer(
            self._encode_whole(_SEPARATOR.join([*words, b""])), self._dtype
        )
        separators = (
            np.flatnonzero(ids == self._separator_ids[0])
            if len(self._separator_ids) == 1
            else []
        )
        if len(separators) == len(words):
            packed = np.delete(ids, separators).tobytes()
            ends = (separators - np.arange(len(words))) * ids.itemsize
        else:
            encoded_words = list(map(self._encode_whole, words))
            packed = b"".join(encoded_words)
            ends = np.cumsum(list(map(len, encoded_words)))
        self._ends.extend((len(self._ids) + ends).tolist())
        self._ids += packed


def _find_word_boundaries(text: bytearray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word. ``text`` must begin and end with whitespace."""
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    is_space = byte_classes == _SPACE
    is_split = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _CLOSING)
    is_start = is_space[:-1] > is_space[1:]
    is_end = is_space[:-1] < is_space[1:]
    return (
        np.flatnonzero(is_start | is_split) + 1,
        np.flatnonzero(is_end | is_split) + 1,
    )
