"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage gets the same boundaries wherever it
occurs. Each duplicate chunk in the corpus is encoded once, from the first document that contains it, and its token ids
are joined to the other documents. Boundaries can fall inside words, so the ids around each one are then repaired: a
window spanning the boundary is re-encoded and widened until its edges match both neighbouring chunks.

The texts are shuffled once, compressed. The only other shuffled data is fingerprints and the ids of shared chunks.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh3_128_digest

from tidemark.llm.arrays import (
    to_byte_strings,
    flatten_to_bytes,
    to_list_array,
    split_batches_by_size,
    hash_integers,
)
from tidemark.llm.tokenizer import Codec, Vocabulary
from tidemark.scratch import materialize_to_parquet
from tidemark.tasks import Batches, map_batches

_GEAR_TABLE = hash_integers(np.arange(256)).astype(np.uint16)
_MIN_CHUNK_BYTES = 64
_INITIAL_WINDOW_RADIUS = 8


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 512,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's ``text``, returning ``doc_id``, ``ids``, ``n_chunks`` and ``n_shared`` (shared chunk count).

    The ids match those from tokenizing the whole text at once, without added special tokens. Null text yields no ids.
    There is one output row per input row, even for a null or duplicate ``doc_id``, and empty input gives empty output.
    Other columns are ignored regardless of name. ``chunk_bytes`` is the approximate mean chunk size.

    ``round_trip`` adds the same column as ``decode``, without needing a second Python worker per task.
    """
    id_field = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"
    # The address is only a join key. Collisions are safe because rows select their chunks by fingerprint.
    keyed_docs_df = docs_df.select(
        "doc_id", xxhash64("doc_id", "text").alias("address"), "text"
    )
    occurrences_df = materialize_to_parquet(
        map_batches(
            keyed_docs_df.drop("doc_id"),
            partial(_fingerprint_chunks, chunk_bytes),
            "address long, chunk binary",
        )
    )
    packed_schema = f"{id_field}, address long, packed binary, edges array<int>"
    # Both joins below must use an identical plan, including the filter, for Spark to reuse the shuffle exchange.
    packed_df = map_batches(
        keyed_docs_df, partial(_pack_chunked_texts, chunk_bytes), packed_schema
    ).filter(col("address").isNotNull())

    owned_chunks_df = (
        occurrences_df.groupBy("chunk")
        .agg(F.min("address").alias("address"), count("*").alias("n_uses"))
        .filter("n_uses > 1")
        .groupBy("address")
        .agg(collect_list("chunk").alias("owned"))
    )
    encoded_chunks_df = map_batches(
        packed_df.join(owned_chunks_df, "address"),
        partial(_encode_owned_chunks, vocabulary),
        "chunk binary, ids binary",
    )
    shared_chunks_df = (
        occurrences_df.join(encoded_chunks_df, "chunk")
        .groupBy("address")
        .agg(collect_set(concat("chunk", "ids")).alias("shared"))
    )

    def assemble_batches(batches: Batches) -> Batches:
        assembled = _assemble_token_ids(vocabulary, batches)
        return _decode_batches(vocabulary, assembled) if round_trip else assembled

    schema = f"{id_field}, ids array<int>, n_chunks long, n_shared long{', decoded string' if round_trip else ''}"
    return map_batches(
        packed_df.join(shared_chunks_df, "address", "left"), assemble_batches, schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, and append the text as the last column, ``decoded``.

    Null ``ids`` yield null text, and null or unknown elements are skipped. An existing ``decoded`` column is replaced.
    """
    encoded_df = encoded_df.drop("decoded")
    schema = StructType([*encoded_df.schema, StructField("decoded", StringType())])
    return map_batches(encoded_df, partial(_decode_batches, vocabulary), schema)


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each text as UTF-8 bytes with its chunk boundaries, from 0 to its length.

    A boundary is placed after a byte where the gear hash of the last 16 bytes is below a threshold. It must not split
    a character, must be far enough from the previous candidate, and needs a space shortly before it to start the
    repair window from.
    """
    data, offsets = flatten_to_bytes(texts)
    rolling_hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        rolling_hashes[width:] += rolling_hashes[:-width] << width
    candidates = np.flatnonzero(rolling_hashes[:-1] < (1 << 16) // chunk_bytes) + 1
    candidates = candidates[data[candidates] & 0xC0 != 0x80]
    start_indices, end_indices = np.searchsorted(
        candidates, [offsets[:-1] + _MIN_CHUNK_BYTES, offsets[1:]]
    )
    for text, text_offset, start_idx, end_idx in zip(
        to_byte_strings(texts), offsets[:-1], start_indices, end_indices, strict=True
    ):
        boundaries = [
            pos
            for prev_pos, pos in pairwise(
                [0, *(candidates[start_idx:end_idx] - text_offset).tolist()]
            )
            if pos - prev_pos >= _MIN_CHUNK_BYTES
            and b" " in text[pos - _MIN_CHUNK_BYTES : pos - _INITIAL_WINDOW_RADIUS]
        ]
        yield text, [0, *boundaries, len(text)] if text else [0]


def merge_chunk_tokens(
    codec: Codec,
    text: bytes,
    boundaries: Sequence[int],
    token_cache: Mapping[bytes, bytes],
) -> bytearray:
    """Merge the per-chunk ids in ``token_cache`` into the packed token ids of ``text``.

    The window around a chunk boundary starts and ends at spaces, and is looked up in the cache before being encoded.
    It matches a side when that side has a token boundary at the window's edge, and the token there is the same with
    and without the other side.
    """
    ids = bytearray()
    bytes_per_id = codec.dtype.itemsize
    for boundary, end in pairwise(boundaries):
        chunk_ids = token_cache[text[boundary:end]]
        radius = _INITIAL_WINDOW_RADIUS
        while boundary:
            left_text, right_text, window_text = _get_boundary_window(
                text, boundary, end, radius
            )
            left_ids, right_ids, window_ids = (
                token_cache.get(part) or codec.encode_whole(part)
                for part in (left_text, right_text, window_text)
            )
            left_matches = len(left_text) == boundary or (
                ids.endswith(left_ids)
                and window_ids.startswith(left_ids[:bytes_per_id])
            )
            right_matches = len(right_text) == end - boundary or (
                chunk_ids.startswith(right_ids)
                and window_ids.endswith(right_ids[-bytes_per_id:])
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left_ids) :], chunk_ids = (
                    window_ids,
                    chunk_ids[len(right_ids) :],
                )
                break
            radius *= 2
        ids += chunk_ids
    return ids


def _get_boundary_window(
    text: bytes, boundary: int, end: int, radius: int
) -> tuple[bytes, bytes, bytes]:
    """Return the left, right and full window around a boundary, to the first spaces past ``radius``, capped at ``end``."""
    window_start = max(text.rfind(b" ", 0, max(boundary - radius, 0)), 0)
    window_end = (
        space_pos
        if (space_pos := text.find(b" ", boundary + radius, end)) >= 0
        else end
    )
    return (
        text[window_start:boundary],
        text[boundary:window_end],
        text[window_start:window_end],
    )


def _fingerprint_chunks(chunk_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        fingerprints, chunk_counts = [], []
        for text, boundaries in chunk_texts(batch["text"], chunk_bytes):
            fingerprints += (
                xxh3_128_digest(text[start:end]) for start, end in pairwise(boundaries)
            )
            chunk_counts.append(len(boundaries) - 1)
        addresses = np.repeat(batch["address"].to_numpy(), chunk_counts)
        yield pa.record_batch(
            {"address": addresses, "chunk": pa.array(fingerprints, pa.binary())}
        )


def _pack_chunked_texts(chunk_bytes: int, batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor().compress
    for batch in split_batches_by_size(batches, "text", 1 << 20):
        texts, boundaries = zip(*chunk_texts(batch["text"], chunk_bytes), strict=True)
        packed_batch = batch.drop_columns("text").append_column(
            "packed", pa.array(map(compress, texts), pa.binary())
        )
        yield packed_batch.append_column(
            "edges", pa.array(boundaries, pa.list_(pa.int32()))
        )


def _unpack_chunked_texts(
    batch: pa.RecordBatch, list_column: str
) -> Iterator[tuple[bytes, list[int], list[bytes] | None]]:
    """Iterate over each row's decompressed text, chunk boundaries and ``list_column`` value."""
    texts = map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist())
    return zip(
        texts, batch["edges"].to_pylist(), batch[list_column].to_pylist(), strict=True
    )


def _chunks_by_fingerprint(text: bytes, boundaries: list[int]) -> dict[bytes, bytes]:
    return {
        xxh3_128_digest(text[start:end]): text[start:end]
        for start, end in pairwise(boundaries)
    }


def _encode_owned_chunks(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "packed", 512 << 10):
        chunks_to_encode = {}
        for text, boundaries, owned_fingerprints in _unpack_chunked_texts(
            batch, "owned"
        ):
            chunks = _chunks_by_fingerprint(text, boundaries)
            chunks_to_encode |= {
                fingerprint: chunks[fingerprint]
                for fingerprint in owned_fingerprints
                if fingerprint in chunks
            }
        ids = pa.array(
            vocabulary.codec().encode(list(chunks_to_encode.values())), pa.binary()
        )
        yield pa.record_batch(
            {"chunk": pa.array(chunks_to_encode.keys(), pa.binary()), "ids": ids}
        )


def _assemble_token_ids(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "packed", 128 << 10):
        codec, documents = vocabulary.codec(), list(
            _unpack_chunked_texts(batch, "shared")
        )
        token_cache, texts_to_encode, n_shared = {}, [], []
        for text, boundaries, shared_entries in documents:
            chunks = _chunks_by_fingerprint(text, boundaries) if shared_entries else {}
            token_cache |= {
                chunks[entry[:16]]: entry[16:]
                for entry in shared_entries or ()
                if entry[:16] in chunks
            }
            uncached_chunks = [
                chunk
                for start, end in pairwise(boundaries)
                if (chunk := text[start:end]) not in token_cache
            ]
            texts_to_encode += uncached_chunks
            texts_to_encode += (
                part
                for boundary, end in pairwise(boundaries[1:])
                for part in _get_boundary_window(
                    text, boundary, end, _INITIAL_WINDOW_RADIUS
                )
            )
            n_shared.append(len(boundaries) - 1 - len(uncached_chunks))
        token_cache |= zip(texts_to_encode, codec.encode(texts_to_encode), strict=True)

        ids_per_doc = [
            np.frombuffer(
                merge_chunk_tokens(codec, text, boundaries, token_cache), codec.dtype
            )
            for text, boundaries, _ in documents
        ]
        ids = to_list_array(
            np.concatenate(ids_per_doc).astype(np.int32), list(map(len, ids_per_doc))
        )
        n_chunks = [len(boundaries) - 1 for _, boundaries, _ in documents]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_chunks": n_chunks,
                "n_shared": n_shared,
            }
        )


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in batches:
        yield batch.append_column("decoded", vocabulary.codec().decode(batch["ids"]))
