"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random sign vector. A trigram's vector is the product of its letters' vectors, each rotated
by its position, and a text's profile is the sum over its trigrams. A language's prototype is the sum of its training
texts' profiles, and a text is assigned the language whose prototype has the highest cosine similarity.

Sums are order-independent, so training shuffles only one vector per task and language. Prediction needs no shuffle.
"""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from tidemark.llm.arrays import (
    matrix_to_list_array,
    split_batches_by_size,
    hash_integers,
)
from tidemark.tasks import Batches, map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_CHARS_PER_BATCH = 1 << 20
_TRIGRAMS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """Language identification model with one row of ``prototypes`` per entry in ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls, labelled_df: DataFrame, dimensions: int = 2048
    ) -> "LanguageProfiles":
        """Train one prototype per ``lang`` from the full ``text`` of all rows. No other column is read.

        Rows with a null language or no letters are ignored, and duplicate rows count each time. The prototypes are
        sent to every task, so more than ``MAX_LANGUAGES`` languages raises a ``ValueError``.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")

        def compute_partial_sums(batches: Batches) -> Batches:
            sums: dict[str, np.ndarray] = {}
            for batch in split_batches_by_size(
                batches, "text", _CHARS_PER_BATCH, bytes_per_row=256
            ):
                labels = batch["lang"].dictionary_encode()
                profiles = sum_trigram_vectors(
                    batch["text"], labels.indices.to_numpy(), dimensions
                )
                for language, profile in zip(
                    labels.dictionary.to_pylist(), profiles, strict=True
                ):
                    if profile.any():
                        sums[language] = sums.get(language, 0) + profile
            if sums:
                yield pa.record_batch(
                    {
                        "lang": list(sums),
                        "profile": matrix_to_list_array(np.stack(list(sums.values()))),
                    }
                )

        training_df = labelled_df.select("lang", "text").filter(col("lang").isNotNull())
        prototype_rows = sorted(
            map_batches(
                training_df, compute_partial_sums, "lang string, profile array<long>"
            )
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(sort_array(collect_list(struct("dimension", "value")))["value"])
            .take(MAX_LANGUAGES + 1)
        )
        if len(prototype_rows) > MAX_LANGUAGES:
            raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
        prototypes = np.array(
            [prototype for _, prototype in prototype_rows], np.float64
        ).reshape(-1, dimensions)
        return cls(tuple(language for language, _ in prototype_rows), prototypes)

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Classify each row's full ``text``, returning ``doc_id``, ``lang_pred`` and a cosine ``score`` from 0 to 1.

        The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties
        go to the first language in code point order. There is one output row per input row, even for a null or
        duplicate ``doc_id``, and empty input gives empty output. Other columns are ignored regardless of name.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        unit_prototypes = np.vstack(
            [_normalize_rows(self.prototypes), np.zeros(self.prototypes.shape[1])]
        )

        def predict_batches(batches: Batches) -> Batches:
            for batch in split_batches_by_size(
                batches, "text", 512 << 10, bytes_per_row=2048
            ):
                profiles = sum_trigram_vectors(
                    batch["text"], np.arange(batch.num_rows), unit_prototypes.shape[1]
                )
                similarities = np.einsum(
                    "td,ld->tl", _normalize_rows(profiles), unit_prototypes
                )
                scores = similarities.max(axis=1).clip(0, 1)
                similarities[:, -1] = np.where(profiles.any(axis=1), -np.inf, np.inf)
                predictions = labels.take(similarities.argmax(axis=1))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": scores,
                    }
                )

        schema = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
        return map_batches(docs_df.select("doc_id", "text"), predict_batches, schema)


def sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts. ``group_ids`` holds each text's zero-based group.

    Letters are lowercased and all other characters become spaces. Trigrams with two consecutive spaces are skipped,
    which also excludes any that would span two texts.
    """
    padded_texts = [f" {text or ''} " for text in texts.to_pylist()]
    joined_text = "".join(padded_texts)
    offsets = np.cumsum([0, *map(len, padded_texts)])
    profiles = np.zeros((group_ids.max() + 1, dimensions), np.int64)
    for start in range(0, len(joined_text) - 2, _CHARS_PER_BATCH):
        code_points = np.frombuffer(
            joined_text[start : start + _CHARS_PER_BATCH + 2].encode("utf-32-le"),
            np.uint32,
        )
        letters = _build_lowercase_table().take(code_points)
        packed_trigrams = (
            letters[:-2] << _CODE_POINT_BITS | letters[1:-1]
        ) << _CODE_POINT_BITS | letters[2:]
        trigrams = pa.array(packed_trigrams).dictionary_encode()
        n_distinct = len(trigrams.dictionary)
        group_offsets = np.repeat(
            group_ids.astype(np.int64) * n_distinct,
            np.diff((offsets - start).clip(0, len(packed_trigrams))),
        )
        counts = np.bincount(
            group_offsets + trigrams.indices.to_numpy(),
            minlength=len(profiles) * n_distinct,
        )
        profiles += _compute_weighted_sums(
            counts.reshape(-1, n_distinct), trigrams.dictionary.to_numpy(), dimensions
        )
    return profiles


def _compute_weighted_sums(
    counts: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors weighted by ``counts``. A set bit represents -1, so binding is an XOR."""
    letters = np.stack(
        [
            trigrams >> (pos * _CODE_POINT_BITS) & ((1 << _CODE_POINT_BITS) - 1)
            for pos in range(3)
        ]
    )
    alphabet, inverse_indices = np.unique(letters, return_inverse=True)
    letter_vectors = hash_integers(
        hash_integers(alphabet)[:, None] + np.arange(dimensions // 64, dtype=np.uint64)
    )
    trigram_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for pos, letter_indices in enumerate(inverse_indices.reshape(letters.shape)):
        trigram_vectors ^= np.roll(letter_vectors, pos, axis=1)[letter_indices]

    last_is_space, middle_is_space, first_is_space = letters == _SPACE_CODE_POINT
    weights = counts.astype(np.float32) * ~(
        middle_is_space & (first_is_space | last_is_space)
    )
    negative_counts = np.zeros((len(counts), dimensions), np.float32)
    for start in range(0, len(trigrams), _TRIGRAMS_PER_BATCH):
        batch_slice = slice(start, start + _TRIGRAMS_PER_BATCH)
        negative_counts += weights[:, batch_slice] @ np.unpackbits(
            trigram_vectors[batch_slice].view(np.uint8), axis=1
        ).astype(np.float32)
    return (weights.sum(axis=1, keepdims=True) - 2 * negative_counts).astype(np.int64)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of an integer-valued matrix. Zero rows stay zero."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all other characters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(char.lower()[0]) if char.isalpha() else _SPACE_CODE_POINT
            for char in characters
        ),
        np.int64,
    )
