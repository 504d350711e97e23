"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

In an odd sketch (Mitzenmacher, Pagh and Pham, 2014), each MinHash sample flips one bit of a bitmap. Samples that
two documents share cancel in the XOR of their bitmaps, so its population count estimates how many differ, most
precisely when few do. A second bitmap is built the same way from all shingles. Its Hamming distance is a lower bound
on the number of differing shingles, which safely prunes short texts just below the threshold.

Large duplicate clusters are never expanded into all pairs:

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. A shingle unique to one document cannot be in any intersection. This gives an upper bound on each document's
   similarity to any other, and documents that cannot reach the threshold are pruned from their buckets.
3. Each document is compared with the leaders of its buckets. A leader has the fewest unique shingles and so is
   closest to the original text, which means this step clusters nearly all near-duplicates.
4. The remaining candidate pairs share a bucket but are in different connected components. They are generated with
   a salted join, filtered by the bounds and odd sketches, and then verified. Bucket sizes are not capped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.arrays import (
    GOLDEN_RATIO,
    to_byte_strings,
    hash_last_axis,
    matrix_to_list_array,
    split_batches_by_size,
    hash_integers,
)
from tidemark.llm.corpus import deduplicate_by_id, get_deduplicated_texts
from tidemark.operators.graph import connected_components
from tidemark.operators.joins import many_to_many_join, null_safe_join
from tidemark.scratch import materialize_to_parquet, materialize_with_cleanup
from tidemark.tasks import Batches, map_batches, map_groups

_COUNT_COLUMNS = ("n_shingles", "n_shared")
_BITMAP_COLUMNS = ("parity", "set_parity")
_SHINGLES_PER_BATCH = 512
_SHINGLES_PER_CELL = 1_000_000
_SAFETY_DEVIATIONS = 5


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the 64-bit hashes of a document's ``shingle_words``-word shingles, after ASCII lowercasing.
    A shorter text is a single shingle. A null or blank text has an empty set and matches nothing. There are no false
    positives; the default bands miss about three pairs per million at exactly 0.8, and far fewer above it.

    Texts are never truncated. Rows that share an id are treated as one document with the maximum text, and rows
    with a null id are not compared. Empty input gives empty output. Other columns are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    samples_per_band: int = 6
    sketch_bits: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Needs a threshold in (0, 1], shingles of a word or more, and whole 64-bit sketch words"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each id."""
        docs = get_deduplicated_texts(docs)
        sketches = materialize_to_parquet(self.sketches(docs))
        representatives = (
            sketches.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("original"))
        )
        bucket_members = materialize_to_parquet(
            _find_shared_buckets(
                sketches.join(
                    representatives, col("doc_id") == col("original"), "left_semi"
                )
            )
        )
        texts = materialize_to_parquet(
            docs.join(bucket_members.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        candidates = materialize_to_parquet(self._hopefuls(sketches, texts))
        bucket_members = materialize_to_parquet(
            bucket_members.join(candidates.select("doc_id", *_COUNT_COLUMNS), "doc_id")
        )

        leader_components = connected_components(
            self._confirm(self._leader_pairs(bucket_members, candidates), texts)
        )
        bucket_members = _replace_ids_with_roots(
            bucket_members.withColumn("class", col("doc_id")),
            "class",
            leader_components,
        )
        cross_edges = self._confirm(
            self._pairs_across_classes(bucket_members, candidates), texts
        )
        cross_edges = _replace_ids_with_roots(
            _replace_ids_with_roots(cross_edges, "doc_id", leader_components),
            "other",
            leader_components,
        )
        merged_components = connected_components(cross_edges)

        assignments = null_safe_join(
            sketches, representatives, ["set_key"], "left"
        ).select(
            "doc_id", "n_shingles", coalesce("original", "doc_id").alias("component_id")
        )
        assignments = _replace_ids_with_roots(
            _replace_ids_with_roots(assignments, "component_id", leader_components),
            "component_id",
            merged_components,
        )
        return assignments.withColumn("kept", col("doc_id") == col("component_id"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each component, plus all rows with a null id, unchanged."""
        duplicate_ids = materialize_with_cleanup(
            docs.sparkSession,
            lambda: self.classes(docs).filter("NOT kept").select("doc_id"),
        )
        rows = docs.select("doc_id", "text", struct("*").alias("row"))
        deduplicated = deduplicate_by_id(rows).join(
            duplicate_ids, "doc_id", "left_anti"
        )
        return deduplicated.unionByName(rows.filter(col("doc_id").isNull())).select(
            "row.*"
        )

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, shingle set size, digest and bitmap, ``buckets`` and odd sketch ``parity``."""
        word_fields = ", ".join(f"{word}: long" for word in self._bitmap_words)
        bitmap_fields = ", ".join(
            f"{name} struct<{word_fields}>" for name in _BITMAP_COLUMNS
        )
        schema = f"doc_id long, n_shingles long, set_key binary, buckets array<long>, {bitmap_fields}"
        return map_batches(
            docs.select(col("doc_id").cast("long"), "text"), self._sketch, schema
        )

    def estimate(self, parity: Column, other_parity: Column) -> Column:
        """Estimate the Jaccard similarity from two odd sketches."""
        hamming_distance = self._differing_bits(parity, other_parity)
        unmatched_samples = (
            -self.sketch_bits / 2 * log(1 - 2 * hamming_distance / self.sketch_bits)
        )
        return greatest(1 - unmatched_samples / (2 * self._samples), lit(0.0))

    def _differing_bits(self, left: Column, right: Column) -> Column:
        return sum(
            bit_count(left[word].bitwiseXOR(right[word])) for word in self._bitmap_words
        )

    def _fewest_common(self, total_size: Column) -> Column:
        """Return the minimum overlap of two matching sets whose sizes sum to ``total_size``, less a rounding margin."""
        return total_size * (self.threshold / (1 + self.threshold) - 1e-12)

    @property
    def _bitmap_words(self) -> list[str]:
        """Field names of the bitmap struct. With an array, the generated join code is too large to compile."""
        return [f"word_{index}" for index in range(self.sketch_bits // 64)]

    @property
    def _samples(self) -> int:
        return self.bands * self.samples_per_band

    @property
    def _lowest_estimate(self) -> float:
        """Lower confidence bound on the estimate for a pair at the threshold, given sampling and collision noise."""
        sampling_variance = self.threshold * (1 - self.threshold) / self._samples
        load = 8 * self._samples * (1 - self.threshold) / self.sketch_bits
        collision_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self._samples) ** 2
        )
        return self.threshold - _SAFETY_DEVIATIONS * math.sqrt(
            sampling_variance + collision_variance
        )

    def _shingles(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        shingles = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            shingles = (
                shingles * GOLDEN_RATIO + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(shingles)
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def _sketch(self, batches: Batches) -> Batches:
        sample_indices = np.arange(self._samples, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        permutations = hash_integers(sample_indices).astype(np.uint32) | 1
        for batch in split_batches_by_size(
            batches, "text", 2 << 20, bytes_per_row=self.sketch_bits
        ):
            shingle_sets = [
                self._shingles(text) for text in to_byte_strings(batch["text"])
            ]
            signatures = np.full(
                (len(shingle_sets), self._samples), 0xFFFFFFFF, np.uint32
            )
            for signature, shingles in zip(signatures, shingle_sets, strict=True):
                values = (shingles >> 32).astype(np.uint32) | 1
                for start in range(0, len(values), _SHINGLES_PER_BATCH):
                    permuted = (
                        values[start : start + _SHINGLES_PER_BATCH, None] * permutations
                    )
                    np.minimum(signature, permuted.min(axis=0), out=signature)
            samples = sample_indices << 32 | signatures
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_key": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": matrix_to_list_array(
                        hash_last_axis(
                            samples.reshape(len(shingle_sets), self.bands, -1)
                        ).view(np.int64)
                    ),
                    "parity": self._fold(hash_integers(samples)),
                    "set_parity": self._fold(shingle_sets),
                }
            )

    def _fold(self, hashes_by_document: Sequence[np.ndarray]) -> pa.StructArray:
        """Build a parity bitmap for each document, flipping one bit per hash."""
        bitmaps = np.empty((len(hashes_by_document), self.sketch_bits), np.uint8)
        for bitmap, hashes in zip(bitmaps, hashes_by_document, strict=True):
            bit_positions = (hashes >> 32) * self.sketch_bits >> 32
            bitmap[:] = (
                np.bincount(bit_positions.view(np.int64), minlength=self.sketch_bits)
                & 1
            )
        return pa.StructArray.from_arrays(
            list(np.packbits(bitmaps, axis=1).view(np.int64).T), self._bitmap_words
        )

    def _hopefuls(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the sketches of the ``texts`` with enough shared shingles (``n_shared``) to reach the threshold."""

        def explode_shingles(batches: Batches) -> Batches:
            for batch in split_batches_by_size(batches, "text", 2 << 20):
                shingle_sets = [
                    self._shingles(text).view(np.int64)
                    for text in to_byte_strings(batch["text"])
                ]
                doc_ids = np.repeat(
                    batch["doc_id"].to_numpy(), list(map(len, shingle_sets))
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets)}
                )

        unshared_counts = (
            map_batches(texts, explode_shingles, "doc_id long, shingle long")
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_docs"))
            .groupBy("doc_id")
            .agg(count_if(col("n_docs") == 1).alias("n_private"))
        )
        return (
            sketches.join(texts.select("doc_id"), "doc_id", "left_semi")
            .join(unshared_counts, "doc_id", "left")
            .withColumn("n_shared", col("n_shingles") - zeroifnull("n_private"))
            .select("doc_id", *_COUNT_COLUMNS, *_BITMAP_COLUMNS)
            .filter(col("n_shared") >= floor(self.threshold * col("n_shingles")))
        )

    def _plausible(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by the overlap bounds and odd sketch estimate, and add their verification cost as ``work``."""
        total_size = col("n_shingles") + col("other_n_shingles")
        min_differing = self._differing_bits(col("set_parity"), col("other_set_parity"))
        return (
            pairs.filter(
                least("n_shared", "other_n_shared") >= self._fewest_common(total_size)
            )
            .filter((total_size - min_differing) / 2 >= self._fewest_common(total_size))
            .filter(
                self.estimate(col("parity"), col("other_parity"))
                >= self._lowest_estimate
            )
            .select("doc_id", "other", total_size.alias("work"))
        )

    def _leader_pairs(
        self, bucket_members: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return candidate pairs between each document and the leaders of its buckets."""
        rank = struct(col("n_shingles") - col("n_shared"), "doc_id")
        leaders = bucket_members.groupBy("bucket").agg(
            F.min(rank)["doc_id"].alias("other")
        )
        pairs = (
            null_safe_join(bucket_members, leaders, ["bucket"])
            .filter("doc_id != other")
            .select("doc_id", "other")
            .distinct()
        )
        return self._plausible(
            pairs.join(candidates, "doc_id").join(
                _rename_for_self_join(candidates), "other"
            )
        )

    def _pairs_across_classes(
        self, bucket_members: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return candidate pairs that share a bucket but belong to different components.

        A bucket's largest component is never self-joined. Documents that cannot match even its shortest are skipped.
        """
        largest_component = F.max(struct("n_members", "class"))["class"].alias(
            "largest"
        )
        multi_component_buckets = (
            bucket_members.groupBy("bucket", "class")
            .agg(count("*").alias("n_members"), F.min("n_shingles").alias("shortest"))
            .groupBy("bucket")
            .agg(
                largest_component,
                F.min("shortest").alias("shortest"),
                count("*").alias("n_classes"),
            )
            .filter("n_classes > 1")
        )
        eligible_members = materialize_to_parquet(
            null_safe_join(bucket_members, multi_component_buckets, ["bucket"])
            .filter(
                col("n_shared")
                >= self._fewest_common(col("n_shingles") + col("shortest"))
            )
            .select("bucket", "doc_id", "class", "largest")
            .join(candidates, "doc_id")
        )
        pairs = many_to_many_join(
            eligible_members.filter("class != largest"),
            _rename_for_self_join(eligible_members.drop("largest")),
            ["bucket"],
        )
        pairs = self._plausible(
            pairs.filter("other_class = largest OR other_class < class")
        )
        id_columns = "doc_id", "other"
        return pairs.select(
            greatest(*id_columns).alias("doc_id"),
            least(*id_columns).alias("other"),
            "work",
        ).distinct()

    def _confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold.

        Pairs are hash-partitioned into a grid by their two ids, so a text is shuffled to a cell only once, however
        many of its pairs are there. Cells skewed by a frequently paired document are salted.
        """
        pairs = materialize_to_parquet(pairs)
        grid_size = (
            math.isqrt((pairs.agg(F.sum("work")).first()[0] or 0) // _SHINGLES_PER_CELL)
            + 2
        )
        grid_row, grid_column = (
            pmod(xxhash64(id_column), lit(grid_size))
            for id_column in ("doc_id", "other")
        )
        pairs = pairs.withColumn("cell", grid_row * grid_size + grid_column)
        salt_counts = pairs.groupBy("cell").agg(
            ceil(F.sum("work") / _SHINGLES_PER_CELL).alias("salts")
        )
        endpoints = null_safe_join(pairs, salt_counts, ["cell"]).select(
            "cell",
            pmod(xxhash64("doc_id", "other"), col("salts")).alias("salt"),
            explode(array("doc_id", "other")).alias("doc_id"),
            "other",
        )
        adjacency_lists = endpoints.groupBy("cell", "salt", "doc_id").agg(
            collect_list(nullif("other", "doc_id")).alias("others")
        )
        return map_groups(
            adjacency_lists.join(texts, "doc_id"),
            ["cell", "salt"],
            self._confirm_cell,
            "doc_id long, other long",
        )

    def _confirm_cell(self, cell: pa.Table) -> pa.Table:
        doc_ids = cell["doc_id"].to_pylist()
        threshold = Fraction(str(self.threshold))
        shingle_sets = dict(
            zip(
                doc_ids, map(self._shingles, to_byte_strings(cell["text"])), strict=True
            )
        )
        matches = []
        for doc_id, other_ids in zip(doc_ids, cell["others"].to_pylist(), strict=True):
            for other_id in other_ids:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[doc_id], shingle_sets[other_id], assume_unique=True
                    )
                )
                if overlap * threshold.denominator >= threshold.numerator * (
                    len(shingle_sets[doc_id]) + len(shingle_sets[other_id]) - overlap
                ):
                    matches.append((doc_id, other_id))
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
        )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` rows for the buckets with at least two documents."""
    bucket_members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    return null_safe_join(
        bucket_members,
        bucket_members.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        "left_semi",
    )


def _rename_for_self_join(df: DataFrame) -> DataFrame:
    renames = {
        name: f"other_{name}" for name in (*_COUNT_COLUMNS, *_BITMAP_COLUMNS, "class")
    }
    return df.withColumnsRenamed({"doc_id": "other", **renames})


def _replace_ids_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its component root, if it has one."""
    joined = df.join(roots, col(column) == col("node"), "left")
    return joined.withColumn(column, coalesce("root", column)).drop("node", "root")
