"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives or false positives.

Unit vectors with cosine similarity of at least c are within a squared distance of 2 - 2c. A random rotation preserves
that distance and spreads it across the coordinates. If the coordinates are split into b blocks, some block contributes
at most 1/b of it. A range join in each low-dimensional block therefore yields all true pairs, which are then verified.

Each block's join is partitioned by a grid over its leading coordinates. A vector is replicated to every cell within
half the radius, and skewed cells are salted into tiles. A pair is assigned to the first block in which it is within
the radius, and to the cell of that block containing its midpoint. Each pair is thus counted once and never shuffled:
a tile returns only a link count and a local component for each vector. Rotated coordinates are quantized to integers,
with the radius widened to cover the rounding error, so that all tasks agree exactly on each pair's assignment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tidemark.llm.arrays import to_list_array, matrix_to_list_array
from tidemark.llm.corpus import deduplicate_by_id
from tidemark.operators.graph import connected_components
from tidemark.operators.joins import null_safe_join
from tidemark.scratch import materialize_to_parquet
from tidemark.tasks import Batches, map_batches, map_groups

_SCALE = 1 << 14
# A cell id is the block index followed by one byte per grid axis.
_CELLS_PER_AXIS = 256
_ROWS_PER_SWEEP = 128
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarVectors:
    """Links rows (``vec_id``, ``embedding``, ``label``) with equal labels and cosine similarity >= ``min_cosine``.

    A vector has no links if it is null or zero, has a null label, or contains a null or non-finite element. Vectors
    of different dimensions are never linked. Identical vectors are deduplicated for the join but counted individually.
    Duplicate ids resolve to the maximum vector, and rows with a null id are dropped. Empty input produces empty
    output. Other columns are ignored. ``block_dims``, ``grid_dims`` and ``tile_rows`` affect only performance.
    """

    min_cosine: float = 0.93
    block_dims: int = 8
    grid_dims: int = 2
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1 or not 1 <= self.grid_dims <= min(
            self.block_dims, 6
        ):
            raise ValueError(
                "Needs a cosine from -1 to 1, and 1 to 6 grid dimensions that fit in a block"
            )

    def classes(self, vectors: DataFrame) -> DataFrame:
        """Return each ``vec_id`` with ``n_links``, ``component_id`` (the smallest connected id) and a ``kept`` flag."""
        vectors = deduplicate_by_id(
            vectors.select(col("vec_id").cast("long"), "embedding", "label"), "vec_id"
        )
        is_finite = forall(
            "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
        )
        distinct_vectors = materialize_to_parquet(
            vectors.filter(
                col("label").isNotNull()
                & is_finite
                & exists("embedding", lambda value: value != 0)
            )
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        tile_keys = ["label", "dims", "cell", "low_stripe", "high_stripe"]
        tile_results = materialize_to_parquet(
            map_groups(
                self._tiles(distinct_vectors),
                tile_keys,
                self._join_tile,
                "node long, n_links long, root long",
            )
        )
        link_counts = tile_results.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        components = distinct_vectors.join(link_counts, "node", "left").join(
            connected_components(tile_results.select("node", "root")), "node", "left"
        )
        component_id = coalesce("root", "node", "vec_id")
        return null_safe_join(
            vectors, components, ["label", "embedding"], "left"
        ).select(
            "vec_id",
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )

    def _tiles(self, distinct_vectors: DataFrame) -> DataFrame:
        schema = f"{distinct_vectors.schema.toNullable().toDDL()}, rotated array<short>, cells array<long>"
        vectors_with_cells = materialize_to_parquet(
            map_batches(distinct_vectors, self._place, schema)
        )
        cell_members = vectors_with_cells.withColumns(
            {"dims": size("embedding"), "cell": explode("cells")}
        ).drop("cells")
        cell_keys = ["label", "dims", "cell"]
        stripe_counts = cell_members.groupBy(*cell_keys).agg(
            ceil(count("*") / self.tile_rows).alias("stripes")
        )
        return (
            null_safe_join(
                cell_members,
                materialize_to_parquet(stripe_counts.filter("stripes > 1")),
                cell_keys,
                "left",
            )
            .fillna(1, ["stripes"])
            .withColumn("stripe", pmod(xxhash64("node"), col("stripes")))
            .withColumn("met", explode(sequence(lit(0), col("stripes") - 1)))
            .withColumns(
                {
                    "low_stripe": least("stripe", "met"),
                    "high_stripe": greatest("stripe", "met"),
                }
            )
            .drop("stripes", "met")
        )

    def _geometry(self, dims: int) -> tuple[int, float, int]:
        """Return the number of blocks, plus the search radius and cell size in quantized coordinates."""
        n_blocks = math.ceil(dims / self.block_dims)
        radius = (
            _SCALE * math.sqrt((2 - 2 * self.min_cosine) / n_blocks)
            + math.sqrt(self.block_dims)
            + 1
        )
        return (
            n_blocks,
            radius,
            max(math.ceil(2 * radius), 4 * _SCALE // _CELLS_PER_AXIS),
        )

    def _cell_numbers(
        self, block: np.ndarray | int, cell_coords: np.ndarray
    ) -> np.ndarray:
        weights = _CELLS_PER_AXIS ** np.arange(self.grid_dims + 1)
        return (
            block * weights[-1]
            + (cell_coords.astype(np.int64) + _CELLS_PER_AXIS // 2) @ weights[:-1]
        )

    def _place(self, batches: Batches) -> Batches:
        for input_batch in batches:
            lengths = input_batch["embedding"].value_lengths()
            for dims in pc.unique(lengths).to_pylist():
                batch = input_batch.filter(pc.equal(lengths, dims))
                n_blocks, radius, cell_size = self._geometry(dims)
                vectors, norms = _to_scaled_matrix(batch["embedding"])
                rotated = np.rint(
                    vectors
                    / norms[:, None]
                    @ _build_rotation_matrix(n_blocks * self.block_dims)[:dims]
                    * _SCALE
                )
                # Array axes: (vector, block, neighbouring cell, coordinate).
                points = rotated.reshape(len(batch), n_blocks, 1, -1)[
                    ..., : self.grid_dims
                ]
                cell_coords = (points - radius / 2) // cell_size + list(
                    product((0, 1), repeat=self.grid_dims)
                )
                deltas = points - points.clip(
                    cell_coords * cell_size, (cell_coords + 1) * cell_size
                )
                is_near = (deltas**2).sum(axis=-1) <= radius**2 / 4
                cell_ids = self._cell_numbers(
                    np.arange(n_blocks)[:, None], cell_coords
                )[is_near]
                batch = batch.append_column(
                    "rotated", matrix_to_list_array(rotated.astype(np.int16))
                )
                yield batch.append_column(
                    "cells", to_list_array(cell_ids, is_near.sum(axis=(1, 2)))
                )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node").combine_chunks().to_batches()[0]
        vectors, norms = _to_scaled_matrix(tile["embedding"])
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for candidates in self._range_join(tile):
            for left, right in np.array_split(
                candidates, candidates.shape[1] // _PAIRS_PER_BATCH + 1, axis=1
            ):
                cosines = (vectors[left] * vectors[right]).sum(axis=1) / (
                    norms[left] * norms[right]
                )
                left = left[cosines >= self.min_cosine]
                right = right[cosines >= self.min_cosine]
                np.add.at(n_links, left, copy_counts[right])
                np.add.at(n_links, right, copy_counts[left])
                roots = _union_components(roots, left, right)
        return pa.table(
            {"node": nodes, "n_links": n_links, "root": nodes[roots]}
        ).filter(n_links > 0)

    def _range_join(self, tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the candidate row pairs assigned to this tile, using a sweep along the block's last coordinate."""
        key = tile.select(["dims", "cell", "low_stripe", "high_stripe"])[
            :1
        ].to_pylist()[0]
        n_blocks, radius, cell_size = self._geometry(key["dims"])
        block = key["cell"] // _CELLS_PER_AXIS**self.grid_dims
        rotated = (
            tile["rotated"]
            .flatten()
            .to_numpy()
            .reshape(len(tile), n_blocks, -1)
            .astype(np.float64)
        )
        points = rotated[:, block]
        stripes = tile["stripe"].to_numpy()
        squared_norms = (points**2).sum(axis=1)
        sort_order = np.argsort(points[:, -1])
        probes, targets = (
            sort_order[stripes[sort_order] == key[name]]
            for name in ("low_stripe", "high_stripe")
        )
        for start in range(0, len(probes), _ROWS_PER_SWEEP):
            probe_rows = probes[start : start + _ROWS_PER_SWEEP]
            sweep_bounds = (
                points[probe_rows[0], -1] - radius,
                points[probe_rows[-1], -1] + radius + 1,
            )
            target_rows = targets[
                slice(*np.searchsorted(points[targets, -1], sweep_bounds))
            ]
            squared_distances = (
                squared_norms[probe_rows, None]
                + squared_norms[target_rows]
                - 2 * points[probe_rows] @ points[target_rows].T
            )
            rows, columns = np.nonzero(squared_distances <= radius**2)
            pairs = np.stack([probe_rows[rows], target_rows[columns]])
            pairs = pairs[
                :, (pairs[0] < pairs[1]) | (key["low_stripe"] != key["high_stripe"])
            ]
            midpoints = points[pairs, : self.grid_dims].sum(axis=0) / 2
            pairs = pairs[
                :, self._cell_numbers(block, midpoints // cell_size) == key["cell"]
            ]
            for earlier_block in range(block):
                pairs = pairs[
                    :,
                    (np.subtract(*rotated[pairs, earlier_block]) ** 2).sum(axis=1)
                    > radius**2,
                ]
            yield pairs


def _to_scaled_matrix(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a float64 matrix of equal-length vectors and its row norms, scaled by powers of two to avoid overflow."""
    vectors = (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors**2).sum(axis=1))


@lru_cache(maxsize=4)
def _build_rotation_matrix(dims: int) -> np.ndarray:
    orthogonal, upper_triangular = np.linalg.qr(
        np.random.default_rng(dims).standard_normal((dims, dims))
    )
    return orthogonal * np.sign(np.diag(upper_triangular))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components joined by new links (union-find), returning the smallest row index in each row's component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
