"""Tests for the pigeonhole-based similarity join against brute-force pairwise cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import make_df_with_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tidemark.llm.similar_vectors import SimilarVectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_rows():
    rng, rows = np.random.default_rng(0), []
    for n_dims, label, cluster_size in (
        (64, 1, 120),
        (64, 1, 30),
        (64, 2, 30),
        (10, 1, 40),
        (1, 1, 6),
    ):
        center = rng.standard_normal(n_dims)
        for _ in range(cluster_size):
            vector = (
                center + rng.uniform(0.1, 0.45) * rng.standard_normal(n_dims)
            ) * 10.0 ** rng.integers(-30, 30)
            rows.append((vector.astype(np.float32).tolist(), label))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows += [(vector, 1) for vector in invalid_vectors * 2]
    rows += (
        [rows[0]] * 5
        + [(rows[0][0], None)] * 2
        + [(rows[0][0], 3), ([0.0, 1.0], 1), ([-0.0, 1.0], 1)]
    )
    return [
        (vec_id, *row)
        for vec_id, row in zip(rng.permutation(len(rows)).tolist(), rows, strict=True)
    ]


def brute_force_clusters(rows, min_cosine):
    n_links, roots = {row[0]: 0 for row in rows}, {row[0]: row[0] for row in rows}
    labelled_rows = [
        (vec_id, np.array(vector or [], float), label)
        for vec_id, vector, label in rows
        if label is not None
    ]
    valid_rows = [
        row for row in labelled_rows if np.isfinite(row[1]).all() and row[1].any()
    ]
    for (left, x, x_label), (right, y, y_label) in combinations(valid_rows, 2):
        if (x_label, len(x)) == (y_label, len(y)) and x @ y / np.sqrt(
            (x @ x) * (y @ y)
        ) >= min_cosine:
            n_links[left] += 1
            n_links[right] += 1
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                vec_id: min_root if root == max_root else root
                for vec_id, root in roots.items()
            }
    return [
        (vec_id, n_links[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    "join",
    [
        SimilarVectors(),
        SimilarVectors(min_cosine=0.96, block_dims=6, grid_dims=3, tile_rows=40),
    ],
)
def test_link_counts_and_clusters_match_brute_force(join):
    rows = make_clustered_rows()
    vectors_df = make_df_with_conflicting_columns(
        SCHEMA, [*rows, rows[0], (None, *rows[0][1:])]
    )
    assert_rows_equal(
        join.classes(vectors_df), brute_force_clusters(rows, join.min_cosine)
    )


def test_empty_input_returns_no_rows():
    assert SimilarVectors().classes(make_df(SCHEMA, [])).collect() == []
