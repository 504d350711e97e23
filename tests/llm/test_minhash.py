"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from pyspark.sql import Window
from pyspark.sql.functions import col, first

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    edited,
    generate_text,
    sample_documents,
    make_docs_with_edge_case_ids,
    words,
)
from tests.support import assert_rows_equal, make_df
from tidemark.llm.minhash import NearDuplicates


def get_shingles(text, shingle_size):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size, 0) + 1)
    } - {()}


def brute_force_clusters(texts, shingle_size):
    shingles, roots = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_clusters_match_brute_force():
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 400).split()
    near_threshold_texts = [
        edited(base_text, *range(start, 100, step))
        for start in range(20)
        for step in (26, 37, 60)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 93])
        for start in (50, 0, 30, 10, 70, 20, 60, 40, 81)
    ]
    boundary_texts = [
        generate_text(3, 53),
        generate_text(3, 43),
        generate_text(4, 53),
        generate_text(4, 42),
    ]
    short_texts = ["A b", "a\tB ", "b a", "É", "é"]
    long_texts = [generate_text(5, 40_000), edited(generate_text(5, 40_000), 39_999)]
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *near_threshold_texts,
        *chain_texts,
        *boundary_texts,
        *short_texts,
        *long_texts,
        *[base_text] * 50,
    ]
    texts = {row["doc_id"]: row["text"] for row in sample_documents()} | dict(
        enumerate(extra_texts, start=-500)
    )
    assert_rows_equal(
        NearDuplicates(shingle_words=4).classes(make_docs_with_edge_case_ids(texts)),
        brute_force_clusters(texts, 4),
    )


def test_large_cluster_with_borderline_matches_avoids_pair_explosion(monkeypatch):
    rng = random.Random(0)
    base_text = generate_text(8, 150)
    texts = {}
    candidate_counts = []
    original_confirm = NearDuplicates._confirm
    for doc_id in range(500):
        texts[doc_id] = edited(
            base_text, *rng.sample(range(150), 6 - doc_id % 6)
        ).replace("edit", f"edit{doc_id}-")

    def confirm_spy(detector, pairs_df, stored_texts):
        candidate_counts.append(pairs_df.count())
        return original_confirm(detector, pairs_df, stored_texts)

    monkeypatch.setattr(NearDuplicates, "_confirm", confirm_spy)
    assert_rows_equal(
        NearDuplicates(4).classes(make_df(TEXT_SCHEMA, texts.items())),
        brute_force_clusters(texts, 4),
    )
    assert sum(candidate_counts) < 5 * len(texts)


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    base_text = generate_text(6, 1_000)
    detector = NearDuplicates()
    texts = [
        edited(base_text, *range(10, 20 * n_edits, 20)) for n_edits in (0, 1, 5, 20)
    ] + [generate_text(7, 1_000)]
    sketches_df = detector.sketches(make_df(TEXT_SCHEMA, enumerate(texts)).coalesce(1))
    base_parity = first("parity").over(Window.orderBy("doc_id"))
    *similar_rows, (unrelated_estimate,) = sketches_df.select(
        detector.estimate(col("parity"), base_parity)
    ).collect()
    for text, (estimate,) in zip(texts, similar_rows, strict=False):
        similarity = len(get_shingles(base_text, 5) & get_shingles(text, 5)) / len(
            get_shingles(base_text, 5) | get_shingles(text, 5)
        )
        assert abs(estimate - similarity) <= 0.2 * (1 - similarity) ** 0.5
    assert unrelated_estimate < 0.3


def test_empty_input_returns_no_rows():
    assert NearDuplicates().classes(make_df(TEXT_SCHEMA, [])).collect() == []
