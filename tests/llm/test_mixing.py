"""Tests for mixture sampling against a pure-Python reference for source ordering and budget redistribution."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, collect_sorted_column, make_df
from tidemark.llm.mixing import Mix

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["hot"] * 8 + ["Z", "a", "é", "é", None]
ROWS = [(i, SOURCES[i % len(SOURCES)], generate_text(i, i % 23)) for i in range(900)]
ROWS += [
    (1000 + i, "odd", text)
    for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 5_000)])
]
ROWS += [ROWS[1], (None, "a", "no id"), (2000, "wordless", None)]


def compute_expected_targets(source_sizes, weights, budget, max_epochs):
    capped_sources = set()
    while True:
        remaining_budget = budget - sum(
            max_epochs * source_sizes[source] for source in capped_sources
        )
        remaining_weight = sum(
            weights[source] for source in source_sizes.keys() - capped_sources
        )
        targets = {
            s: (
                max_epochs * source_sizes[s]
                if s in capped_sources
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in source_sizes
        }
        if not (
            sources_over_cap := {
                source
                for source in source_sizes
                if targets[source] > max_epochs * source_sizes[source]
            }
        ):
            return targets
        capped_sources |= sources_over_cap


def test_targets_are_redistributed_and_met_within_half_a_document():
    allocations = (
        Mix((3, 1, 2), share=1.5, max_epochs=2)
        .allocate(make_df_with_conflicting_columns(SCHEMA, ROWS))
        .collect()
    )
    source_sizes = Counter()
    for _, source, text in ROWS:
        source_sizes[source] += len(words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_expected_targets(
        source_sizes, weights, 1.5 * source_sizes.total(), 2
    )

    expected = [
        (doc_id, len(words(text)), source_sizes[source], float(targets[source]))
        for doc_id, source, text in ROWS
    ]
    assert_rows_equal([row[:4] for row in allocations], expected)
    assert all(
        row.taken == row.size * row.copies and row.copies <= 2 for row in allocations
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )


def test_smaller_sample_is_subset_of_larger_sample_and_rows_are_unchanged():
    docs_df = make_df_with_conflicting_columns(SCHEMA, ROWS)
    sampler = Mix({"hot": 1, None: 1}, share=0.1, max_epochs=3)
    small_df = sampler.apply(docs_df)
    large_df = replace(sampler, share=0.4).apply(docs_df.repartition(5))
    assert Counter(collect_sorted_column(small_df, "doc_id")) < Counter(
        collect_sorted_column(large_df, "doc_id")
    )
    assert set(large_df.collect()) < set(docs_df.collect())
    assert set(collect_sorted_column(large_df, "source")) == {"hot", None}
    assert max(Counter(collect_sorted_column(large_df, "doc_id")).values()) == 3


def test_new_ids_are_unique_across_document_copies():
    docs_df = make_df(
        SCHEMA, [(1, "a", "one"), (2, "a", "two"), (None, "a", "three")]
    ).withColumn("copy", lit(7))
    sampled_rows = (
        Mix((1,), share=2, max_epochs=2).apply(docs_df, new_ids=True).collect()
    )
    assert_rows_equal(
        [row[1:] for row in sampled_rows],
        [("a", text, 7) for text in ("one", "two", "three") * 2],
    )
    assert len({row.doc_id for row in sampled_rows} - {None}) == 6


def test_empty_input_returns_no_rows():
    assert Mix((1,)).allocate(make_df(SCHEMA, [])).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mix({"a": -1})
