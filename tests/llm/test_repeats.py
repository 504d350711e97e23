"""Tests for substring deduplication against a brute-force sliding window, and for suffix index level merging."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    sample_documents,
    make_docs_with_edge_case_ids,
)
from tests.support import assert_rows_equal, inject_task_failure, make_df
from tidemark.llm import suffix_arrays
from tidemark.llm.repeats import cut_repeats, remove_repeats
from tidemark.llm.suffix_index import SuffixIndex
from tidemark.sources.files import find


def brute_force_remove_repeats(texts, min_length):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                remaining_bytes,
            )
        )
    return rows


def test_removed_bytes_match_brute_force():
    at_threshold, below_threshold = (
        generate_text(seed, 80).encode("ascii", "ignore").decode()[:size]
        for seed, size in ((1, 100), (2, 99))
    )
    extra_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold,
        at_threshold,
        at_threshold[:50],
        at_threshold[50:],
    ]
    extra_texts += [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{generate_text(3, 15_000)} {generate_text(3, 40)}",
    ]
    extra_texts += [
        f"{generate_text(100 + i, i)} {generate_text(4, 30)} {generate_text(200 + i, 5)}"
        for i in range(40)
    ]
    texts = {row["doc_id"]: row["text"] for row in sample_documents()} | dict(
        enumerate(extra_texts, start=-200)
    )
    assert_rows_equal(
        remove_repeats(make_docs_with_edge_case_ids(texts)),
        brute_force_remove_repeats(texts, 100),
    )


def test_index_merges_equal_sized_levels_across_failure_and_reopen(spark, folder):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices("ab\0", [5, 5, 1], k=rng.randrange(400)))
        for doc_id in range(30)
    }
    batches = [
        make_df(TEXT_SCHEMA, list(texts.items())[offset::3]).coalesce(2)
        for offset in (2, 0, 1)
    ]
    index, level_sizes = (
        SuffixIndex(spark, folder, shards=2, min_length=14, depth=8),
        [],
    )
    for batch_df in batches[:2]:
        index.add(batch_df)
        level_sizes.append([size for _, size in index.levels()])
    assert len(find(spark, folder, "*/levels/*")) == 1
    with pytest.raises(Exception, match="stopped"):
        index.add(inject_task_failure(batches[2]))

    index = SuffixIndex(spark, folder, shards=2, min_length=14, depth=8)
    for batch_df in (batches[2], make_df(TEXT_SCHEMA, [])):
        index.add(batch_df)
        level_sizes.append([size for _, size in index.levels()])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert_rows_equal(
        cut_repeats(make_df(TEXT_SCHEMA, texts.items()), index, runs_per_head=9),
        brute_force_remove_repeats(texts, 14),
    )
    with pytest.raises(ValueError, match="other settings"):
        SuffixIndex(spark, folder, shards=3, min_length=14, depth=8)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("a\0é", max_size=60), min_size=2, max_size=2), st.integers(1, 5)
)
def test_merging_blocks_returns_sorted_suffixes(texts, block_size):
    def iter_suffix_blocks(text):
        docs_batch = pa.record_batch({"doc_id": [0], "text": [text]})
        sorted_suffixes = suffix_arrays.sort_suffixes(
            suffix_arrays.sample_suffixes(docs_batch, min_length=8, depth=8)
        )
        return (
            sorted_suffixes.slice(start, block_size)
            for start in range(0, len(sorted_suffixes), block_size)
        )

    merged_prefixes = [
        prefix
        for block in suffix_arrays.merge(*map(iter_suffix_blocks, texts))
        for prefix in block["head"].to_pylist()
    ]
    encoded_texts = [text.encode() for text in texts]
    assert merged_prefixes == sorted(
        data[start : start + 8]
        for data in encoded_texts
        for start in range(len(data) - 7)
    )


def test_empty_input_returns_no_rows():
    assert remove_repeats(make_df(TEXT_SCHEMA, [])).collect() == []
