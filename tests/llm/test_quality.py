"""Tests for quality metrics against a pure-Python reference, and for filtering of synthetic low-quality text."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    generate_text,
    words,
)
from tests.support import (
    assert_rows_equal,
    evaluate_column_function,
    get_executed_plan,
    make_df,
    records,
)
from tidemark.llm.quality import QualityRules, jensen_shannon_distance

SCHEMA = "doc_id long, lang string, text string"


def compute_expected_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_quality_checks_on_edge_case_rows():
    uppercase_text = generate_text(50, 200).upper()
    half_repeated_text = (
        f"{generate_text(51, 15)} {generate_text(52, 30)} {generate_text(51, 15)}"
    )
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\n\n \na b\na b\r\n \n<#>",
        half_repeated_text,
        generate_text(53, 30_000),
    ]
    rows = [(i, "xx", generate_text(i, 120)) for i in range(30)]
    rows += [(100 + i, "xx", text) for i, text in enumerate(edge_cases)]
    rows += [
        (200, "xx", uppercase_text),
        (201, "rare", uppercase_text),
        (202, None, generate_text(54, 80)),
        rows[0],
        (None, None, None),
    ]
    rows += [(203, "markup", "( [ \\ \\E $ a|b *")]
    results = (
        QualityRules().judge(make_df_with_conflicting_columns(SCHEMA, rows)).collect()
    )

    assert_rows_equal(
        [row[:7] for row in results],
        [(doc_id, *compute_expected_base_counts(text)) for doc_id, _, text in rows],
    )
    assert [row.doc_id for row in results if row.kept == row.base_failed] == [200]


def test_rows_with_duplicate_ids_are_filtered_independently_without_shuffle(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    clean_rows = [(i % 5, "xx", generate_text(i, 120)) for i in range(30)]
    low_quality_rows = [
        (0, "xx", generate_text(50, 200).upper()),
        *((i, "xx", None) for i in range(3_000)),
    ]
    filtered_df = QualityRules().apply(
        make_df_with_conflicting_columns(SCHEMA, clean_rows + low_quality_rows)
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(filtered_df)
    assert_rows_equal(filtered_df, make_df_with_conflicting_columns(SCHEMA, clean_rows))


def test_jensen_shannon_distance_matches_known_values():
    distances = evaluate_column_function(
        lambda counts: jensen_shannon_distance(counts, lit([4, 0])),
        [[1, 0], [0, 3], [1, 1], [0, 0]],
        "array<int>",
    )
    assert distances == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
    ]


def test_empty_input_returns_no_rows():
    assert QualityRules().judge(make_df(SCHEMA, [])).collect() == []
