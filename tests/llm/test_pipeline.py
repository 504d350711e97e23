"""Tests for the corpus pipeline stages, run in sequence and individually. The injected password is fake."""

from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df_with_conflicting_columns,
    edited,
    generate_text,
    words,
)
from tests.llm.test_tokens import get_reference_token_ids
from tests.support import assert_rows_equal, make_df
from tidemark.scratch import materialize_to_parquet


def documents(id_text_pairs):
    return [
        (doc_id, text, "xx", "ab"[(doc_id or 0) % 2], text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]


def test_chained_stages_produce_expected_output(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)]
    dirty_rows = [
        (100, generate_text(100, 200).upper()),
        (101, edited(clean_rows[1][1], 7)),
        (102, clean_rows[2][1]),
        clean_rows[3],
        (103, None),
    ]
    dirty_rows += [
        (104, generate_text(104, 200) + " password=hunter22"),
        (None, clean_rows[4][1]),
    ]
    docs_df = make_df_with_conflicting_columns(
        DOCUMENT_SCHEMA, documents(clean_rows + dirty_rows)
    )
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_to_parquet(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(60), 3, 101, 102, 104, None]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(60), 104, None]
    )
    [changed_row] = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith(
        " password=[SECRET]"
    ) and changed_row.n_chars == len(changed_row.text)
    assert set(mixed) <= set(redacted)
    n_words_before, n_words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert abs(n_words_after - 1.5 * n_words_before) <= 201
    assert_rows_equal(
        encoded,
        [
            (
                row.doc_id,
                get_reference_token_ids(row.text),
                len(get_reference_token_ids(row.text)),
            )
            for row in mixed
        ],
    )


def test_every_stage_handles_nulls_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000)]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (0, None), (None, None)]
    ]
    row_counts = [
        stage(
            spark, make_df_with_conflicting_columns(DOCUMENT_SCHEMA, rows), ""
        ).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts[:3] == [1, len(rows) - 1, len(rows)]
    assert len(rows) == row_counts[4] <= row_counts[3] <= 2 * len(rows)


def test_empty_input_returns_no_rows(spark, folder):
    make_df(DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
