"""Tests for chunked encoding, decoding and token files against the reference tokenizer run on unchunked text."""

import hashlib
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_text,
    make_docs_with_edge_case_ids,
)
from tests.support import assert_rows_equal, make_df
from tidemark.llm import bpe
from tidemark.llm.token_files import SequenceFile, SequenceLayout, TokenFiles
from tidemark.llm.tokenizer import Vocabulary

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "the",
    "ing",
    " ",
    " ",
    "  ",
    "\n",
    " ",
    "'",
    "s",
    "É",
    "e",
    "́",
    "1",
    ".",
    "語",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += ["The", "S", ",", "😀", "\x01", "\x00", "x" * 23, "<|ENDOFTEXT|>"]


@cache
def library(name):
    return Tokenizer.from_str(Vocabulary.from_file(name).definition)


def get_reference_token_ids(text, name=WORD_LEVEL):
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_chunked_encoding_and_decoding_match_reference_tokenizer(name):
    shared_passage = generate_text(1, 400)
    vocabulary = Vocabulary.from_file(name)
    overlapping_texts = [
        f"{generate_text(10 + i, i)}{shared_passage}{generate_text(30 + i, 20)}"
        for i in range(8)
    ]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *EDGE_CASE_TEXTS,
                EDGE_CASE_TEXTS[4] * 60,
                generate_text(2, 20_000),
            ]
        )
    )
    rows += [rows[0], (0, "another text"), (None, shared_passage)]
    result = bpe.decode(
        bpe.encode(
            make_df_with_conflicting_columns(TEXT_SCHEMA, rows),
            vocabulary,
            chunk_bytes=64,
        ),
        vocabulary,
    ).collect()

    expected = [(doc_id, get_reference_token_ids(text, name)) for doc_id, text in rows]
    assert_rows_equal([(row.doc_id, row.ids) for row in result], expected)
    assert all(
        row.decoded == library(name).decode(row.ids, skip_special_tokens=False)
        for row in result
    )
    assert all(
        row.n_chunks / 2 < row.n_shared < row.n_chunks
        for row in result
        if row.doc_id in range(1, 8)
    )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_merged_tokens_match_reference_for_arbitrary_chunk_boundaries(name):
    codec = Vocabulary.from_file(name).codec()

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=20, max_size=60).map(
            "".join
        ),
        st.sets(st.integers(1, 80)),
    )
    def check_merged_tokens(text, split_points):
        data = text.encode()
        boundaries = sorted(
            {
                0,
                len(data),
                *(len(text[:split_point].encode()) for split_point in split_points),
            }
        )
        chunks = [data[start:end] for start, end in pairwise(boundaries)]
        token_ids = bpe.merge_chunk_tokens(
            codec,
            data,
            boundaries,
            dict(zip(chunks, codec.encode(chunks), strict=True)),
        )
        assert np.frombuffer(
            token_ids, codec.dtype
        ).tolist() == get_reference_token_ids(text, name)
        assert codec.encode([b"", data, b" "])[1] == token_ids

    check_merged_tokens()


def test_decode_skips_invalid_token_ids():
    encoded_df = make_df(
        "ids array<int>, decoded int", [(None, 1), ([], 1), ([320, None, -1, 10**6], 1)]
    )
    decoded_df = bpe.decode(encoded_df, Vocabulary.from_file(WORD_LEVEL))
    assert_rows_equal(decoded_df.select("decoded"), [(None,), ("",), ("a</w>",)])


def test_token_files_store_fixed_length_sequences_and_round_trip_documents(
    spark, folder
):
    texts = dict(
        enumerate(
            ["a " * 7, "b " * 15, *EDGE_CASE_TEXTS, "## x", generate_text(3, 500)],
            start=-3,
        )
    )
    token_files = TokenFiles(spark, f"{folder}/token files")
    layout = SequenceLayout(end_id=2, length=8, rows_per_batch=3)
    token_files.write(
        make_docs_with_edge_case_ids(texts),
        Vocabulary.from_file(WORD_LEVEL),
        layout,
        files=3,
    )
    expected_ids = [[*get_reference_token_ids(text), 2] for text in texts.values()]
    assert_rows_equal(
        token_files.documents(),
        zip(
            texts,
            accumulate(map(len, expected_ids), initial=0),
            expected_ids,
            strict=False,
        ),
    )

    stored_ids = []
    for entry in token_files.manifest().orderBy("part").collect():
        sequences = SequenceFile(entry.uri)
        assert (len(sequences), entry.first_token) == (
            entry.n_sequences,
            len(stored_ids),
        )
        for token_ids, mask in sequences:
            assert (len(token_ids), len(mask), token_ids.flags.owndata) == (8, 8, False)
            stored_ids += token_ids[mask.to_pylist()].tolist()
    assert stored_ids == sum(expected_ids, [])
    with pytest.raises(FileExistsError):
        token_files.write(
            make_docs_with_edge_case_ids(texts),
            Vocabulary.from_file(WORD_LEVEL),
            layout,
        )


def test_empty_input_returns_no_rows(spark, folder):
    empty_df = make_df(TEXT_SCHEMA, [])
    vocabulary = Vocabulary.from_file(WORD_LEVEL)
    token_files = TokenFiles(spark, folder)
    assert bpe.decode(bpe.encode(empty_df, vocabulary), vocabulary).collect() == []
    token_files.write(empty_df, vocabulary, SequenceLayout(end_id=2))
    assert token_files.documents().collect() == []
