"""Tests for pattern-based and compression-based secret detection. All keys, tokens and passwords are fake."""

import hashlib
import random
import string

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df_with_conflicting_columns,
    generate_text,
)
from tests.support import assert_rows_equal, make_df
from tidemark.llm.secret_scan import SecretScanner

HEX = "9f2c41d07be85a36c1d94e70"
KEY = "q7ZrT0bX4mWc9KfLp2VhN8sD"
EXPECTED_SECRETS = {
    "😀 PassWord: 'hunter22'": [("assign", "hunter22")],
    f'api_key = "{HEX}"': [("assign", HEX), ("hex", HEX)],
    f"x{HEX[:23]} AKIA{'B7' * 8} AKIA{'C' * 15}": [("access", f"AKIA{'B7' * 8}")],
    "token=short token=token: swallowed": [],
    "ſecret=notascii toKen\t=tabbed1": [],
    f"Authorization: Bearer {KEY}": [("novel", KEY)],
    f"key({KEY}) and again key({KEY})": [("novel", KEY), ("novel", KEY)],
    f"clone https://bot:{KEY}@example.invalid": [("novel", KEY)],
    f"use ghp_{KEY}": [("novel", f"ghp_{KEY}")],
    f"the build {KEY} passed": [],
    f"no key here\n{KEY}": [],
    "signing_key(default_sha256_signature_provider)": [],
    "Bearer YOUR_OAUTH2_ACCESS_TOKEN_HERE": [],
    "def fetch_blorp4zuq_wexler_mim(): pass\nauth(fetch_blorp4zuq_wexler_tam)": [],
    f"{generate_text(1, 40_000)} credential {KEY}": [("novel", KEY)],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_scan_returns_expected_secret_spans():
    texts = dict(enumerate(EXPECTED_SECRETS))
    rows = [*texts.items(), (0, texts[0]), (None, texts[0])]
    scan_results = (
        SecretScanner()
        .scan(make_df_with_conflicting_columns(TEXT_SCHEMA, rows))
        .collect()
    )
    detected_secrets = [
        (
            doc_id,
            [(span.kind, texts[doc_id or 0][span.start : span.end]) for span in spans],
        )
        for doc_id, spans in scan_results
    ]
    assert_rows_equal(
        detected_secrets, [(doc_id, EXPECTED_SECRETS[text]) for doc_id, text in rows]
    )


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
@pytest.mark.parametrize("length", [16, 40, 400])
def test_random_keys_of_any_length_are_incompressible(alphabet, length):
    rng = random.Random(length)
    scanner = SecretScanner()
    keys = ("".join(rng.choices(alphabet, k=length)) for _ in range(30))
    assert (
        min(scanner.novelty(key, generate_text(2, 200)) for key in keys)
        >= scanner.min_novelty
    )


def test_redact_merges_overlapping_spans_and_preserves_other_data():
    docs_df = make_df_with_conflicting_columns(
        TEXT_SCHEMA, [(1, f'é token="x{HEX}y", auth {KEY}.'), (2, None), (3, "plain")]
    )
    expected_df = make_df_with_conflicting_columns(
        TEXT_SCHEMA,
        [(1, 'é token="[SECRET]", auth [SECRET].'), (2, None), (3, "plain")],
    )
    assert_rows_equal(SecretScanner().redact(docs_df), expected_df)


def test_empty_input_returns_no_rows():
    assert SecretScanner().scan(make_df(TEXT_SCHEMA, [])).collect() == []
