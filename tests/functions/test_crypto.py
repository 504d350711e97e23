"""Tests for encryption and HMAC functions. All keys are published test vectors or dummy values."""

import hmac

import pytest
from pyspark.sql.functions import col

from tests.support import evaluate_column_function, make_df
from tidemark.functions.crypto import Cipher, hmac_sha512

CBC = Cipher(bytes(range(32)), bytes(range(16)))
GCM = Cipher(bytes(range(32)))
TEXTS = ["", "a", "sixteen bytes...", "é😀" * 1000]


@pytest.mark.parametrize("key", [b"Jefe", b"k" * 128, b"k" * 129])
def test_hmac_matches_standard_library(key):
    expected = [hmac.digest(key, text.encode(), "sha512").hex() for text in TEXTS]
    assert (
        evaluate_column_function(lambda text: hmac_sha512(key, text), TEXTS) == expected
    )


def test_cbc_matches_openssl():
    expected = "6ad2054e8999cc86a79c46794d43f764bd2eed1c3d426175ba1356063b646937"
    assert evaluate_column_function(CBC.encrypt, ['{"requested_id":"k1"}', None]) == [
        expected,
        None,
    ]


@pytest.mark.parametrize("cipher", [CBC, GCM])
def test_encrypt_decrypt_round_trip(cipher):
    assert (
        evaluate_column_function(
            cipher.decrypt, evaluate_column_function(cipher.encrypt, TEXTS)
        )
        == TEXTS
    )


def test_gcm_is_nondeterministic_and_detects_tampering():
    first, second = evaluate_column_function(GCM.encrypt, ["same", "same"])
    tampered = first[:26] + ("1" if first[26] == "0" else "0") + first[27:]
    assert first != second
    assert (
        evaluate_column_function(GCM.decrypt, [tampered, first[:20], "", "xy"])
        == [None] * 4
    )


def test_cbc_decrypt_returns_null_for_corrupt_ciphertext():
    (ciphertext,) = evaluate_column_function(
        CBC.encrypt, ["a text of more than one block"]
    )
    corrupted = [
        ciphertext[:-1],
        ciphertext[:-2],
        ciphertext[:32],
        "0" + ciphertext,
        "",
        "zz" * 16,
        f"{ciphertext}\n\n",
    ]
    assert evaluate_column_function(CBC.decrypt, corrupted) == [None] * len(corrupted)


@pytest.mark.parametrize(
    ("key", "iv"), [(b"", None), (bytes(31), None), (bytes(32), bytes(12))]
)
def test_rejects_invalid_key_or_iv_length(key, iv):
    with pytest.raises(ValueError, match="bytes"):
        Cipher(key, iv)


def test_keys_do_not_leak_into_query_plans_or_repr():
    key = bytes([0xAB]) * 32
    cipher = Cipher(key, key[:16])
    df = make_df("text string", [("a",)]).select(
        cipher.encrypt(col("text")), hmac_sha512(key, col("text"))
    )
    df.collect()
    debug_output = (df._jdf.queryExecution().toString() + repr(cipher)).lower()
    key_fragments = (bytes([0xAB ^ mask]).hex() * 4 for mask in (0x00, 0x36, 0x5C))
    assert not any(fragment in debug_output for fragment in (*key_fragments, "\\xab"))
