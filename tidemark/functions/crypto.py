"""Request signing and payload encryption using Spark's built-in functions."""

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    raise_error,
    sha2,
    substr,
    try_aes_decrypt,
    try_to_binary,
    try_validate_utf8,
    unhex,
    when,
)

_SHA512_BLOCK_BYTES = 128
_AES_BLOCK_BYTES = 16
_AES_KEY_BYTES = (16, 24, 32)


def _redacted_literal(value: bytes) -> Column:
    """Wrap a secret in a scalar subquery, since a literal would be printed in query plans and event logs."""
    return SparkSession.active().createDataFrame(pa.table({"secret": [value]})).scalar()


def hmac_sha512(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA512 (RFC 2104) of a UTF-8 string as lowercase hex."""
    if len(key) > _SHA512_BLOCK_BYTES:
        key = hashlib.sha512(key).digest()
    padded_key = key.ljust(_SHA512_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        _redacted_literal(bytes(byte ^ mask for byte in padded_key))
        for mask in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, message.cast("binary")), 512))
    return sha2(concat(outer_pad, inner_hash), 512)


@dataclass(frozen=True)
class Cipher:
    """AES encryption of string columns, with ciphertext encoded as lowercase hex.

    Without an ``iv``, it uses GCM: a random IV is prepended to each ciphertext, and corruption is detected.
    With an ``iv``, it uses CBC with PKCS7 padding and does not store the IV. Identical plaintexts then produce
    identical ciphertexts, so use this mode only for tables whose consumers require it.
    """

    key: bytes = field(repr=False)
    iv: bytes | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if len(self.key) not in _AES_KEY_BYTES:
            raise ValueError(f"An AES key has 16, 24 or 32 bytes, not {len(self.key)}")
        if self.iv is not None and len(self.iv) != _AES_BLOCK_BYTES:
            raise ValueError(f"A CBC IV has 16 bytes, not {len(self.iv)}")

    def encrypt(self, plaintext: Column) -> Column:
        """Encrypt a UTF-8 string."""
        if self.iv is None:
            return lower(
                F.hex(aes_encrypt(plaintext, _redacted_literal(self.key), lit("GCM")))
            )
        with_iv = aes_encrypt(
            plaintext,
            _redacted_literal(self.key),
            lit("CBC"),
            lit("PKCS"),
            _redacted_literal(self.iv),
        )
        return lower(F.hex(substr(with_iv, lit(_AES_BLOCK_BYTES + 1))))

    def decrypt(self, ciphertext: Column) -> Column:
        """Return the plaintext, or null if the hex, padding, authentication tag or UTF-8 is invalid."""
        hex_length = octet_length(ciphertext)
        ciphertext_bytes = when(
            (hex_length > 0) & (hex_length % 2 == 0),
            try_to_binary(ciphertext, lit("hex")),
        )
        if self.iv is None:
            plaintext = try_aes_decrypt(
                ciphertext_bytes, _redacted_literal(self.key), lit("GCM")
            )
        else:
            with_iv = concat(_redacted_literal(self.iv), ciphertext_bytes)
            plaintext = try_aes_decrypt(
                with_iv, _redacted_literal(self.key), lit("CBC"), lit("PKCS")
            )
        return try_validate_utf8(plaintext.cast("string"))

    def decrypt_or_fail(self, ciphertext: Column) -> Column:
        """Like ``decrypt``, but fail the job if a value is corrupt or was encrypted with a different key."""
        decryption_error = raise_error(
            "A stored value does not decrypt; it is damaged or under another key"
        )
        return coalesce(
            self.decrypt(ciphertext), when(ciphertext.isNotNull(), decryption_error)
        )
