"""SHA-256 helpers for hashing values, validating digests and generating deterministic random numbers."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonolink.functions.cells import sql_string_literal, quoted

# Matches exactly 64 lowercase hex characters. Java matches enumerated characters faster than ranges.
DIGEST_PATTERN = r"\A[0123456789abcdef]{64}\z"

# The block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def digest(text: Column, secret: str | None = None) -> Column:
    """Return the SHA-256 of the UTF-8 text as lowercase hex, or its HMAC-SHA-256 if a secret is given."""
    if secret is None:
        return F.sha2(text, 256)
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return F.sha2(F.concat(F.lit(padded_key), message), 256)

    return hash_with_key(
        _OUTER_PAD, F.unhex(hash_with_key(_INNER_PAD, text.cast("binary")))
    )


def is_digest(text: Column) -> Column:
    """Return true if the entire value matches the digest format, or null for null input."""
    return text.rlike(DIGEST_PATTERN)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Hash the non-null values of ``columns`` into a 32-byte key to reduce shuffle size; six digests take 384 bytes.

    Values are length-prefixed so that malformed values cannot make different rows concatenate to the same string.
    """
    length_prefixed = ", ".join(
        f"string(octet_length({name})), {name}" for name in map(quoted, columns)
    )
    return F.expr(f"coalesce(unhex(sha2(concat_ws(':', {length_prefixed}), 256)), X'')")


def seeded_random_sql(seed: str, *key_exprs: str) -> str:
    """Return SQL for a uniform 60-bit integer determined by the seed and the SQL expressions ``key_exprs``.

    Unlike ``rand``, the result is independent of partitioning and task retries, and it cannot be
    predicted without the seed.
    """
    hash_input = f"concat_ws(':', {sql_string_literal(seed)}, {', '.join(f'string({expr})' for expr in key_exprs)})"
    return f"bigint(conv(left(sha2({hash_input}, 256), 15), 16, 10))"
