"""Soundex codes, and signatures that pack a row's codes into a compact join key.

A *signature* is the concatenation of a row's codes. Every code has four characters, so a signature can be
split by position. Equal codes produce equal digests, so jobs with access to plaintext values shuffle a
24-character signature instead of six 64-character digests and find the same links.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonolink.functions.cells import quoted

CODE_LENGTH = 4

# Sentinel for a missing value in a signature. Real codes end in digits, so they never collide with it.
MISSING_CODE = "-" * CODE_LENGTH


def soundex_sql(name: str) -> str:
    """Return SQL for a column's Soundex code, kept short so that six of them fit in a JIT-compiled method.

    Spark's ``soundex`` returns its input unchanged unless it starts with an ASCII letter. For such input, the
    first character is replaced with a vowel, which also produces no digit, and restored after encoding.
    """
    column_sql = quoted(name)
    first_char = f"substr({column_sql}, 1, 1)"
    fallback_code = f"overlay(soundex(overlay({column_sql}, 'A', 1)), {first_char}, 1)"
    return f"IF(contains('{ascii_uppercase}{ascii_lowercase}', {first_char}), soundex({column_sql}), {fallback_code})"


def _code_at_sql(signature_col: str, position: int) -> str:
    return (
        f"substr({quoted(signature_col)}, {position * CODE_LENGTH + 1}, {CODE_LENGTH})"
    )


def phonetic_code(name: str) -> Column:
    """Return a column's Soundex code: ``Ashcraft`` is A261, ``42`` is 4000. Null and empty values are unchanged."""
    return F.expr(soundex_sql(name))


def phonetic_signature(attributes: Sequence[str]) -> Column:
    """Concatenate the codes of ``attributes``, using ``MISSING_CODE`` for missing values. Never returns null."""
    codes = ", ".join(
        f"IF({quoted(name)} <> '', {soundex_sql(name)}, '{MISSING_CODE}')"
        for name in attributes
    )
    return F.expr(f"concat_ws('', {codes})")


def codes_at(positions: Iterable[int], signature_col: str = "signature") -> Column:
    """Extract and concatenate a signature's codes at the given zero-based ``positions``."""
    return F.expr(
        f"concat({', '.join(_code_at_sql(signature_col, position) for position in positions)})"
    )


def code_columns(
    attributes: Sequence[str], signature_col: str = "signature"
) -> list[Column]:
    """Split a signature into one code column per attribute."""
    return [
        F.expr(f"{_code_at_sql(signature_col, position)} AS {quoted(name)}")
        for position, name in enumerate(attributes)
    ]


def integer_code_columns(width: int) -> list[Column]:
    """Split a signature into integer-encoded columns ``code_0``, ``code_1``, etc., with null for missing values."""
    codes = [_code_at_sql("signature", position) for position in range(width)]
    int_codes = [
        f"ascii({code}) * 1000 + try_cast(substr({code}, 2) AS INT)" for code in codes
    ]
    return [F.expr(f"{int_code} AS code_{i}") for i, int_code in enumerate(int_codes)]


def code_hash_columns(width: int) -> list[Column]:
    """Hash each code into ``hash_0``, ``hash_1``, etc., null if missing. XOR a subset to hash a composite key."""
    codes = [_code_at_sql("signature", position) for position in range(width)]
    return [
        F.expr(
            f"IF({code} = '{MISSING_CODE}', NULL, xxhash64({i}, {code})) AS hash_{i}"
        )
        for i, code in enumerate(codes)
    ]


def to_bitmask(positions: Iterable[int]) -> int:
    """Return a bitmask with only the bits at ``positions`` set."""
    return sum(1 << position for position in positions)


def _bitmask_sql(conditions: Iterable[str]) -> str:
    return " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def missing_mask(signature_col: str, width: int) -> Column:
    """Return a bitmask over ``width`` attributes in which bit ``i`` is set if attribute ``i`` is missing."""
    return F.expr(
        _bitmask_sql(
            f"{_code_at_sql(signature_col, position)} = '{MISSING_CODE}'"
            for position in range(width)
        )
    )


def agreement_mask(left_col: str, right_col: str, width: int) -> Column:
    """Return a bitmask in which bit ``i`` is set if two signatures agree on attribute ``i``. Missing values never agree.

    Most compared pairs agree on every attribute, so a fast path handles them without splitting the signatures.
    """
    code_pairs = (
        (_code_at_sql(left_col, position), _code_at_sql(right_col, position))
        for position in range(width)
    )
    per_code_mask = _bitmask_sql(
        f"{left} = {right} AND {left} <> '{MISSING_CODE}'" for left, right in code_pairs
    )
    all_agree = f"{quoted(left_col)} = {quoted(right_col)} AND NOT contains({quoted(left_col)}, '{MISSING_CODE}')"
    return F.expr(f"IF({all_agree}, {(1 << width) - 1}, {per_code_mask})")
