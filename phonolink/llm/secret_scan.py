"""Detect credentials in text using known patterns and the entropy of long strings."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from phonolink.llm.batches import make_text_udf
from phonolink.llm.corpus import select_id_and_text

PLACEHOLDER = "[REDACTED]"

# Each entry is (kind, regex, capture group of the secret value, minimum length of that group).
KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """A character set used to encode keys. It must be a subset of ``_CANDIDATE_CHARACTERS``.

    A run is high-entropy if any ``window`` consecutive characters have at least ``min_bits`` of entropy per character
    and ``min_sorts`` character types (uppercase, lowercase, digits). This excludes long words and identifiers.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    min_sorts: int


CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.9, 3),
    CharacterClass("entropy_upper", "A-Z0-9", 20, 3.6, 2),
    CharacterClass("entropy_lower", "a-z0-9", 24, 3.9, 2),
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0, 2),
)

# High-entropy strings that are not secrets: UUIDs, integrity digests, placeholders and sequential characters.
ALLOW_LIST = (
    r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"example|sample|placeholder|changeme|dummy",
    r"abcdefgh|01234567|12345678",
)

_CANDIDATE_CHARACTERS = "A-Za-z0-9+/_-"
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value_start": pa.int32(),
    }
)
_SECRETS_DDL = from_arrow_type(pa.list_(_SECRET_TYPE)).simpleString()


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id, secrets`` for every row. Each secret is a ``kind, start, end, value_start`` struct.

    Offsets are in code points and ``end`` is exclusive. Secrets are ordered by start, then by kind as listed above.
    All matches of ``KNOWN_SECRET_PATTERNS`` are reported. The entropy scan adds high-entropy runs of each character
    class, unless they are already covered or an ``allow_list`` pattern matches the enclosing candidate string
    (case-insensitively).

    Null or empty text has no secrets. Null and duplicate IDs pass through. No shuffle is required.
    """
    scanner = SecretScanner(classes, allow_list)
    return select_id_and_text(docs).select(
        "doc_id", make_text_udf(scanner.find_all, _SECRETS_DDL)("text").alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, preserving all rows, columns and nulls."""
    scanner = SecretScanner(classes, allow_list)
    redact_udf = make_text_udf(
        lambda texts: scanner.redact_all(texts, placeholder), "string"
    )
    return docs.withColumn("text", F.coalesce(redact_udf("text"), "text"))


def window_entropies(run: str, window: int) -> Iterator[tuple[float, int]]:
    """Yield the Shannon entropy per character and the number of character types for each sliding window of ``run``.

    The entropy is ``log2(n) - sum(c * log2(c)) / n`` over the character counts, so each step only updates two counts.
    """
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 1)]
    char_types = [
        1 * character.isupper() + 2 * character.islower() + 3 * character.isdigit()
        for character in run
    ]
    counts = Counter()
    type_counts = [0] * 4
    term_sum = 0.0

    def update_counts(position: int, delta: int) -> float:
        old_count = counts[run[position]]
        counts[run[position]] = old_count + delta
        type_counts[char_types[position]] += delta
        return entropy_terms[old_count + delta] - entropy_terms[old_count]

    for position in range(len(run)):
        if position >= window:
            term_sum += update_counts(position - window, -1)
        term_sum += update_counts(position, 1)
        if position >= window - 1:
            yield math.log2(window) - term_sum / window, 3 - type_counts[1:].count(0)


class SecretScanner:
    """Scan texts for secrets. A linear-time regex prefilter skips texts that contain no candidates."""

    def __init__(self, classes: Sequence[CharacterClass], allow_list: Sequence[str]):
        min_length = min([16, *(charset.window for charset in classes)])
        self._shapes = [
            (kind, re.compile(pattern, re.ASCII), *rest)
            for kind, pattern, *rest in KNOWN_SECRET_PATTERNS
        ]
        self._classes = [
            (charset, re.compile(f"[{charset.characters}]{{{charset.window},}}"))
            for charset in classes
        ]
        self._allowed = [re.compile(pattern, re.IGNORECASE) for pattern in allow_list]
        self._candidates = re.compile(f"[{_CANDIDATE_CHARACTERS}]{{{min_length},}}")
        self._any_candidate = (
            f"{KNOWN_SECRET_PATTERNS[0][1]}|{self._candidates.pattern}"
        )

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """Return the secrets in ``text``, ordered by start offset."""
        secrets = [
            (kind, *match.span(), match.start(group))
            for kind, pattern, group, min_length in self._shapes
            for match in pattern.finditer(text)
            if match.end(group) - match.start(group) >= min_length
        ]
        reported_mask = bytearray(len(text))
        for _, start, end, _ in secrets:
            reported_mask[start:end] = b"\1" * (end - start)
        for kind, start, end in self._random_runs(text):
            if 0 in reported_mask[start:end]:
                reported_mask[start:end] = b"\1" * (end - start)
                secrets.append((kind, start, end, start))
        return sorted(secrets, key=lambda secret: secret[1])

    def _random_runs(self, text: str) -> Iterator[tuple[str, int, int]]:
        for candidate in self._candidates.finditer(text):
            if any(pattern.search(candidate[0]) for pattern in self._allowed):
                continue
            for charset, run_pattern in self._classes:
                for run in run_pattern.finditer(text, *candidate.span()):
                    windows = window_entropies(run[0], charset.window)
                    if any(
                        bits >= charset.min_bits and n_types >= charset.min_sorts
                        for bits, n_types in windows
                    ):
                        yield charset.kind, *run.span()

    def _suspects(self, texts: pa.Array) -> list[str | None]:
        candidate_mask = pc.match_substring_regex(
            texts, self._any_candidate
        ).to_pylist()
        return [
            texts[row].as_py() if has_candidate else None
            for row, has_candidate in enumerate(candidate_mask)
        ]

    def find_all(self, texts: pa.Array) -> pa.Array:
        """Return the list of secrets for each text."""
        return pa.array(
            [self.find(text) if text else [] for text in self._suspects(texts)],
            pa.list_(_SECRET_TYPE),
        )

    def redact_all(self, texts: pa.Array, placeholder: str) -> pa.Array:
        """Return each text with its secrets redacted, or null if it has no candidates and needs no change."""
        return pa.array(
            [
                text and self._redact(text, placeholder)
                for text in self._suspects(texts)
            ],
            pa.string(),
        )

    def _redact(self, text: str, placeholder: str) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (value_start, end) for _, _, end, value_start in self.find(text)
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])
