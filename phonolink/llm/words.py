"""Split a batch of texts into words and compute 64-bit hashes of words and word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from phonolink.llm.batches import sizes_to_offsets, from_binary_array, spans

_SPACE = 0x20

# Byte translation tables that lowercase A-Z and map every separator to a space.
_WHITE_SPACE_SPLIT_TABLE = bytes(
    _SPACE if 0x09 <= code <= 0x0D else code for code in range(256)
).lower()
_PUNCTUATION_SPLIT_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

# Punctuation and spaces in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 32

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment and their offsets. Sorts ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


class Words:
    """The concatenated words of a batch of texts. ``bounds`` holds each text's offset into the words."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, self.byte_bounds = from_binary_array(
            pc.binary_join_element_wise("", texts, "", " ")
        )
        self.data = data.tobytes().translate(translation_table) + b" " * 8
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.sizes = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @classmethod
    def between_white_space(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and lowercase A-Z."""
        return cls(texts, _WHITE_SPACE_SPLIT_TABLE)

    @classmethod
    def between_punctuation(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase sequences of letters and digits in any script."""
        return cls(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
            ),
            _PUNCTUATION_SPLIT_TABLE,
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes as a crude stem."""
        blocks = sliding_uint64_view(self.data)
        starts = self.starts
        sizes = np.minimum(self.sizes, prefix_bytes) if prefix_bytes else self.sizes
        hashes = mix64(
            (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * HASH_MULTIPLIER
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
            remaining_bytes = sizes[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for index, start, size in zip(
            pending.tolist(), starts[pending].tolist(), sizes[pending].tolist()
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + size])
        return hashes

    def shingles(
        self, width: int, short_as_one: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all shingles of ``width`` consecutive words, in order, and per-text offsets.

        With ``short_as_one``, a text with at least one but fewer than ``width`` words yields one shingle of all its words.
        """
        hashes = self.hashes()
        n_words = np.diff(self.bounds)
        text_starts = self.bounds[:-1]
        rolling_hashes = hashes.copy()
        short_text_hashes = np.zeros(len(n_words), np.uint64)
        for length in range(1, width):
            short_text_hashes[n_words == length] = rolling_hashes[
                text_starts[n_words == length]
            ]
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes[:-length] += hashes[length:]
        is_short = (n_words > 0) & (n_words < width) & short_as_one
        rolling_hashes[text_starts[is_short]] = short_text_hashes[is_short]
        counts = np.maximum(n_words - width + 1, is_short)
        return rolling_hashes[spans(text_starts, counts)], sizes_to_offsets(counts)
