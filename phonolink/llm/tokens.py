"""Encode whole documents as token IDs using a ``tokenizers`` vocabulary file."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from phonolink.llm.batches import (
    chunk_by_size,
    sizes_to_offsets,
    broadcast_lazy_singleton,
    spans,
)
from phonolink.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Larger than other slice sizes, because each slice requires a merge into the word cache.
TOKEN_SLICE_BYTES = 4 << 20

_WHITE_SPACE = b"\t\n\v\f\r "
_WHITE_SPACE_TO_SPACE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 32 << 10

# A plain word is a sequence of Latin-1 or Cyrillic letters with an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x100), *range(0x400, 0x460)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def default_vocabulary_path() -> str:
    """Return the path of the default vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class DocumentEncoder:
    """Encodes texts as token IDs on executors. The vocabulary file is read on the driver and broadcast.

    ``dtype`` is the narrowest little-endian unsigned type that holds every token ID and ``largest_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary_path: str | None = None,
        end_id: int = EOS_TOKEN_ID,
        largest_id: int = 0,
    ):
        tokenizer_json = Path(vocabulary_path or default_vocabulary_path()).read_text(
            encoding="utf-8"
        )
        largest_id = max(
            largest_id, end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self.dtype = np.dtype("<u2" if largest_id < 1 << 16 else "<u4")
        self._end_id = end_id
        self._tokenizer = broadcast_lazy_singleton(
            spark, _CachingTokenizer, tokenizer_json, self.dtype
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets, adding no special tokens except ``end_id`` after each text."""
        ids, offsets = self._tokenizer().encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer that caches the token IDs of each word, keyed by the word's 64-bit hash.

    Caching is several times faster, and is correct if the tokenizer splits on whitespace and discards it. Other
    tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode_word = (
            make_word_encoder(self._tokenizer) if self._drops_white_space() else None
        )
        self._forget()

    def _drops_white_space(self) -> bool:
        words = ["It's", "one", "of", "the", "12", "(best),", "é"]
        expected_ids = self._encode_each(words)[0]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            self._tokenizer.pre_tokenizer is not None
            and all(token.split() == [token] for token in added_tokens)
            and all(
                np.array_equal(
                    self._encode_each([separator.join(["", *words, "", ""])])[0],
                    expected_ids,
                )
                for separator in _WHITE_SPACE.decode()
            )
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, self._dtype)
        self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, self._dtype)], []
        for chunk in chunk_by_size(
            np.fromiter(map(len, texts), np.int64), _BYTES_PER_CALL
        ):
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts[chunk], add_special_tokens=False
                )
            ]
            sizes += map(len, encoded)
            ids.append(
                np.array(
                    [token for text_ids in encoded for token in text_ids], self._dtype
                )
            )
        return np.concatenate(ids), sizes_to_offsets(sizes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._encode_word is None:
            return self._encode_each(texts.to_pylist())
        if 2 * self._hashes.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = Words(texts, _WHITE_SPACE_TO_SPACE)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        is_cache_miss = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, "right"
        )
        self._remember(hashes[is_cache_miss], words, word_indices[is_cache_miss])

        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][codes]
        sizes = self._sizes[cache_indices][codes]
        return self._ids[spans(starts, sizes)], sizes_to_offsets(sizes)[words.bounds]

    def _remember(
        self, hashes: np.ndarray, words: Words, word_indices: np.ndarray
    ) -> None:
        ids, offsets = array(self._dtype.char), [0]
        for start, size in zip(
            words.starts[word_indices].tolist(), words.sizes[word_indices].tolist()
        ):
            ids.extend(
                self._encode_word(
                    words.data[start : start + size].decode(errors="replace")
                )
            )
            offsets.append(len(ids))
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._starts = np.insert(
            self._starts, insert_positions, len(self._ids) + np.array(offsets)[:-1]
        )
        self._sizes = np.insert(self._sizes, insert_positions, np.diff(offsets))
        self._ids = np.concatenate([self._ids, np.asarray(ids)])


def make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a function that encodes one word as token IDs. The tokenizer must have a pre-tokenizer.

    Normalization and pre-tokenization take four times as long as the BPE merges, so plain words are normalized
    with a per-letter lookup table and passed directly to the tokenizer's model. This fast path is enabled only if
    it matches the full pipeline for every pair of adjacent letters and every suffix, and no added token consists
    solely of plain-word characters.
    """
    tokenize = tokenizer.model.tokenize

    def encode_full(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def normalize_letter(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer is not None
            else letter
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {ord(letter): normalize_letter(letter) for letter in _LETTERS}
    suffix_ids = {suffix: encode_full(suffix) for suffix in ["", *_PUNCTUATION]}

    def encode_fast(word: str) -> list[int]:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if match is None:
            return encode_full(word)
        return [
            token.id for token in tokenize(match[1].translate(translation_table))
        ] + suffix_ids[match[2]]

    test_words = [
        *(letter.join(_LETTERS) for letter in _LETTERS),
        *map("".join, product(_LETTERS, suffix_ids)),
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    no_plain_added_tokens = all(
        token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
    )
    return (
        encode_fast
        if no_plain_added_tokens
        and all(encode_fast(word) == encode_full(word) for word in test_words)
        else encode_full
    )


def split_at_multiples(
    positions: np.ndarray, sizes: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty segments at multiples of ``step``. Return each piece's segment index, relative start and length."""
    first_chunk = positions // step
    last_chunk = (positions + sizes - 1) // step
    segment_indices = np.repeat(np.arange(len(sizes)), last_chunk - first_chunk + 1)
    chunk_starts = (
        spans(first_chunk, last_chunk - first_chunk + 1) * step
        - positions[segment_indices]
    )
    starts = np.maximum(chunk_starts, 0)
    return (
        segment_indices,
        starts,
        np.minimum(chunk_starts + step, sizes[segment_indices]) - starts,
    )
