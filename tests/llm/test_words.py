import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from phonolink.llm.batches import chunk_by_size, iter_text_slices
from phonolink.llm.words import Words
from tests.llm.brute_force import ascii_lower

WORDS = st.sampled_from(
    [
        "a",
        "A",
        "a\0",
        "é",
        "É",
        "x" * 8,
        "x" * 9,
        "x" * 32,
        "x" * 33,
        "x" * 32 + "y",
        " ",
        "\n\t",
    ]
)


@settings(deadline=None)
@given(
    st.lists(st.lists(WORDS, max_size=8).map(" ".join), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes, offsets = Words.between_white_space(
        pa.array(["skipped", *texts])[1:]
    ).shingles(width, short_as_one=True)
    word_lists = [re.findall(r"[^ \t\n]+", ascii_lower(text)) for text in texts]
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(all_shingles))
        == len(set(hashes))
        == len(set(zip(all_shingles, hashes)))
    )


def test_word_hashes_ignore_unicode_case_and_punctuation():
    hashes = Words.between_punctuation(
        pa.array(["“Émile”—DOG, 42!", "émile dog 42"])
    ).hashes()
    assert hashes[:3].tolist() == hashes[3:].tolist()


def test_chunk_by_size_respects_limit_and_isolates_oversized_items():
    chunks = chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_text_slices_cover_all_rows_and_fill_nulls_with_empty_strings():
    slices = [
        text_slice.to_pylist()
        for _, text_slice in iter_text_slices(pa.array(["abc", None, "defg", "h"]), 4)
    ]
    assert slices == [["abc", ""], ["defg"], ["h"]]
