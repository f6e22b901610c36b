"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

from tokenizers import Tokenizer

from phonolink.llm.tokens import default_vocabulary_path


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_known_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, ascii_lower(text))
        if len(match[2]) >= 8
    ]
    for kind, pattern in (("access", "AKIA[A-Z0-9]{12,}"), ("hex", "[0-9a-f]{32,}")):
        spans += [(kind, *match.span()) for match in re.finditer(pattern, text or "")]
    return sorted(spans, key=lambda span: span[1])


def find_license_names(text):
    """Return the word count, and the word offset and label of each license mention."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    mentions = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases.items()
        if words[i : i + len(phrase)] == phrase
    ]
    return len(words), mentions


def remove_repeated_spans(rows, window):
    """Remove repeated byte spans, yielding ``doc_id, n_bytes, spans, kept`` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask, span_end = [], 0
        for i in range(len(text)):
            if i + window <= len(text) and counts[hash(text[i : i + window])] > 1:
                span_end = i + window
            removal_mask.append(i < span_end)
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removal_mask.__getitem__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def remove_duplicate_passages(rows, window, width):
    """Remove repeated spans and passages, yielding ``doc_id, n_bytes, spans, kept, passages, cleaned`` for each row."""
    texts = [(text or "").encode() for _, text in rows]
    word_lists = [tuple(text.lower().split()) for text in texts]
    shingle_lists = [
        [words[i : i + width] for i in range(len(words) - width + 1)]
        for words in word_lists
    ]
    counts = Counter(shingle for shingles in shingle_lists for shingle in shingles)
    for (doc_id, n_bytes, spans, kept_bytes), text, shingles in zip(
        remove_repeated_spans(rows, window), texts, shingle_lists
    ):
        word_spans = [match.span() for match in re.finditer(rb"\S+", text)]
        duplicate_indices = {
            j
            for i, shingle in enumerate(shingles)
            if counts[shingle] > 1
            for j in range(i, i + width)
        }
        runs = [
            list(indices)
            for is_duplicate, indices in groupby(
                range(len(word_spans)), duplicate_indices.__contains__
            )
            if is_duplicate
        ]
        passages = [(word_spans[run[0]][0], word_spans[run[-1]][1]) for run in runs]
        removed_offsets = {
            i for start, end in spans + passages for i in range(start, end)
        }
        yield doc_id, n_bytes, spans, kept_bytes, passages, bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        )


def find_components(rows, width, min_percent):
    """Cluster rows by Jaccard similarity, yielding ``doc_id, n_shingles, component_id, component_size`` for each."""
    word_lists = [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= min_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, components):
        member_ids = [
            rows[member][0] for member in members if rows[member][0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), len(members)


def encode_documents(rows, vocabulary_path=None, eos_id=1):
    tokenizer = Tokenizer.from_file(vocabulary_path or default_vocabulary_path())
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in rows
    ]
