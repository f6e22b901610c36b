"""Validate the built-in corpus queries on the provided datasets against brute-force results or held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from phonolink.llm import queries
from tests.llm import brute_force
from tests.llm.helpers import sort_rows, create_documents_df


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def docs(medium_dir):
    return read_rows(medium_dir, "documents", "doc_id", "text")


def test_secret_spans(spark, medium_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_dir).collect()
    }
    for doc_id, text in docs:
        spans = [
            ":".join(map(str, span)) for span in brute_force.find_known_secrets(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))


def test_nearest_embeddings(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{medium_dir}/embeddings.parquet'"
        )
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sort_rows(
        queries.nearest_embeddings(spark, medium_dir).collect()
    ) == sort_rows(expected)


def test_license_labels(spark, medium_dir, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.license_labels(spark, medium_dir).collect()
    }
    for doc_id, text in docs:
        (n_words, matches), row = (
            brute_force.find_license_names(text),
            rows_by_id[doc_id],
        )
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base, row.base_labels) == (
            n_words,
            len(matches),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert "Licensed under CC BY-NC" not in text or "cc-by-nc" in row.labels


def test_repeated_passages(spark, medium_dir, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        + (
            bool(passages),
            sum(end - start for start, end in passages),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept, passages, cleaned in brute_force.remove_duplicate_passages(
            docs, 400, 51
        )
    ]
    assert sort_rows(
        queries.repeated_passages(spark, medium_dir).collect()
    ) == sort_rows(expected)


def test_repeated_passages_detects_duplicates_over_50_words_but_under_400_bytes(
    spark, tmp_path
):
    long_passage, short_passage = (
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {long_passage} two",
        f"three {long_passage} four",
        f"one {short_passage} two",
        f"three {short_passage} four",
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (*texts, "one  two", "three  four")
    ]
    assert [row[:5] for row in results] == [
        (i, len(text), 0, 0, digests[i]) for i, text in enumerate(texts)
    ]
    assert [row[5:] for row in results[:2]] == [
        (True, len(long_passage), digest) for digest in digests[4:]
    ]
    assert [row[5:] for row in results[2:]] == [
        (False, 0, digest) for digest in digests[2:4]
    ]


@pytest.mark.parametrize(
    "query, dtype",
    [(queries.curve_packed_pieces, "<u4"), (queries.token_file_segments, "<u2")],
)
def test_packed_segments_cover_all_tokens_with_low_padding(
    spark, medium_dir, docs, query, dtype
):
    token_ids = dict(brute_force.encode_documents(docs))
    offsets = dict.fromkeys(token_ids, 0)
    segments = query(spark, medium_dir).collect()
    for segment in sorted(segments):
        assert segment.start == offsets[segment.doc_id]
        offsets[segment.doc_id] += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.doc_id][segment.start : offsets[segment.doc_id]],
                dtype,
            )
        )
    assert offsets == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert 2048 * len({segment.sequence_id for segment in segments}) < 1.01 * sum(
        offsets.values()
    )


def test_toxicity_scores_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    labeled_rows = [
        (rows_by_id[doc_id], toxic)
        for doc_id, toxic in read_rows(data_dir, "labels", "doc_id", "toxic")
    ]
    assert (
        np.mean(
            [row.predicted for row, toxic in labeled_rows if row.held_out and toxic]
        )
        > 0.8
    )
    assert (
        np.mean(
            [row.predicted for row, toxic in labeled_rows if row.held_out and not toxic]
        )
        < 0.01
    )


def test_page_languages_match_held_out_url_path_labels(spark, medium_dir):
    expected = [
        (page_id, url.split("/")[3])
        for page_id, url in read_rows(medium_dir, "pages", "page_id", "url")
    ]
    predictions = dict(
        queries.page_languages(spark, medium_dir)
        .select("page_id", "language")
        .collect()
    )
    assert (
        np.mean([predictions[page_id] == language for page_id, language in expected])
        > 0.98
    )


def test_benchmark_leaks(spark, medium_dir, docs):
    benchmark_items = [
        text.lower().split() for (text,) in read_rows(medium_dir, "benchmark", "text")
    ]
    is_contaminated = dict(
        queries.benchmark_leaks(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    for doc_id, text in docs:
        normalized_text = " ".join(text.lower().split())
        if any(" ".join(words) in normalized_text for words in benchmark_items):
            assert is_contaminated[doc_id]
        elif is_contaminated[doc_id]:
            assert any(
                " ".join(words[i : i + 8]) in normalized_text
                for words in benchmark_items
                for i in range(len(words) - 7)
            )


def test_near_duplicate_components(spark, small_dir):
    expected = brute_force.find_components(
        read_rows(small_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert sort_rows(
        queries.near_duplicate_components(spark, small_dir).collect()
    ) == sort_rows(expected)
