import os
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phonolink.llm.curve_packing import hilbert_keys, pack_along_curve
from phonolink.llm.token_files import (
    as_matrix,
    best_fit_decreasing,
    pack_best_fit,
    unpack_segments,
    write_token_files,
)
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

EDGE_CASE_TEXTS = [
    "It's  DON'T\x0b'll ΟΔΟΣ é ́e a b\x1cc\x85d",
    "a<|endoftext|>b <|ENDOFTEXT|> 1234 ...!!",
    "x" * 3000,
]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_packing_preserves_all_tokens_without_gaps(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *[generate_text(1, 50)] * 20]),
        *edge_case_rows(),
    ]
    segments = pack_along_curve(
        create_documents_df(spark, rows), sequence_length=256
    ).collect()
    position = 0
    reconstructed = []
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 256)
        assert (
            segment.offset + segment.length <= 256
            and len(segment.ids) == 4 * segment.length
        )
        position += segment.length
        if segment.start == 0:
            reconstructed.append((segment.doc_id, []))
        assert (segment.doc_id, segment.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][1]),
        )
        reconstructed[-1][1].extend(np.frombuffer(segment.ids, "<u4").tolist())
    assert sort_rows(reconstructed) == sort_rows(brute_force.encode_documents(rows))
    assert all(left.curve_key <= right.curve_key for left, right in pairwise(segments))


def test_curve_packing_clusters_by_topic_regardless_of_partitioning(spark):
    topics = [
        "cat dog horse sheep",
        "red green blue yellow",
        "one two three four",
        "north south east west",
    ]
    rng = np.random.default_rng(1)
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(rng.choice(topics[doc_id % 4].split(), 200)))
            for doc_id in range(200)
        ],
    )
    segments = pack_along_curve(docs_df).collect()
    doc_order = [segment.doc_id for segment in segments if segment.start == 0]
    assert sum(left % 4 == right % 4 for left, right in pairwise(doc_order)) > 180
    assert pack_along_curve(docs_df.repartition(5)).collect() == segments


def test_curve_packing_balances_tokens_across_partitions_under_skew(spark):
    rows = [
        (doc_id, generate_text(doc_id, 3) if doc_id % 20 else "cat dog " * 10_000)
        for doc_id in range(1600)
    ]
    segments_df = pack_along_curve(create_documents_df(spark, rows)).selectExpr(
        "spark_partition_id() AS task", "length"
    )
    tokens_per_partition = [
        n_tokens for _, n_tokens in segments_df.groupBy("task").sum("length").collect()
    ]
    assert max(tokens_per_partition) < sum(tokens_per_partition) / 3


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_selects_tightest_bin(case):
    capacity, lengths = case
    bins, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    bin_loads = defaultdict(int)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + lengths[item] <= capacity),
            default=0,
        )
        assert offsets[item] == bin_loads[bins[item]] == best_fit_load
        bin_loads[bins[item]] += lengths[item]


def split_into_chunks(encoded_docs, max_length):
    return [
        (doc_id, start, ids[start : start + max_length])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), max_length)
    ]


def test_token_files_load_as_matrices_without_spark(spark, tmp_path):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(150))]
        ),
        *edge_case_rows(),
    ]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path / "tokens"),
        sequence_length=256,
        pad_id=7,
    )
    batch = pq.read_table(tmp_path / "tokens").combine_chunks().to_batches()[0]
    segments = []
    for row, ids, positions in zip(
        batch.to_pylist(),
        as_matrix(batch),
        as_matrix(batch, "position_ids"),
        strict=True,
    ):
        for doc_id, start, (offset, end) in zip(
            row["doc_ids"], row["starts"], pairwise(row["cu_seqlens"]), strict=True
        ):
            assert positions[offset:end].tolist() == list(range(end - offset))
            segments.append((doc_id, start, ids[offset:end].tolist()))
        assert (
            row["cu_seqlens"][0] == 0
            and ids[end:].tolist() == [7] * (256 - end)
            and not positions[end:].any()
        )
    assert sort_rows(segments) == sort_rows(
        split_into_chunks(brute_force.encode_documents(rows), 256)
    )
    assert len(set(batch["sequence_id"].to_pylist())) == batch.num_rows
    assert batch.num_rows <= sum(len(ids) for *_, ids in segments) / 256 + 6


def test_best_fit_supports_small_shards_uint32_ids_and_whitespace_preserving_tokenizer(
    spark,
):
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, None, *(generate_text(seed, 30) for seed in range(40))]
        )
    )
    packed_df = pack_best_fit(
        create_documents_df(spark, rows),
        vocabulary_path,
        sequence_length=64,
        end_id=70_000,
        shard_tokens=500,
    )
    segments = unpack_segments(packed_df).collect()
    actual = [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in segments
    ]
    assert sort_rows(actual) == sort_rows(
        split_into_chunks(
            brute_force.encode_documents(rows, vocabulary_path, 70_000), 64
        )
    )
    assert len({(row.sequence_id, row.offset) for row in segments}) == len(segments)


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    assert (
        pack_along_curve(empty_df).collect()
        == write_token_files(empty_df, str(tmp_path / "tokens")).collect()
        == []
    )
