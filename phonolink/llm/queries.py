"""Queries that run each corpus operator on the full tables of a corpus directory; see ``read_corpus`` for the tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.llm.corpus import read_corpus
from phonolink.llm.curve_packing import pack_along_curve
from phonolink.llm.decontamination import find_leaks
from phonolink.llm.jaccard_join import jaccard_components
from phonolink.llm.language_id import identify_languages, train_language_model
from phonolink.llm.license_scan import scan_licenses
from phonolink.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from phonolink.llm.suffix_dedup import remove_duplicate_substrings
from phonolink.llm.token_files import unpack_segments, write_token_files
from phonolink.llm.toxicity import (
    TOXICITY_THRESHOLD,
    is_held_out,
    score_toxicity,
    train_toxicity_model,
)
from phonolink.llm.voronoi_search import quantize_embeddings, top_k_join
from phonolink.runtime import scratch_folder


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those matches, and all detected spans."""
    kinds = [kind for kind, *_ in KNOWN_SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding self-matches."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_k_join(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, the labels of matched names and notices, and the top score."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "array_join(base_labels, ',') AS base_labels",
        "array_join(sort_array(array_union(base_labels, notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's removal counts and a digest of the remainder.

    The last three columns describe duplicate passages of over 50 words, which may be shorter than 400 bytes: whether
    any exist, how many bytes they cover, and a digest of the text with those passages also removed.
    """
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), min_bytes=400, min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(passages) > 0 AS has_repeated_passage",
        "aggregate(passages, 0L, (total, one) -> total + one.end - one.start) AS n_passage_bytes",
        "sha2(cleaned, 256) AS cleaned_sha256",
    )


def curve_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents by similarity into 2048-token sequences and return the location of each document segment."""
    return pack_along_curve(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_file_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as best-fit token files to the shared scratch directory and return the segments read back."""
    sequences = write_token_files(
        read_corpus(spark, data_dir, "documents"), scratch_folder(spark, "token-files")
    )
    return (
        unpack_segments(sequences).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using text likelihoods learned from the documents."""
    model = train_language_model(read_corpus(spark, data_dir, "documents"))
    return identify_languages(read_corpus(spark, data_dir, "pages"), model)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, maximum similarity and matches."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "array_join(transform(leaks, one -> concat_ws(':', one.item_id, one.first_word, one.n_words)), ',') AS matches",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, linking at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir, "documents"), shingle_words=3, min_percent=90
    )
