"""Helpers for reading corpus tables and for normalizing, keying and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.sources.files import literal_path
from phonolink.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory.

    ``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, toxic``; ``benchmark`` has
    ``item_id, text``; ``pages`` has ``page_id, url, html``; ``embeddings`` has ``vec_id, embedding``.
    """
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id, text`` to avoid column name collisions, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def row_key(docs: DataFrame) -> Column:
    """Build a non-null key for joining results back to documents. Only rows with equal ID and text share a key."""
    text_hash = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key, text`` for each document."""
    docs = select_id_and_text(docs)
    return docs.select(row_key(docs).alias("row_key"), "text")


def sample_by_hash(df: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ID hashes. The result is independent of partitioning."""
    id_hash = F.pmod(F.xxhash64(id_col), F.lit(1 << 52))
    # Without this prefilter, every task would send its own top rows to the single task that applies the limit.
    candidates = df.filter(
        id_hash <= (2 * max_rows + 100) / max(df.count(), 1) * 2.0**52
    )
    return candidates.orderBy(id_hash, id_col).limit(max_rows)
