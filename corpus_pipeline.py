"""Turn raw documents into packed training sequences.

Each stage takes a SparkSession, the documents from the previous stage, and the corpus directory. All stages but the
last preserve their input columns. Null texts are treated as empty, and an empty input yields an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.llm.corpus import read_corpus
from phonolink.llm.curve_packing import pack_along_curve
from phonolink.llm.decontamination import drop_leaks
from phonolink.llm.jaccard_join import drop_near_duplicates
from phonolink.llm.secret_scan import redact_secrets
from phonolink.llm.toxicity import drop_toxic, is_held_out, train_toxicity_model
from phonolink.runtime import build_session, release_materialized, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus's labelled documents and drop the documents it flags."""
    train_labels = read_corpus(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(
        docs,
        train_toxicity_model(read_corpus(spark, sf_dir, "documents"), train_labels),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (at least 80% Jaccard similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` if the column is present."""
    masked = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their token IDs and a CRC32 of the IDs."""
    return pack_along_curve(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as materialize:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus_dir).write.parquet(
        arguments.output
    )
