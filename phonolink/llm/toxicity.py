"""Toxicity scoring with a factorization machine over hashed terms.

A linear model weights each word independently. A factorization machine also models pairwise interactions, so it can
learn that a harsh word and the name of a group are toxic together even though each is harmless alone.
"""

from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phonolink.llm.batches import (
    to_list_array,
    from_list_array,
    map_texts,
    broadcast_lazy_singleton,
    make_text_udf,
)
from phonolink.llm.corpus import sample_by_hash, select_id_and_text
from phonolink.llm.factorization import FactorizationMachine, fit_factorization_machine
from phonolink.llm.words import Words, distinct_per_segment
from phonolink.runtime import materialize, release_materialized

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 20_000

# Longer words also emit a prefix of this length as a stem, so the model generalizes across inflected forms.
_STEM_BYTES = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization ``machine`` and its vocabulary of hashed ``terms``, in the order of its weights."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts score like texts with no known terms."""

        def load_model(
            terms: np.ndarray, params: dict
        ) -> tuple[pd.Index, FactorizationMachine]:
            return pd.Index(terms), FactorizationMachine(**params)

        get_model = broadcast_lazy_singleton(
            spark, load_model, self.terms, asdict(self.machine)
        )

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            vocabulary, machine = get_model()
            return pa.array(
                machine.probabilities(*_lookup_term_indices(texts, vocabulary))
            )

        return make_text_udf(predict_probabilities, "double")(text)


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic third of ``doc_id`` values as the evaluation set."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    **fit_kwargs,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` label of 0 or 1 in ``labels``. Only the text affects a score.

    Training uses the ``max_rows`` labelled IDs with the lowest hashes, and the ``max_terms`` terms most strongly
    associated with the label in that sample. The sample is collected to the driver as term indices, never as text.
    ``fit_kwargs`` are passed to ``fit_factorization_machine``.

    Null IDs and null labels are ignored. An ID is toxic if any of its labels is, and if it has several texts the
    lexicographically greatest is used. With no labelled texts, every score is 0.5.
    """
    doc_labels = materialize(
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(int(toxic) <> 0) AS label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(select_id_and_text(docs).select("doc_id").distinct(), "doc_id", "semi")
    )
    examples = materialize(
        select_id_and_text(docs)
        .join(F.broadcast(sample_by_hash(doc_labels, "doc_id", max_rows)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
    )
    terms = _select_terms_by_chi_squared(examples, max_terms)
    features = map_texts(
        examples,
        lambda texts: {
            "terms": to_list_array(*_lookup_term_indices(texts, pd.Index(terms)))
        },
        "terms array<int>",
    )
    sample = features.toArrow().sort_by("doc_id")
    release_materialized(doc_labels, examples)
    machine = fit_factorization_machine(
        *from_list_array(sample["terms"].combine_chunks()),
        sample["label"].to_numpy(),
        **fit_kwargs,
    )
    return ToxicityModel(terms, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, regardless of its ID. Requires no shuffle."""
    return select_id_and_text(docs).select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    return docs.where(model.score(docs.sparkSession, "text") < threshold)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_punctuation(texts)
    stems = words.hashes(_STEM_BYTES) + (words.sizes > _STEM_BYTES)
    return (
        np.column_stack([words.hashes(), stems]).ravel().view(np.int64),
        2 * words.bounds,
    )


def _lookup_term_indices(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = _hash_terms(texts)
    term_indices = vocabulary.get_indexer(hashes)
    known_positions = np.flatnonzero(term_indices >= 0)
    return distinct_per_segment(
        term_indices[known_positions].astype(np.int32),
        np.searchsorted(known_positions, offsets),
    )


def _select_terms_by_chi_squared(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the top terms by chi-squared statistic against the label, among those in at least two examples."""
    n_rows, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    with_terms = map_texts(
        examples.select("label", "text"),
        lambda texts: {
            "terms": to_list_array(*distinct_per_segment(*_hash_terms(texts)))
        },
        "terms array<long>",
    )
    chi_squared = F.expr(
        f"pow(n_toxic * {n_rows}D - n * {n_toxic}D, 2) / (n * ({n_rows} - n + 0.5D))"
    )
    return (
        with_terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
        .where("n > 1")
        .orderBy(chi_squared.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )
