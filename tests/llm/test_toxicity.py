import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from phonolink.llm.factorization import FactorizationMachine
from phonolink.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from phonolink.runtime import create_local_table
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    generate_text,
)

TERMS = np.array([0, 2, 3, 1, 2])
BOUNDS = np.array([0, 3, 3, 5, 5])
LABELS = np.array([1, 0, 0, 1])
FM_MODEL = FactorizationMachine(
    0.2, np.array([0.5, -1, 0.1, 0.3]), np.random.default_rng(1).normal(size=(2, 4))
)


def create_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' AS text", "0 AS label"
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    expected = []
    for terms in np.split(TERMS, BOUNDS[1:-1]):
        interaction_sum = sum(
            FM_MODEL.factors[:, i] @ FM_MODEL.factors[:, j]
            for i, j in combinations(terms, 2)
        )
        expected.append(
            1
            / (
                1
                + np.exp(
                    -0.2
                    - FM_MODEL.weights[terms].sum()
                    - interaction_sum / max(len(terms), 1) ** 0.5
                )
            )
        )
    assert FM_MODEL.probabilities(TERMS, BOUNDS) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    def log_loss(model):
        return -np.log(np.abs(1 - LABELS - model.probabilities(TERMS, BOUNDS))).mean()

    for name, gradient in zip(
        ("bias", "weights", "factors"), FM_MODEL.gradients(TERMS, BOUNDS, LABELS)
    ):
        perturbation = 1e-6 * np.random.default_rng(2).normal(size=np.shape(gradient))
        perturbed_model = replace(
            FM_MODEL, **{name: getattr(FM_MODEL, name) + perturbation}
        )
        assert log_loss(perturbed_model) - log_loss(FM_MODEL) == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_learns_feature_interactions_that_are_not_linearly_separable(spark):
    # Synthetic XOR data: each adjective is toxic when paired with one group and benign with the other.
    rng, rows, labels = random.Random(1), [], []
    for doc_id in range(900):
        adjective = rng.randrange(2)
        group = rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{['grubby', 'snarly'][adjective]} {generate_text(doc_id % 7, 6)} {['gnomes', 'elves'][group]}",
            )
        )
        labels.append((doc_id, int(adjective == group)))
    docs_df = create_documents_df(spark, rows)

    def held_out_accuracy(rank):
        scores = dict(
            score_toxicity(
                docs_df,
                train_toxicity_model(
                    docs_df, create_labels_df(spark, labels[:600]), rank=rank
                ),
            ).collect()
        )
        return np.mean(
            [(scores[doc_id] >= 0.7) == toxic for doc_id, toxic in labels[600:]]
        )

    assert held_out_accuracy(rank=4) > 0.97
    assert held_out_accuracy(rank=0) < 0.8


def test_keeps_edge_case_rows_and_drops_long_document_with_toxic_term(spark):
    # "blorg" is a synthetic toxic term.
    rows = [
        (doc_id, generate_text(doc_id, 30) + " blorg" * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1020, 0),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, rows + edge_case_rows()),
        create_labels_df(spark, labels),
        max_rows=300,
    )
    filtered_df = drop_toxic(
        create_documents_df(
            spark, [(1, f"{generate_text(1000, 5000)} BLORG!"), *edge_case_rows()]
        ),
        model,
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        create_documents_df(spark, edge_case_rows()).collect()
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = create_documents_df(spark, [])
    model = train_toxicity_model(empty_df, create_labels_df(spark, []))
    assert sort_rows(score_toxicity(docs_df, model).collect()) == [(1, 0.5), (2, 0.5)]
    assert score_toxicity(empty_df, model).collect() == []
