"""A second-order factorization machine (Rendle, 2010) over binary term-presence features."""

import math
from dataclasses import dataclass

import numpy as np

from phonolink.llm.batches import sizes_to_offsets, offsets_to_segment_ids, spans

_BATCH_SIZE = 256
_MIN_STEPS = 400
_WEIGHT_LEARNING_RATE = 0.3
_FACTOR_LEARNING_RATE = 0.1


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of columns delimited by ``offsets``. Empty segments sum to zero."""
    sums = np.zeros((len(values), len(offsets) - 1))
    is_nonempty = np.diff(offsets) > 0
    if is_nonempty.any():
        sums[:, is_nonempty] = np.add.reduceat(
            values, offsets[:-1][is_nonempty], axis=1
        )
    return sums


def _interaction_scales(offsets: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(np.diff(offsets), 1))


@dataclass
class FactorizationMachine:
    """Binary classifier whose logit sums ``bias``, the term ``weights`` and the pairwise dot products of ``factors``.

    The interaction sum is divided by the square root of the term count so that it does not dominate in long texts.
    Examples are passed as a flat array of each example's distinct term IDs, delimited by ``offsets``.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return self._forward(terms, offsets)[0]

    def _forward(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        factors = self.factors.take(terms, axis=1)
        factor_sums = _segment_sums(factors, offsets)
        linear, squares = _segment_sums(
            np.stack([self.weights[terms], np.einsum("ij,ij->j", factors, factors)]),
            offsets,
        )
        # The squared sum contains every pair twice, which gives all pairwise interactions in linear time.
        pairwise = ((factor_sums**2).sum(axis=0) - squares) / 2
        return (
            1
            + np.tanh(
                (self.bias + linear + pairwise * _interaction_scales(offsets)) / 2
            )
        ) / 2, factor_sums

    def gradients(
        self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(terms, offsets)
        errors = (probabilities - labels) / len(labels)
        example_ids = offsets_to_segment_ids(offsets)
        scaled_errors = errors * _interaction_scales(offsets)
        weight_grad, square_coef, *sum_grads = (
            np.bincount(terms, row[example_ids], len(self.weights))
            for row in (errors, scaled_errors, *factor_sums * scaled_errors)
        )
        return (
            errors.sum(),
            weight_grad,
            np.reshape(sum_grads, self.factors.shape) - self.factors * square_coef,
        )


def fit_factorization_machine(
    terms: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rank: int = 4,
    epochs: int = 10,
    l1: float = 0.3,
    l2: float = 1.0,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit with mini-batch AdaGrad, using an ``l1`` penalty on the weights and an ``l2`` penalty on the factors.

    Terms strongly associated with one class get larger weight updates and weaker regularization (Wang and Manning,
    2012), so a rare slur is learned from a few examples. With no training examples, every prediction is 0.5.
    """
    rng = np.random.default_rng(seed)
    n_rows = len(labels)
    n_terms = terms.max(initial=-1) + 1
    pos_rate = (labels.sum() + 0.5) / (n_rows + 1)
    prior_logit = math.log(pos_rate / (1 - pos_rate))
    model = FactorizationMachine(
        prior_logit, np.zeros(n_terms), rng.normal(0, 0.01, (rank, n_terms))
    )
    is_positive = np.repeat(labels == 1, np.diff(offsets))
    pos_counts, neg_counts = (
        np.bincount(terms[mask], minlength=n_terms)
        for mask in (is_positive, ~is_positive)
    )
    term_scales = (
        np.abs(
            np.log((pos_counts + pos_rate) / (neg_counts + 1 - pos_rate)) - prior_logit
        )
        ** 1.5
        + 0.05
    )

    grad_sq_sums = [1e-12] * 3
    for _ in range(max(_MIN_STEPS, epochs * n_rows // _BATCH_SIZE) if n_terms else 0):
        batch_rows = rng.choice(n_rows, min(n_rows, _BATCH_SIZE), replace=False)
        sizes = offsets[batch_rows + 1] - offsets[batch_rows]
        batch_terms = terms[spans(offsets[batch_rows], sizes)]
        bias_grad, weight_grad, factor_grad = model.gradients(
            batch_terms, sizes_to_offsets(sizes), labels[batch_rows]
        )
        grad_sq_sums = [
            acc + sq
            for acc, sq in zip(
                grad_sq_sums,
                (bias_grad**2, weight_grad**2, (factor_grad**2).sum(axis=0)),
            )
        ]

        model.bias -= _WEIGHT_LEARNING_RATE * bias_grad / math.sqrt(grad_sq_sums[0])
        step_size = _WEIGHT_LEARNING_RATE / (np.sqrt(grad_sq_sums[1]) + 1 / _BATCH_SIZE)
        updated_weights = model.weights - step_size * term_scales * weight_grad
        model.weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * l1 / n_rows, 0
        )
        step_size = _FACTOR_LEARNING_RATE / np.sqrt(grad_sq_sums[2])
        model.factors = (model.factors - step_size * factor_grad) / (
            1 + step_size * l2 / n_rows
        )
    return model
