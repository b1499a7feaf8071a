"""Non-negative positive-unlabelled (PU) learning of a linear classifier (Kiryo et al., 2017).

The unlabelled data is a mixture with a known fraction of positives, the class prior. The risk on
negatives can therefore be estimated as the loss of classifying all unlabelled examples as negative,
minus the prior times the loss of classifying the positives as negative. Overfitting drives this
estimate below zero, which is impossible for the true risk. Training then applies gradient ascent to
the estimate until it is non-negative again.
"""

from typing import NamedTuple

import numpy as np

_RATE, _MEAN_DECAY, _SQUARE_DECAY = 0.1, 0.9, 0.99


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_non_negative_risk(
    features: SparseRows,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    n_steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative logistic risk with Adam and return the weights and bias.

    A row may be in both the positive and unlabelled samples. Features are evidence for the positive
    class only, so weights are constrained to be non-negative. Each weight has its own ridge
    penalty, in units of one positive example's loss.
    """
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    ridge = penalties * positive_weights.max()
    features_t = features.transposed()
    parameters = np.append(np.zeros(features.shape[1]), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment = 0.0
    second_moment = 0.0

    for step in range(1, n_steps + 1):
        logits = features.times(weights) + parameters[-1]
        probabilities = sigmoid(logits)
        if negative_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = (
                positive_weights * (probabilities - 1)
                + negative_weights * probabilities
            )
        else:
            logit_grads = -negative_weights * probabilities
        gradient = np.append(
            features_t.times(logit_grads) + ridge * weights, logit_grads.sum()
        )
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-9
        parameters -= _RATE * first_moment / (1 - _MEAN_DECAY**step) / denominator
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
