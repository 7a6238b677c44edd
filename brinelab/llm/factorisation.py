"""A factorisation machine for sparse vectors (Rendle, 2010)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from brinelab.llm.labels import sigmoid

# An (indices, values) pair. The indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass
class FactorisationMachine:
    """Row i of ``parameters`` holds the linear weight of feature i, followed by its latent factors.

    The interaction weight of two features is the dot product of their latent factors.
    """

    bias: float
    parameters: np.ndarray

    def log_odds(self, vector: SparseVector) -> float:
        """Compute the log odds in linear time, using sum of pairwise products = (sum^2 - sum of squares) / 2."""
        indices, values = vector
        terms = self.parameters[indices] * values[:, None]
        sums = terms.sum(axis=0, dtype=np.float64)
        return (
            self.bias
            + sums[0]
            + (sums[1:] @ sums[1:] - np.square(terms[:, 1:]).sum(dtype=np.float64)) / 2
        )

    def gradient(self, vector: SparseVector) -> np.ndarray:
        """Return the gradient of the log odds with respect to the parameters of the vector's features."""
        indices, values = vector
        terms = self.parameters[indices] * values[:, None]
        term_gradients = terms.sum(axis=0) - terms
        term_gradients[:, 0] = 1
        return term_gradients * values[:, None]


def train(
    vectors: Sequence[SparseVector],
    labels: np.ndarray,
    dimensions: int,
    rank: int = 8,
    epochs: int = 4,
    learning_rate: float = 0.1,
    weight_decay: float = 0.001,
) -> FactorisationMachine:
    """Minimise the logistic loss with AdaGrad. The result depends only on the examples and their order."""
    rng = np.random.default_rng(0)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FactorisationMachine(bias, np.zeros((dimensions, 1 + rank), np.float32))
    # Features absent from the training data keep zero factors, so they do not affect scores.
    is_observed = np.zeros(dimensions, bool)
    for indices, _ in vectors:
        is_observed[indices] = True
    model.parameters[is_observed, 1:] = rng.normal(0, 0.02, (is_observed.sum(), rank))

    squared_grad_sums = np.full_like(model.parameters, 0.5)
    for _ in range(epochs):
        for example_index in rng.permutation(len(vectors)):
            indices, _ = vector = vectors[example_index]
            error = float(sigmoid(model.log_odds(vector)) - labels[example_index])
            gradient = (
                error * model.gradient(vector)
                + weight_decay * model.parameters[indices]
            )
            squared_grad_sums[indices] = updated_sums = squared_grad_sums[
                indices
            ] + np.square(gradient)
            model.parameters[indices] -= (
                learning_rate * gradient / np.sqrt(updated_sums)
            )
    return model
