"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, inf
from typing import NamedTuple

import numpy as np

# Standard decay rates (beta1, beta2) for Adam's first and second moment estimates.
_ADAM_DECAY = (0.9, 0.999)


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with no duplicate (row, column) entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, vector[self.columns] * self.values, self.n_rows)

    def transposed(self, n_columns: int) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, n_columns)

    def squared(self) -> "SparseRows":
        """Return the element-wise square."""
        return self._replace(values=self.values**2)


# Returns features and labels. Batches are built lazily, so only one is in memory at a time.
Batch = Callable[[], tuple[SparseRows, np.ndarray]]


@dataclass(frozen=True)
class Training:
    """Hyperparameters for minimizing logistic loss with Adam and linear learning rate decay.

    Attributes:
        rank: Length of each feature's factor vector.
        epochs: Passes over the batches; increased if needed to reach ``least_steps`` steps.
        penalty: L2 regularization strength for all parameters except the bias.
    """

    rank: int = 8
    epochs: int = 6
    least_steps: int = 300
    step_size: float = 0.05
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, one weight per feature, and ``factors`` of shape (rank, features).

    The interaction weight of two features is the dot product of their factor vectors.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 per row, in time linear in the non-zero entries."""
        return self._forward(features)[0]

    def gradients(self, features: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors."""
        probabilities, factor_sums = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        features_t = features.transposed(len(self.weights))
        interaction_grads = np.stack(
            [features_t.dot(errors * factor_sum) for factor_sum in factor_sums]
        )
        self_interaction_grads = self.factors * features_t.squared().dot(errors)
        return [
            errors.sum(keepdims=True),
            features_t.dot(errors),
            interaction_grads - self_interaction_grads,
        ]

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        # The sum of pairwise interactions equals (square of the sum - sum of squares) / 2.
        factor_sums = np.stack([features.dot(factor) for factor in self.factors])
        sum_of_squares = features.squared().dot((self.factors**2).sum(axis=0))
        logits = (
            self.bias
            + features.dot(self.weights)
            + (sum(factor_sums**2) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def build_constant_model(label: bool, n_features: int) -> FactorizationMachine:
    """Build a model that always predicts ``label`` with probability 1."""
    bias = np.array([inf if label else -inf])
    return FactorizationMachine(bias, np.zeros(n_features), np.zeros((1, n_features)))


def fit_factorization_machine(
    batches: Sequence[Batch], n_features: int, config: Training
) -> FactorizationMachine:
    """Fit a model on batches of features and labels. Training is deterministic."""
    factors = np.random.default_rng(config.seed).normal(
        0, 0.01, (config.rank, n_features)
    )
    model = FactorizationMachine(np.zeros(1), np.zeros(n_features), factors)
    parameters = [model.bias, model.weights, model.factors]
    penalties = [0, config.penalty, config.penalty]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    n_steps = len(batches) * max(config.epochs, ceil(config.least_steps / len(batches)))
    beta1, beta2 = _ADAM_DECAY
    for step in range(1, n_steps + 1):
        bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        step_size = config.step_size * (1 - (step - 1) / n_steps) * bias_correction
        grads = model.gradients(*batches[step % len(batches)]())
        for param, grad, penalty, (exp_avg, exp_avg_sq) in zip(
            parameters, grads, penalties, moments
        ):
            grad += penalty * param
            exp_avg += (1 - beta1) * (grad - exp_avg)
            exp_avg_sq += (1 - beta2) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return model
