"""A second-order factorisation machine (Rendle, "Factorization Machines", ICDM 2010).

The interaction weight of two features is the inner product of their latent factor vectors. Pairwise
interactions are summed in time linear in the number of features, because for each factor
``sum(v[i] * x[i] * v[j] * x[j] for i < j) == (sum(v * x) ** 2 - sum((v * x) ** 2)) / 2``.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from climalert.llm.common.ragged import RaggedArray
from climalert.llm.filters.logistic import sigmoid

_BATCH_ROWS = 64
_MIN_STEPS = 400
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-4
_INIT_SCALE = 0.02


class SparseRows(NamedTuple):
    """A sparse matrix stored as each row's non-zero feature indices and their aligned values."""

    features: RaggedArray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        values = self.features.holding(self.values).take(row_indices).values
        return SparseRows(self.features.take(row_indices), values)


@dataclass(frozen=True)
class FactorisationMachine:
    """A factorisation machine for binary classification.

    ``parameters`` has one row per feature: its linear weight followed by its latent factors.
    """

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        epochs: int,
    ) -> Self:
        """Minimise the logistic loss with AdaGrad. Features unseen in training keep zero weights."""
        rng = np.random.default_rng(0)
        prior = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(
            math.log(prior / (1 - prior)), np.zeros((n_features, 1 + rank), np.float32)
        )
        if not len(labels):
            return model
        seen_features = np.unique(rows.features.values)
        model.parameters[seen_features, 1:] = rng.normal(
            0, _INIT_SCALE, (len(seen_features), rank)
        )
        grad_sq_sum = np.full_like(model.parameters, 1e-4)
        n_batches = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(max(epochs, math.ceil(_MIN_STEPS / n_batches))):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
                gradient += _L2_PENALTY * model.parameters[feature_ids]
                grad_sq_sum[feature_ids] += gradient**2
                model.parameters[feature_ids] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[feature_ids])
                )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices present in ``rows`` and the mean loss gradient for each."""
        log_odds, terms, row_sums = self._forward(rows)
        row_indices = rows.features.owners
        gradients = row_sums[row_indices] - terms
        gradients[:, 0] = 1
        gradients *= (
            (sigmoid(log_odds) - labels)[row_indices] * rows.values / len(labels)
        )[:, None]
        feature_ids, inverse = np.unique(rows.features.values, return_inverse=True)
        return feature_ids, np.column_stack(
            [np.bincount(inverse, column) for column in gradients.T]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = (
            self.parameters.take(rows.features.values, axis=0) * rows.values[:, None]
        )
        row_sums = rows.features.holding(terms).reduce(np.add).astype(np.float64)
        squared_norms = np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
        interactions = (row_sums[:, 1:] ** 2).sum(1) - rows.features.holding(
            squared_norms
        ).reduce(np.add)
        return self.bias + row_sums[:, 0] + interactions / 2, terms, row_sums
