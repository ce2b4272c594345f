"""Logistic regression on a sample of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic (sigmoid) function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LogisticModel:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> LogisticModel:
        """Fit the model using Newton's method, with L2 regularization on the weights.

        Labels are smoothed as in Platt (1999), so the solution is finite even if the classes are
        separable or one is absent. With no training examples, all log-odds are 0.
        """
        n_positive = int(labels.sum())
        smoothed_labels = np.where(
            labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
        )
        nonzero_cols = np.flatnonzero(features.any(axis=0))
        design_matrix = np.hstack(
            [features[:, nonzero_cols], np.ones((len(labels), 1))]
        )
        penalties = np.append(np.full(len(nonzero_cols), l2_penalty), 0)

        def compute_loss(params: np.ndarray) -> float:
            log_odds = design_matrix @ params
            log_loss = np.logaddexp(0, log_odds) - smoothed_labels * log_odds
            return log_loss.sum() + penalties @ params**2 / 2

        params = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_ITERATIONS if len(labels) else 0):
            probs = probability(design_matrix @ params)
            gradient = (probs - smoothed_labels) @ design_matrix + penalties * params
            weighted_design = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalties), gradient
            )
            if step @ gradient < _TOLERANCE:
                break
            while compute_loss(params - step) > compute_loss(params):
                step /= 2
            params -= step
        weights = np.zeros(features.shape[1])
        weights[nonzero_cols] = params[:-1]
        return cls(weights, float(params[-1]))
