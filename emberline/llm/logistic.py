"""Logistic regression on a few dense features, for labelled samples of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberline.llm.arrays import sigmoid

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LogisticModel:
        """Fit on standardized features using Newton's method with step halving.

        Empty input yields a model whose logits are all 0.
        """
        if not len(features):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 0.01)
        design_matrix = np.column_stack(
            [(features - mean) / std, np.ones(len(features))]
        )

        def loss(weights: np.ndarray) -> float:
            logits = design_matrix @ weights
            return (
                np.logaddexp(0, logits).sum()
                - logits @ labels
                + l2_penalty * weights @ weights / 2
            )

        weights = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probs * (1 - probs))
            ) @ design_matrix + l2_penalty * np.eye(len(weights))
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + l2_penalty * weights
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-6:
                break
        return cls(weights[:-1] / std, float(weights[-1] - weights[:-1] @ (mean / std)))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept
