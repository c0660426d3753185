"""Brute-force pandas reference implementations for logic that cannot be expressed in SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive (returned) order with every negative one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def average_precision(labels, scores) -> float:
    """Compute average precision, using each positive order's score as an inclusive threshold."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    meets_threshold = scores >= scores[labels == 1][:, None]
    return float((meets_threshold @ labels / meets_threshold.sum(axis=1)).mean())


def brier(labels, scores) -> float:
    """Compute the Brier score (mean squared error)."""
    return float(np.mean((np.asarray(scores) - np.asarray(labels)) ** 2))


def log_loss(labels, scores) -> float:
    """Compute the mean negative log-likelihood of the labels."""
    likelihoods = np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores))
    return float(-np.log(likelihoods.clip(2.0**-52, 1 - 2.0**-52)).mean())


@dataclass
class DenseLogisticRegression:
    """L2-regularized logistic regression, fitted to convergence on a dense matrix with Newton's method."""

    training: pd.DataFrame
    features: Sequence[str]

    def __post_init__(self):
        design = self._design(self.training)
        labels = self.training["returned"].to_numpy()
        matrix = design.to_numpy()
        penalty = np.diag((design.columns != "intercept").astype(float))
        weights = np.zeros(matrix.shape[1])
        for step_size in [0.5] * 10 + [1.0] * 10:
            probability = 1 / (1 + np.exp(-matrix @ weights))
            gradient = matrix.T @ (probability - labels) + penalty @ weights
            hessian = (matrix.T * probability * (1 - probability)) @ matrix + penalty
            weights -= step_size * np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-8
        self.weights = pd.Series(weights, design.columns)

    def score(self, df: pd.DataFrame) -> np.ndarray:
        """Predict the return probability for each order."""
        return 1 / (1 + np.exp(-self._design(df).to_numpy() @ self.weights.to_numpy()))

    def _design(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": pd.Series(1.0, df.index)}
        for feature in self.features:
            train_col = self.training[feature]
            if train_col.dtype == object:
                columns |= {
                    f"{feature}={value}": df[feature] == value
                    for value in train_col.unique()
                }
            else:
                columns[feature] = (df[feature] - train_col.mean()) / (
                    train_col.std(ddof=0) if train_col.nunique() > 1 else 1
                )
        return pd.DataFrame(columns).astype(float)
