"""Logistic regression on a bounded sample, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and bias with an L2 penalty; both labels weigh the same in total, however rare one is."""
    n, width = features.shape
    balance = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())).astype(np.float32)
    w, first, second = (np.zeros(width + 1, np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        error = (sigmoid(features @ w[:-1] + w[-1]) - labels).astype(np.float32) * balance
        gradient = np.r_[error @ features + penalty * w[:-1], error.sum()]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])
