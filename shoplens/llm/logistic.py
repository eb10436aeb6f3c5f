"""Logistic calibration of a raw score."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of sigmoid([1, x] @ c), by Newton steps on the ridge likelihood."""
    x = np.column_stack([np.ones(len(y)), x])
    weight = np.ones(len(y)) if weight is None else weight
    c = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ c)
        slope = x.T @ (weight * (y - p)) - ridge * c
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(c))
        c = c + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return c
