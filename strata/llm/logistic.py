"""Logistic regression on a bounded sample that fits in memory."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 8) -> np.ndarray:
    """Weights (the intercept last) by Newton's method with a ridge penalty on all but the intercept."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    share = min(max(float(target.mean()) if len(target) else 0.5, 1e-4), 1 - 1e-4)
    weights = np.zeros(x.shape[1])
    weights[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        p = predict(x, weights)
        gradient = x.T @ (p - target) + penalty * weights
        spread = np.maximum(p * (1 - p), 1e-6).astype(x.dtype)
        step = np.linalg.solve((x.T * spread) @ x + np.diag(penalty), gradient)
        weights -= step * min(1.0, 4.0 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-2:
            break
    return weights


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
