"""Small linear models that are fitted on a bounded sample of rows."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(
    features: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 400, rate: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative-link model.

    ``targets[i, k]`` is the chance that row ``i`` is graded above ``k``; the
    model gives it as ``sigmoid(features @ weights - thresholds[k])``, with one
    set of weights for all grades. A single column of targets makes it a
    logistic regression on soft labels. Fitted by full-batch Adam.
    """
    rows, levels = targets.shape
    share = np.clip(targets.mean(0), 1e-4, 1 - 1e-4)
    start = -np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    values = np.concatenate([np.zeros(features.shape[1]), start[:1], gaps])
    first, second = np.zeros_like(values), np.zeros_like(values)
    split = features.shape[1]
    for step in range(1, steps + 1):
        weights, spaced = values[:split], np.exp(values[split + 1 :])
        thresholds = values[split] + np.concatenate([[0.0], np.cumsum(spaced)])
        miss = (sigmoid((features @ weights)[:, None] - thresholds) - targets) / rows
        down = -miss.sum(0)
        slope = np.concatenate([
            features.T @ miss.sum(1) + penalty * weights, [down.sum()],
            [down[k:].sum() * spaced[k - 1] for k in range(1, levels)],
        ])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return values[:split], values[split] + np.concatenate([[0.0], np.cumsum(np.exp(values[split + 1 :]))])
