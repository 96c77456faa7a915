"""Turning a classifier's margins into probabilities."""

from __future__ import annotations

import numpy as np


def fit_probability(margins, labels) -> tuple[float, float]:
    """(slope, intercept) of the logistic curve that fits 0/1 ``labels`` best, both labels weighing the same.

    Newton's method on two numbers, with half a row of each label added so
    that separable or one-sided samples keep finite answers.
    """
    x, y = np.asarray(margins, float), np.asarray(labels, float)
    if not len(x) or x.std() == 0:
        return 1.0, 0.0
    centre, scale = x.mean(), x.std()
    z = np.stack([(x - centre) / scale, np.ones(len(x))])
    target = (y * (len(y) - 1) + 0.5) / len(y)
    weight = np.where(y > 0, 1 / max(1, y.sum()), 1 / max(1, (1 - y).sum())) * len(y) / 2
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ z, -30, 30)))
        step = np.linalg.solve(z * (weight * p * (1 - p)) @ z.T + 1e-3 * np.eye(2), z @ (weight * (target - p)) - 1e-3 * w)
        w = w + np.clip(step, -3, 3)
        if abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1] - w[0] * centre / scale)
