"""Small linear classifiers fitted in numpy on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def accelerated_descent(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, step: float, steps: int) -> np.ndarray:
    """Minimise a smooth convex function by Nesterov's method with a fixed step."""
    w = ahead = start
    for i in range(steps):
        new = ahead - step * gradient(ahead)
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def squared_hinge_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss; y holds 1 and -1, classes weigh the same.

    Features are relative frequencies: they are centred, and rare ones scaled
    up, in place, so ``x`` is used up. Returns weights and bias for the features
    as given.
    """
    mean = x.mean(axis=0)
    scale = 1 / np.sqrt(mean + 1e-5)
    z = x
    z -= mean
    z *= scale
    size = np.sqrt(np.einsum("ij,ij->i", z, z).mean()) + 1e-12
    z /= size
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y <= 0).sum(), 1)).astype(np.float32)
    y = y.astype(np.float32)

    probe = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        probe = z.T @ (share * (z @ (probe / np.linalg.norm(probe))))
        if not np.linalg.norm(probe):
            break
    slope = 2 * (float(np.linalg.norm(probe)) + 1) + penalty

    def gradient(w: np.ndarray) -> np.ndarray:
        short = share * y * np.maximum(0, 1 - y * (z @ w[:-1] + w[-1]))
        return np.append(-2 * (short @ z) + penalty * w[:-1], -2 * short.sum()).astype(np.float32)

    w = accelerated_descent(gradient, np.zeros(x.shape[1] + 1, np.float32), 1 / slope, steps)
    weights = w[:-1] * scale / size
    return weights.astype(np.float32), float(w[-1] - mean @ weights)
