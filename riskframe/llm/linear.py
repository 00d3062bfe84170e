"""Small logistic models for features that fit in one array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    """Weights over standardised features; the last weight is the intercept."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.clip((x - self.centre) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0, steps: int = 100) -> Logistic:
    """Ridge-penalised logistic regression by damped Newton steps.

    With one class only, the weights shrink to the intercept of that class.
    """
    weight = np.ones(len(y)) if weight is None else weight
    centre, scale = x.mean(axis=0), x.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    z = np.column_stack([np.clip((x - centre) / scale, -8, 8), np.ones(len(x))])
    w, penalty = np.zeros(z.shape[1]), np.full(z.shape[1], ridge)
    penalty[-1] = 1e-3

    def loss(v: np.ndarray) -> float:
        m = z @ v
        return float(np.sum(weight * (np.logaddexp(0, m) - y * m)) + 0.5 * np.sum(penalty * v * v))

    at = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (weight * (p - y)) + penalty * w
        curve = (z * (weight * p * (1 - p))[:, None]).T @ z + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        size = 1.0
        while (new := loss(w - size * step)) > at and size > 1e-6:
            size /= 2
        w, gain, at = w - size * step, at - new, new
        if gain < 1e-7 * (1 + abs(at)):
            return Logistic(centre, scale, w)
    raise RuntimeError(f"logistic fit did not converge in {steps} steps")


def constant(features: int, share: float) -> Logistic:
    """A model that gives every row the same probability."""
    return Logistic(np.zeros(features), np.ones(features), np.array([0.0] * features + [np.log(share / (1 - share))]))
