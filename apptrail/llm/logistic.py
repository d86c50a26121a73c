"""Small logistic models: fitted on a bounded sample with NumPy, applied as column expressions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 25
# Floor on the standard deviation, so that standardising does not amplify near-constant features.
_MIN_SPREAD = 0.02


class LinearModel(NamedTuple):
    """Log-odds as a linear function of a feature vector."""

    weights: np.ndarray
    bias: float

    def of(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: str) -> Column:
        terms = (
            f"{features}[{i}] * {float(weight)!r}D"
            for i, weight in enumerate(self.weights)
        )
        return F.expr(" + ".join([f"{float(self.bias)!r}D", *terms]))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
) -> LinearModel:
    """Fit an L2-regularised logistic regression on standardised features."""
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(min=_MIN_SPREAD)
    *weights, bias = _fit_newton((features - mean) / std, labels, 0.0, penalty)
    weights = np.array(weights) / std
    return LinearModel(weights, bias - weights @ mean)


def calibrate(
    model: LinearModel, features: np.ndarray, labels: np.ndarray
) -> LinearModel:
    """Apply Platt scaling using held-out rows. With few rows the model is nearly unchanged."""
    margins = model.of(features)
    scale_delta, shift = _fit_newton(
        margins[:, None], labels, margins, np.array([10.0, 2.0])
    )
    return LinearModel(
        model.weights * (1 + scale_delta), model.bias * (1 + scale_delta) + shift
    )


def _fit_newton(
    features: np.ndarray, labels: np.ndarray, offset, penalty
) -> np.ndarray:
    """Minimise penalised log loss by damped Newton steps; return the weights with the bias last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.ones(design.shape[1]) * penalty

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights + offset
        return (
            np.logaddexp(0, margins) - labels * margins
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((design @ weights + offset) / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + ridge * weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights
