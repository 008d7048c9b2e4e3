"""Log-odds helpers and logistic regression on a bounded-size sample."""

from math import log

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

_MAX_STEPS, _TOLERANCE = 50, 1e-6


def logit(probability: float) -> float:
    return log(probability / (1 - probability))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def sigmoid_column(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    offsets: np.ndarray | float = 0,
) -> np.ndarray:
    """Return the weights that minimize L2-regularized cross-entropy, using damped Newton steps.

    Targets may be soft labels in [0, 1]. `offsets` are fixed log-odds added to the logits. If there
    are no training examples, all weights are 0.
    """

    def loss(weights: np.ndarray) -> float:
        logits = offsets + features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(offsets + features @ weights)
        gradient = (predicted - targets) @ features + l2_penalty * weights
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        step = _conjugate_gradients(
            scaled.T @ scaled + l2_penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step <= _TOLERANCE * len(targets):
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _conjugate_gradients(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for a Newton step. Avoids `numpy.linalg.solve`, which can deadlock after a fork, as happens in PySpark."""
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient
    for _ in range(len(gradient)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE**2 * (gradient @ gradient):
            break
        hessian_product = hessian @ direction
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
