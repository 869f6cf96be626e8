"""NumPy routines for logistic regression: per-batch loss and derivatives, and a Newton solver.

The objective is the weighted sum of log losses plus an L2 penalty of half the squared coefficients.
The first element of a parameter vector is the unpenalised intercept.
"""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Serialize this module with task closures so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EVALUATIONS = 200

# Once the predicted decrease is below this fraction of the objective, one final step is enough to converge.
_TOLERANCE = 1e-9

# A standard deviation below this fraction of the values' magnitude is treated as rounding noise.
_NOISE_TOLERANCE = 1e-12


def compute_loss_and_derivatives(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return a batch's loss, gradient and Hessian as one flat vector that can be summed across batches."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    margins = design @ parameters
    softplus = np.logaddexp(0.0, margins)
    probabilities = np.exp(margins - softplus)
    loss = weights @ (softplus - labels * margins)
    gradient = design.T @ (weights * (probabilities - labels))
    hessian = (design.T * (weights * probabilities * np.exp(-softplus))) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


def minimize(
    evaluate: Callable[[np.ndarray], np.ndarray], n_features: int
) -> np.ndarray:
    """Find the optimal parameters. ``evaluate`` must return :func:`compute_loss_and_derivatives` over all rows."""
    n_params = n_features + 1
    penalty = np.diag([0.0] + [1.0] * n_features)
    best_params = np.zeros(n_params)
    best_objective = np.inf
    step = np.zeros(n_params)
    for _ in range(_MAX_EVALUATIONS):
        candidate = best_params - step
        totals = evaluate(candidate)
        objective = totals[0] + candidate @ penalty @ candidate / 2
        if objective > best_objective:
            step /= 2
            continue
        best_params, best_objective = candidate, objective
        gradient = totals[1 : n_params + 1] + penalty @ best_params
        step = np.linalg.solve(
            totals[n_params + 1 :].reshape(n_params, n_params) + penalty, gradient
        )
        if gradient @ step <= _TOLERANCE * best_objective:
            return best_params - step
    raise ArithmeticError("The logistic regression did not converge.")


def safe_stddev(stddev: float, mean: float) -> float:
    """Return the standard deviation to scale by, or 1 if the values are effectively constant."""
    return stddev if stddev > _NOISE_TOLERANCE * max(1.0, abs(mean)) else 1.0


def prior_shift(observed_rate: float, target_rate: float) -> float:
    """Return the log-odds offset that recalibrates a model from its training base rate to ``target_rate``."""
    return float(
        np.log(target_rate / (1 - target_rate))
        - np.log(observed_rate / (1 - observed_rate))
    )
