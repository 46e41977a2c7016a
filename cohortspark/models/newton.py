"""Newton's method for the ridge-penalised likelihoods of the regression models."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps coefficients to (log-likelihood, gradient, information matrix).
Likelihood = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the iteration limit."""


@dataclass(frozen=True)
class OptimisationResult:
    """The fitted coefficients and the number of likelihood evaluations."""

    coefficients: np.ndarray
    iterations: int


def binomial_likelihood(
    x: np.ndarray, n: np.ndarray, positives: np.ndarray
) -> Likelihood:
    """Build the logistic regression likelihood for ``positives`` out of ``n`` trials per row of ``x``."""

    def likelihood(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = x @ beta
        log_normaliser = np.logaddexp(0, log_odds)
        p = np.exp(log_odds - log_normaliser)
        log_likelihood = positives @ log_odds - n @ log_normaliser
        return log_likelihood, (positives - n * p) @ x, (x.T * (n * p * (1 - p))) @ x

    return likelihood


def maximise(
    likelihood: Likelihood, ridge: np.ndarray, max_iterations: int = 50
) -> OptimisationResult:
    """Maximise a concave log-likelihood minus the L2 penalty ``sum(ridge * beta**2) / 2``.

    A step that decreases the objective is halved. Convergence is quadratic, so the final step is
    applied without evaluating the likelihood again.
    """
    beta = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = -np.inf
    for iteration in range(1, max_iterations + 1):
        candidate = beta + step
        objective, gradient, information = likelihood(candidate)
        objective -= ridge @ candidate**2 / 2
        if not objective >= best_objective - 1e-10 * abs(best_objective):
            step = step / 2
            continue
        beta, best_objective = candidate, objective
        step = np.linalg.solve(information + np.diag(ridge), gradient - ridge * beta)
        if np.abs(step).max(initial=0) < 1e-6:
            return OptimisationResult(beta + step, iteration)
    raise ConvergenceError(f"The fit did not converge in {max_iterations} iterations")
