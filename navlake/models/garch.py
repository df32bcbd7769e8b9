"""GARCH(1,1) models of volatility clustering, one per fund (Bollerslev, 1986)."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from navlake.domain import SERIES_KEY
from navlake.operators.series import growth_points, pack_series

_FIT_COLUMNS = ["omega", "alpha", "beta", "log_likelihood", "next_variance"]

# The model is parameterized by omega, the persistence alpha + beta, and alpha's share of it, so
# that only box constraints are needed. Omega is in units of the mean squared growth.
_LOWER_BOUNDS = np.array([1e-6, 0.0, 0.0])
_UPPER_BOUNDS = np.array([100.0, 1 - 1e-6, 1.0])
# The likelihood often has local maxima at both low and high persistence, so start from each.
_START_ALPHAS = (0.0, 0.02, 0.05, 0.1)
_START_BETAS = ((0.0, 0.5), (0.8, 0.88, 0.96))
_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 1e-4


def fit_garch(points: DataFrame, min_days: int = 250) -> DataFrame:
    """Fit GARCH(1,1) to each series by maximum likelihood and forecast the next day's variance.

    The recurrence is `v = omega + alpha * growth ** 2 + beta * v`, initialized to the series' mean
    squared growth. Series whose growth is always zero are excluded.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_batch(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_fit_series(growth) for growth in series], columns=_FIT_COLUMNS
        )

    return (
        pack_series(growth_points(points), ["growth"])
        .where(f"n_days >= {min_days} AND exists(growth, move -> move != 0)")
        .withColumn("fit", fit_batch("growth"))
        .select(*SERIES_KEY, "n_days", "fit.*")
    )


def _fit_series(growth: np.ndarray) -> tuple[float, ...]:
    scale = np.mean(growth**2)
    local_maxima = (
        _maximize_likelihood(growth**2 / scale, betas) for betas in _START_BETAS
    )
    loglik, params, next_variance = max(local_maxima, key=lambda result: result[0])
    omega, alpha, beta = _coefficients(params)
    return (
        omega * scale,
        alpha,
        beta,
        loglik - len(growth) * np.log(scale) / 2,
        next_variance * scale,
    )


def _maximize_likelihood(
    sq_growth: np.ndarray, betas: Sequence[float]
) -> tuple[float, np.ndarray, float]:
    """Run Fisher scoring with a backtracking line search from the best start using `betas`."""
    initial_guesses = [
        np.array(
            [1 - alpha - beta, alpha + beta, alpha / (alpha + beta) if beta else 1.0]
        )
        for alpha, beta in product(_START_ALPHAS, betas)
        if alpha + beta < 1
    ]
    params = max(
        initial_guesses, key=lambda guess: _evaluate_likelihood(guess, sq_growth)[0]
    )
    loglik, variances = _evaluate_likelihood(params, sq_growth)
    for _ in range(_MAX_ITERATIONS):
        step = _fisher_scoring_step(params, sq_growth, variances)
        prev_loglik = loglik
        for step_size in 0.25 ** np.arange(8):
            trial_params = np.clip(
                params + step_size * step, _LOWER_BOUNDS, _UPPER_BOUNDS
            )
            trial_loglik, trial_variances = _evaluate_likelihood(
                trial_params, sq_growth
            )
            if trial_loglik > loglik:
                params = trial_params
                loglik = trial_loglik
                variances = trial_variances
                break
        if loglik - prev_loglik < _CONVERGENCE_TOLERANCE:
            break
    return loglik, params, variances[-1]


def _coefficients(params: np.ndarray) -> tuple[float, float, float]:
    omega, persistence, alpha_share = params
    return omega, persistence * alpha_share, persistence * (1 - alpha_share)


def _evaluate_likelihood(
    params: np.ndarray, sq_growth: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood and the conditional variances, ending with the next-day forecast."""
    omega, alpha, beta = _coefficients(params)
    variances = _decayed_cumsum(
        np.concatenate([[1.0], omega + alpha * sq_growth]), beta
    )
    return -np.sum(np.log(variances[:-1]) + sq_growth / variances[:-1]) / 2, variances


def _fisher_scoring_step(
    params: np.ndarray, sq_growth: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Compute a Newton step using the Fisher information, fixing parameters at an active bound."""
    _, persistence, alpha_share = params
    sq_shock = sq_growth[:-1]
    prev_variance = variances[:-2]
    variance = variances[1:-1]
    innovation = sq_shock - prev_variance
    partials = [
        np.ones_like(sq_shock),
        prev_variance + alpha_share * innovation,
        persistence * innovation,
    ]
    jacobian = _decayed_cumsum(np.array(partials), _coefficients(params)[2]) / variance
    gradient = jacobian @ (sq_growth[1:] / variance - 1)
    is_free = np.where(gradient > 0, params < _UPPER_BOUNDS, params > _LOWER_BOUNDS)
    step = np.zeros(3)
    step[is_free] = np.linalg.lstsq(
        jacobian[is_free] @ jacobian[is_free].T, gradient[is_free], rcond=1e-12
    )[0]
    return step


def _decayed_cumsum(terms: np.ndarray, decay: float) -> np.ndarray:
    """Compute `s[t] = terms[t] + decay * s[t - 1]` as an in-place prefix scan on the last axis."""
    offset = 1
    while offset < terms.shape[-1] and decay > 1e-30:
        terms[..., offset:] += decay * terms[..., :-offset]
        offset, decay = 2 * offset, decay * decay
    return terms
