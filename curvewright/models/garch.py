"""GARCH(1,1) volatility with variance targeting (Bollerslev, 1986).

A mistyped price makes the likelihood multimodal, and a local optimiser often converges to the wrong
maximum. The fit therefore grid-searches the whole feasible region, then refines the best point.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from curvewright.functions.numeric import TRADING_DAYS
from curvewright.operators.fx import daily_returns
from curvewright.operators.grouped import Columns, apply_per_market

MIN_RETURNS = 250

# The grid search expresses alpha and beta in thousandths.
MAX_PERSISTENCE = 999
COARSE_STEP = 10

FIT_SCHEMA = (
    "n_returns bigint, omega double, alpha double, beta double, log_likelihood double, "
    "next_vol double"
)


def fit_garch(panel: DataFrame) -> DataFrame:
    """Return each market's GARCH parameters and next-day annualised volatility in percent.

    Markets with fewer than 250 returns or a constant exchange rate are omitted.
    """
    return apply_per_market(daily_returns(panel), ["return_daily"], _fit, FIT_SCHEMA)


def _fit(returns: np.ndarray) -> Columns | None:
    squared_returns = (returns * 100) ** 2
    long_run_variance = squared_returns.mean()
    if len(returns) < MIN_RETURNS or long_run_variance == 0:
        return None
    shocks = squared_returns / long_run_variance
    coarse_grid = np.arange(0, MAX_PERSISTENCE, COARSE_STEP)
    coarse_params = _grid_search(shocks, coarse_grid, coarse_grid, np.float32)
    fine_grids = (
        np.arange(max(0, value - COARSE_STEP), value + COARSE_STEP)
        for value in coarse_params
    )
    alpha, beta = (
        value / 1000 for value in _grid_search(shocks, *fine_grids, np.float64)
    )
    # At the constraint boundary, rounding can push alpha + beta one ULP over the limit.
    while alpha + beta > MAX_PERSISTENCE / 1000:
        beta = math.nextafter(beta, 0)
    variances = long_run_variance * (
        1 + alpha * _variance_recursion(shocks, np.array([beta]))[0]
    )
    fitted = variances[:-1]
    return {
        "n_returns": len(returns),
        "omega": long_run_variance * (1 - alpha - beta),
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": -0.5
        * np.sum(np.log(2 * math.pi * fitted) + squared_returns / fitted),
        "next_vol": math.sqrt(TRADING_DAYS * variances[-1]),
    }


def _grid_search(
    shocks: np.ndarray, alphas: np.ndarray, betas: np.ndarray, dtype: type
) -> tuple[int, int]:
    """Return the feasible (alpha, beta) with maximum likelihood. Grids and result use thousandths."""
    shock_sums_by_beta = _variance_recursion(shocks, betas / 1000)[:, :-1].astype(dtype)
    shocks = shocks.astype(dtype)
    candidates = []
    for beta, shock_sums in zip(betas, shock_sums_by_beta):
        feasible_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        if len(feasible_alphas):
            variances = 1 + np.outer((feasible_alphas / 1000).astype(dtype), shock_sums)
            costs = (np.log(variances) + shocks / variances).sum(axis=1)
            candidates.append((costs.min(), feasible_alphas[costs.argmin()], beta))
    return min(candidates)[1:]


def _variance_recursion(shocks: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute g[t] = shocks[t-1] - 1 + beta * g[t-1] per beta, from g[0] = 0 to one day ahead.

    The ratio of conditional to long-run variance is 1 + alpha * g[t], so the result can be reused
    for every alpha. Uses a prefix scan that doubles the number of days summed on each iteration.
    """
    sums = np.tile(np.concatenate([[0.0], shocks - 1]), (len(betas), 1))
    span = 1
    while span < sums.shape[1]:
        sums[:, span:] += betas[:, None] ** span * sums[:, :-span]
        span *= 2
    return sums
