"""Granger causality tests between each market's returns and spread changes (Granger, 1969)."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.cross_market import with_spread_and_return
from curvewright.operators.grouped import Columns, apply_per_market
from curvewright.operators.multiple_testing import with_q_values
from curvewright.operators.stationarity import (
    DEPENDENCE_TOLERANCE,
    MIN_VALUES,
    SIGNIFICANCE,
)
from curvewright.operators.timeline import BY_MARKET

LAGS = 5


def granger_tests(
    panel: DataFrame, lags: int = LAGS, false_discovery_rate: float = SIGNIFICANCE
) -> DataFrame:
    """Run two F-tests per market, targeting the daily ``return`` and the 2s10s spread ``change``.

    Each tests whether the other signal's last ``lags`` values improve on the target's own lags. A
    row is used only if it and the preceding ``lags`` rows have both signals. ``is_predictable`` is
    true if the target's ``q_value`` across markets is below ``false_discovery_rate``. With 30 rows
    or fewer, a constant regressor, or a singular or perfect fit, all results but ``n_obs`` are null.
    """
    if lags < 1:
        raise ValueError("The test needs at least one lag.")

    def run_f_tests(returns: np.ndarray, changes: np.ndarray) -> Columns:
        windows = _complete_lag_windows(np.array([returns, changes]), lags)
        statistics, p_values = zip(f_test(*windows), f_test(*windows[::-1]))
        results = {"n_obs": windows.shape[1], "f_stat": statistics, "p_value": p_values}
        return {"target_name": ["return", "change"], **results}

    spread = col("spread_2s10s")
    signals_df = with_spread_and_return(panel).withColumn(
        "change", spread - BY_MARKET.lag(spread)
    )
    schema = "target_name string, n_obs bigint, f_stat double, p_value double"
    results_df = apply_per_market(
        signals_df, ["return_daily", "change"], run_f_tests, schema
    )
    adjusted_df = with_q_values(results_df, ["target_name"], "market_id")
    return adjusted_df.withColumn(
        "is_predictable", col("q_value") < false_discovery_rate
    )


def f_test(target: np.ndarray, predictor: np.ndarray) -> tuple[float, float]:
    """Return the F-statistic and p-value, or NaNs. Input rows hold lags, then the current value."""
    n_obs, lags = len(target), target.shape[1] - 1
    residual_dof = n_obs - 2 * lags - 1
    columns = np.column_stack([target[:, :-1], predictor[:, :-1], target[:, -1]])
    if (
        n_obs < MIN_VALUES
        or residual_dof < 1
        or (columns[:, :-1].std(axis=0, ddof=1) < FLOAT_TOLERANCE).any()
    ):
        return math.nan, math.nan
    # The statistic is scale-invariant, so rescale the columns to avoid overflow when squaring.
    columns /= np.abs(columns).max(axis=0).clip(min=FLOAT_TOLERANCE)
    r_factor = np.linalg.qr(columns - columns.mean(axis=0), mode="r")
    if not (
        np.abs(np.diag(r_factor))
        > DEPENDENCE_TOLERANCE * np.linalg.norm(columns, axis=0)
    ).all():
        return math.nan, math.nan
    # R's last column splits the target into each regressor's incremental effect and the residual.
    effects = r_factor[lags:-1, -1]
    residual = r_factor[-1, -1]
    statistic = float(effects @ effects / lags / (residual**2 / residual_dof))
    return statistic, f_survival_function(statistic, lags, residual_dof)


def f_survival_function(
    statistic: float, numerator_dof: int, denominator_dof: int
) -> float:
    """Return the upper-tail probability of the F distribution with the given degrees of freedom."""
    total = denominator_dof + numerator_dof * statistic
    x = denominator_dof / total
    one_minus_x = numerator_dof * statistic / total
    a, b = denominator_dof / 2, numerator_dof / 2
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(x, one_minus_x, a, b)
    return 1 - _incomplete_beta(one_minus_x, x, b, a)


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by hypergeometric series (DLMF 8.17.8).

    For ``x`` below roughly the beta distribution's mean, terms are positive and strictly decreasing.
    """
    if x == 0:
        return 0.0
    total, term, n = 0.0, 1.0, 0
    while total + term > total:
        total = total + term
        term = term * x * (a + b + n) / (a + 1 + n)
        n = n + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) * total / a


def _complete_lag_windows(signals: np.ndarray, lags: int) -> np.ndarray:
    """Return each signal's sliding windows of ``lags + 1`` rows in which all signals are finite."""
    if signals.shape[1] <= lags:
        return np.empty((len(signals), 0, lags + 1))
    windows = sliding_window_view(signals, lags + 1, axis=1)
    return windows[:, np.isfinite(windows).all(axis=(0, 2))]
