"""Validate Dickey-Fuller tests against a separate OLS fit for each candidate lag order."""

import math

import numpy as np
import pandas as pd
import pytest

from curvewright.operators.stationarity import (
    dickey_fuller,
    mackinnon_p_value,
    unit_root_test,
)
from curvewright.plans import cross_market, sql
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_market_histories,
    run_sql,
)


def fit_adf_regression(x, lags, n_obs):
    """Return the level's t-statistic and the residual sum of squares, or None if degenerate."""
    dx = np.diff(x)
    t = np.arange(len(dx) - n_obs, len(dx))
    regressors = [
        np.ones(n_obs),
        x[t] - x[t[0]],
        *(dx[t - lag] for lag in range(1, lags + 1)),
    ]
    design = np.column_stack(
        [values / (np.linalg.norm(values) or 1) for values in regressors]
    )
    weights, _, rank, _ = np.linalg.lstsq(design, dx[t], rcond=1e-9)
    rss = np.sum((dx[t] - design @ weights) ** 2)
    if rank < len(regressors) or rss <= 1e-18 * np.sum(dx[t] ** 2):
        return None
    variance = rss / (n_obs - len(regressors)) * np.sum(np.linalg.pinv(design)[1] ** 2)
    return weights[1] / math.sqrt(variance), rss


def brute_force_adf(values):
    """Return (n, lag, n_obs, statistic, p_value, is_stationary) for the non-null values."""
    x = values.dropna().to_numpy()
    n = len(x)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    n_common = n - 1 - max_lag
    fits = (
        [fit_adf_regression(x, lags, n_common) for lags in range(max_lag + 1)]
        if n > 30
        else [None]
    )
    if None in fits:
        return n, None, None, None, None, None
    aic_scores = [
        n_common * math.log(fit[1] / n_common) + 2 * (lags + 2)
        for lags, fit in enumerate(fits)
    ]
    best_lag = aic_scores.index(min(aic_scores))
    statistic = fit_adf_regression(x, best_lag, n - 1 - best_lag)[0]
    p_value = mackinnon_p_value(statistic)
    return n, best_lag, n - 1 - best_lag, statistic, p_value, p_value < 0.05


def with_stationarity_flags(measures: pd.DataFrame) -> pd.DataFrame:
    returns = measures.sort_values("obs_date").groupby("market_id")["return_daily"]
    flags_by_market = {
        market_id: brute_force_adf(values)[-1] for market_id, values in returns
    }
    return measures.assign(adf_stationary=measures["market_id"].map(flags_by_market))


def test_correlation_is_gated_by_spread_and_return_stationarity(spark, data_dir):
    expected = []
    for market_id, history in read_market_histories(data_dir).items():
        spread_stationary, return_stationary = (
            brute_force_adf(history[name])[-1] for name in ("spread", "move")
        )
        if not return_stationary or spread_stationary is None:
            expected.append(
                (market_id, spread_stationary, return_stationary, "none", 0, None)
            )
            continue
        spread = history["spread"]
        basis, signal = (
            ("level", spread) if spread_stationary else ("change", spread.diff())
        )
        pairs = pd.concat([signal, history["move"]], axis=1).dropna()
        is_defined = len(pairs) >= 20 and pairs.std().min() >= 1e-9
        correlation = pairs.corr().iloc[0, 1] if is_defined else None
        expected.append(
            (
                market_id,
                spread_stationary,
                return_stationary,
                basis,
                len(pairs),
                correlation,
            )
        )
    actual = cross_market.stationarity_gated_correlation(spark, data_dir)
    assert_same_rows(actual, make_arrow_table(actual.schema.toDDL(), expected))


@pytest.mark.parametrize(
    ("critical_value", "level"),
    [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-19, 0), (3, 1)],
)
def test_p_values_at_textbook_critical_values(critical_value, level):
    assert mackinnon_p_value(critical_value) == pytest.approx(level, abs=0.001)


def test_p_value_is_continuous_at_branch_boundary():
    assert mackinnon_p_value(-1.61) == pytest.approx(
        mackinnon_p_value(-1.6099), abs=0.002
    )


def test_white_noise_is_stationary_and_random_walk_is_not():
    noise = np.random.default_rng(1).normal(size=1000)
    assert unit_root_test(noise).p_value < 0.05 < unit_root_test(noise.cumsum()).p_value


def test_adf_requires_more_than_30_observations():
    noise = np.random.default_rng(2).normal(size=31)
    assert math.isnan(unit_root_test(noise[:30]).adf_stat)
    assert math.isfinite(unit_root_test(noise).adf_stat)


def test_adf_statistic_is_shift_and_scale_invariant():
    walk = np.random.default_rng(3).normal(size=300).cumsum()
    assert dickey_fuller(walk / 1000 + 25_000, 5) == pytest.approx(
        dickey_fuller(walk, 5), rel=1e-6
    )


@pytest.mark.parametrize(
    "values", [np.full(80, 0.1), 15_000 + np.arange(80) * 1e-4, np.tile([1.1, 1.3], 40)]
)
def test_adf_statistic_is_nan_for_constant_linear_and_alternating_series(values):
    assert all(math.isnan(dickey_fuller(values, lags)) for lags in (0, 1, 5))
