"""Check Granger tests against nested OLS models and value at risk against hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from curvewright.models.causality import f_survival_function, granger_tests
from curvewright.models.value_at_risk import historical_value_at_risk
from curvewright.operators.multiple_testing import with_q_values
from curvewright.plans.evaluation import spread_granger_test
from tests.support import (
    assert_same_rows,
    make_df,
    read_market_histories,
    make_panel_df,
)


def f_tail_by_quadrature(statistic, dfn, dfd):
    """Compute the upper tail probability of the F distribution by Gauss-Legendre quadrature.

    Substituting a squared sine for the beta variable makes the density smooth at both endpoints.
    """
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_from(start):
        half_width = (math.pi / 2 - start) / 2
        angles = start + half_width * (nodes + 1)
        density = np.sin(angles) ** (dfn - 1) * np.cos(angles) ** (dfd - 1)
        return half_width * weights @ density

    return integrate_from(math.atan(math.sqrt(statistic * dfn / dfd))) / integrate_from(
        0
    )


def reference_f_test(target, predictor):
    lags = [series.shift(lag) for series in (target, predictor) for lag in range(1, 6)]
    samples = pd.concat([*lags, predictor, target], axis=1).dropna().to_numpy()
    n_obs, y = len(samples), samples[:, -1]
    if n_obs <= 30 or samples[:, :10].std(axis=0, ddof=1).min() < 1e-9:
        return n_obs, None, None
    design = np.column_stack([np.ones(n_obs), samples[:, :10]])
    restricted_rss, full_rss = (
        np.linalg.lstsq(design[:, :n_cols], y)[1][0] for n_cols in (6, 11)
    )
    statistic = (restricted_rss - full_rss) / 5 / (full_rss / (n_obs - 11))
    return n_obs, statistic, f_tail_by_quadrature(statistic, 5, n_obs - 11)


def plain_q_values(p_values):
    non_null = p_values.dropna()
    scaled = non_null * len(non_null) / non_null.rank(method="max")
    return p_values.map(lambda p_value: scaled[non_null >= p_value].min())


def test_granger_causality_matches_ols_reference(spark, data_dir):
    rows = []
    for market_id, history in read_market_histories(data_dir).items():
        returns = history["move"]
        spread_changes = history["spread"].diff()
        rows.append((market_id, "return", *reference_f_test(returns, spread_changes)))
        rows.append((market_id, "change", *reference_f_test(spread_changes, returns)))
    expected = pd.DataFrame(
        rows, columns=["market_id", "target_name", "n_obs", "f_stat", "p_value"]
    )
    expected["q_value"] = expected.groupby("target_name")["p_value"].transform(
        plain_q_values
    )
    expected["is_predictable"] = expected["q_value"].astype("Float64") < 0.05
    assert_same_rows(spread_granger_test(spark, data_dir), expected)


@pytest.mark.parametrize("noise, verdict", [(0.01, True), (0, None)])
def test_granger_detects_synthetic_lead_unless_fit_is_perfect(spark, noise, verdict):
    changes, shocks = np.random.default_rng(0).normal(size=(2, 200))
    rates = np.exp(np.cumsum(0.01 * np.roll(changes, 5) + noise * shocks))
    panel = make_panel_df(
        spark, yield_2y=[0] * 200, yield_10y=np.cumsum(changes), fx_rate=rates
    )
    actual = granger_tests(panel).select("target_name", "is_predictable")
    assert dict(actual.collect()) == {"return": verdict, "change": False}


@pytest.mark.parametrize("freedom", [(1, 1), (5, 20), (2, 300), (10, 1400)])
@pytest.mark.parametrize("statistic", [0, 1e-12, 0.3, 1, 1.5, 4, 60])
def test_f_survival_function_matches_quadrature(statistic, freedom):
    expected = f_tail_by_quadrature(statistic, *freedom)
    assert f_survival_function(statistic, *freedom) == approx(expected, rel=1e-9, abs=0)


def test_q_values_handle_ties_and_nulls_across_blocks(spark, small_pieces):
    p_values = np.round(np.random.default_rng(0).random(900) ** 3, 2)
    rows = [
        (n % 10 == 0, n, None if n % 7 == 0 else p)
        for n, p in enumerate(p_values.tolist())
    ]
    p_values_df = make_df(spark, "family boolean, id int, p_value double", rows)
    expected = p_values_df.toPandas()
    expected["q_value"] = expected.groupby("family")["p_value"].transform(
        plain_q_values
    )
    assert_same_rows(with_q_values(p_values_df, ["family"], "id"), expected)


def test_value_at_risk_uses_only_prior_losses(spark):
    rates = np.exp(-np.cumsum([0, 1, 4, 2, 3.5, -1]))
    actual = historical_value_at_risk(
        make_panel_df(spark, fx_rate=[*rates, None, 1, 1]), 3, 0.75
    )
    assert [row[2:] for row in sorted(actual.collect())] == [
        approx((3.5, 3, 4, True, 1)),
        approx((-1, 3.75, 4, False, 1 / 2)),
        approx((0, 2.75, 3.5, False, 1 / 3)),
    ]
