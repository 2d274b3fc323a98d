"""Validate each model against a single-node reference implementation or a quality threshold."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from curvewright.cli import discover_jobs
from curvewright.models.change_points import segment_spreads
from curvewright.models.classifiers import fit_logistic
from curvewright.models.nelson_siegel import fit_nelson_siegel
from curvewright.models.shapes import cluster_curve_shapes
from curvewright.models.vol_forecast import forecast_volatility
from curvewright.plans import modelling, sql
from curvewright.plans.inputs import read_panel
from curvewright.schema import PANEL_KEY, YIELDS
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_column,
    make_df,
    read_market_histories,
    make_panel_df,
    read_pandas,
    run_sql,
)


def read_long_histories(data_dir):
    """Read rows with non-null returns for markets with enough data to fit a volatility model."""
    histories = {
        m: history.dropna(subset="move")
        for m, history in read_market_histories(data_dir).items()
    }
    return {
        m: history
        for m, history in histories.items()
        if len(history) >= 250 and history["move"].any()
    }


def garch_likelihood(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance = np.full(np.shape(alpha), long_run_variance)
    log_likelihood = 0
    for value in returns:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(2 * np.pi * variance) + value**2 / variance
        )
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return log_likelihood, variance


def test_garch_likelihood_matches_or_exceeds_grid_search(spark, data_dir):
    fits = {
        row.market_id: row
        for row in modelling.garch_volatility(spark, data_dir).collect()
    }
    histories = read_long_histories(data_dir)
    assert fits.keys() == histories.keys()
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    for market_id, fit in fits.items():
        returns = histories[market_id]["move"].to_numpy() * 100
        log_likelihood, next_variance = garch_likelihood(returns, fit.alpha, fit.beta)
        assert fit.n_returns == len(returns)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert fit.omega == pytest.approx(
            np.mean(returns**2) * (1 - fit.alpha - fit.beta)
        )
        assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-9)
        assert fit.next_vol == pytest.approx(np.sqrt(252 * next_variance), rel=1e-9)
        assert fit.log_likelihood >= garch_likelihood(returns, *grid)[0].max() - 0.01


def forward_backward(returns, variances, transitions):
    log_density = -0.5 * (np.log(variances) + returns[:, None] ** 2 / variances)
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    prior = np.array([0.5, 0.5])
    transition_counts = np.zeros((2, 2))
    for t in range(len(returns)):
        forward[t] = prior * density[t] / (prior @ density[t])
        prior = forward[t] @ transitions
    for t in reversed(range(len(returns) - 1)):
        backward_terms = transitions * density[t + 1] * backward[t + 1]
        backward[t] = backward_terms.sum(axis=1) / backward_terms.sum()
        joint = forward[t][:, None] * backward_terms
        transition_counts += joint / joint.sum()
    posteriors = forward * backward
    return posteriors / posteriors.sum(axis=1, keepdims=True), transition_counts


def test_hidden_regimes_match_sequential_baum_welch(spark, data_dir):
    expected = []
    for history in read_long_histories(data_dir).values():
        returns = history["move"].to_numpy()
        scale = np.mean(returns**2)
        variances = np.array([0.5, 2]) * scale
        transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
        for _ in range(20):
            posteriors, transition_counts = forward_backward(
                returns, variances, transitions
            )
            variances = np.maximum(
                returns**2 @ posteriors / posteriors.sum(axis=0), scale / 100
            )
            transitions = transition_counts / transition_counts.sum(
                axis=1, keepdims=True
            )
        stress_prob = forward_backward(returns, variances, transitions)[0][:, 1]
        calm_vol, stressed_vol = 100 * np.sqrt(252 * variances)
        expected.append(
            history[PANEL_KEY].assign(
                stress_probability=stress_prob,
                calm_vol=calm_vol,
                stressed_vol=stressed_vol,
            )
        )
    assert_same_rows(modelling.hidden_vol_regimes(spark, data_dir), pd.concat(expected))


def split(segment):
    values = segment["spread"].to_numpy()
    candidates = range(60, len(values) - 59)
    costs = [
        values[:i].var() * i + values[i:].var() * (len(values) - i) for i in candidates
    ]
    if costs:
        cost_threshold = min(costs) * (1 + 1e-9)
        split_index = next(
            i for i, cost in zip(candidates, costs) if cost <= cost_threshold
        )
        if abs(values[:split_index].mean() - values[split_index:].mean()) > 25:
            return split(segment[:split_index]) + split(segment[split_index:])
    return [
        (
            segment["obs_date"].min(),
            segment["obs_date"].max(),
            len(segment),
            values.mean(),
        )
    ]


def test_change_points_match_brute_force_binary_segmentation(spark, data_dir):
    histories = {
        m: history.dropna(subset="spread")
        for m, history in read_market_histories(data_dir).items()
    }
    expected = [
        (m, *segment)
        for m, history in histories.items()
        if len(history)
        for segment in split(history)
    ]
    actual = modelling.spread_change_points(spark, data_dir)
    assert_same_rows(actual, make_arrow_table(actual.schema.toDDL(), expected))


def test_mean_shift_equal_to_threshold_is_not_a_change_point(spark):
    panel = make_panel_df(
        spark, yield_2y=[1] * 200, yield_10y=[1] * 60 + [1.25] * 70 + [3] * 70
    )
    assert collect_column(segment_spreads(panel), "n_rows", order="start_date") == [
        130,
        70,
    ]


def nelson_siegel_design(tau):
    scaled_tenors = np.array([2, 5, 10, 30]) / tau
    slope = (1 - np.exp(-scaled_tenors)) / scaled_tenors
    return np.column_stack([np.ones(4), slope, slope - np.exp(-scaled_tenors)])


def nelson_siegel_fit(yields, tau):
    design = nelson_siegel_design(tau)
    betas = yields @ np.linalg.pinv(design).T
    return betas, (yields - betas @ design.T) ** 2


def test_nelson_siegel_finds_optimal_decay_and_ols_betas(spark, data_dir):
    complete_curves = read_pandas(data_dir, "market_panel").dropna(subset=list(YIELDS))
    fitted = modelling.nelson_siegel_fit(spark, data_dir).toArrow().to_pandas()
    assert len(fitted) == len(complete_curves)
    for _, group in complete_curves.merge(fitted, on=PANEL_KEY, how="left").groupby(
        "market_id"
    ):
        yields, (tau,) = group[list(YIELDS)].to_numpy(), group["tau"].unique()
        betas, squared_errors = nelson_siegel_fit(yields, tau)
        min_rss = min(
            nelson_siegel_fit(yields, grid_tau)[1].sum()
            for grid_tau in np.linspace(1, 10, 400)
        )
        assert 1 <= tau <= 10 and squared_errors.sum() <= min_rss * (1 + 1e-6) + 1e-10
        np.testing.assert_allclose(group[["beta0", "beta1", "beta2"]], betas, atol=1e-7)
        np.testing.assert_allclose(
            group["rmse"], np.sqrt(squared_errors.mean(axis=1)), atol=1e-9
        )


def test_nelson_siegel_recovers_exact_curves(spark):
    betas = np.random.default_rng(1).normal([4, -1, 2], 1, (50, 3))
    yields = betas @ nelson_siegel_design(2.34567).T
    fit = fit_nelson_siegel(
        make_panel_df(spark, **dict(zip(YIELDS, yields.T)))
    ).collect()
    assert all(
        row.tau == pytest.approx(2.34567, abs=1e-5) and row.rmse < 1e-6 for row in fit
    )


def test_factors_are_covariance_eigenvectors(spark, data_dir):
    changes = {
        m: history[list(YIELDS)].diff().dropna()
        for m, history in read_market_histories(data_dir).items()
    }
    changes = {
        m: dy for m, dy in changes.items() if len(dy) >= 60 and dy.var().sum() > 1e-12
    }
    factors = (
        modelling.curve_factors(spark, data_dir).toPandas().sort_values("factor_no")
    )
    assert set(factors["market_id"]) == set(changes)
    for market_id, group in factors.groupby("market_id"):
        covariance = changes[market_id].cov().to_numpy()
        eigvals = group["factor_variance"].to_numpy()
        eigvecs = group.filter(like="loading").to_numpy()
        assert list(group["factor_no"]) == [1, 2, 3, 4]
        assert set(group["n_changes"]) == {len(changes[market_id])}
        np.testing.assert_allclose(
            eigvals, np.linalg.eigvalsh(covariance)[::-1], atol=1e-9
        )
        np.testing.assert_allclose(
            group["variance_share"], eigvals / eigvals.sum(), atol=1e-9
        )
        np.testing.assert_allclose(eigvecs @ eigvecs.T, np.eye(4), atol=1e-9)
        np.testing.assert_allclose(
            eigvecs @ covariance, eigvals[:, None] * eigvecs, atol=1e-8
        )


def assert_valid_shape_clusters(panel: pd.DataFrame, clusters: pd.DataFrame):
    joined = panel.dropna(subset=list(YIELDS)).merge(
        clusters, on=PANEL_KEY, how="outer"
    )
    points = joined[list(YIELDS[1:])].sub(joined["yield_2y"], axis=0) * 100
    centroids = points.groupby(joined["cluster_no"]).mean()
    assert list(centroids.index) == list(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    assert (centroids["yield_10y"].diff().dropna() > -1e-9).all()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(joined)), joined["cluster_no"] - 1]
    np.testing.assert_allclose(joined["distance"], assigned_distances, atol=1e-7)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    slope_order = (
        joined.assign(slope=points["yield_10y"])
        .sort_values(["slope", *PANEL_KEY])
        .index
    )
    buckets = [
        bucket
        for bucket in np.array_split(points.loc[slope_order].to_numpy(), 5)
        if len(bucket)
    ]
    assert (
        np.sum(assigned_distances**2)
        <= sum(bucket.var(axis=0).sum() * len(bucket) for bucket in buckets) + 1e-9
    )


def test_shape_clusters_converge_and_are_no_worse_than_quantile_buckets(
    spark, data_dir
):
    clusters = modelling.curve_shape_clusters(spark, data_dir).toArrow().to_pandas()
    assert_valid_shape_clusters(read_pandas(data_dir, "market_panel"), clusters)


@pytest.mark.parametrize(
    "levels",
    [[1.1], [1.1] * 40 + [2, 3], [1.1] * 90 + [2, 3, 4, 5, 6, 7], [1, 2, 3, 4, 5, 6]],
)
def test_shape_clustering_handles_few_or_duplicate_points(spark, levels):
    flat = [1] * len(levels)
    panel = make_panel_df(
        spark, yield_2y=flat, yield_5y=flat, yield_10y=levels, yield_30y=levels
    )
    assert_valid_shape_clusters(
        panel.toPandas(), cluster_curve_shapes(panel).toPandas()
    )


def test_extreme_values_get_separate_clusters_and_exact_distances(spark):
    def assign_clusters(levels):
        flat = [0] * len(levels)
        panel = make_panel_df(
            spark, yield_2y=flat, yield_5y=flat, yield_10y=levels, yield_30y=flat
        )
        return [row[2:] for row in sorted(cluster_curve_shapes(panel).collect())]

    assert assign_clusters([1, 1e99, 1e101]) == [(1, 0), (2, 0), (3, 0)]
    assignments = assign_clusters([1, 3, 1e200, 1e300, 1e307, 1.7e308])
    assert assignments == [(1, 100), (1, 100), (2, 0), (3, 0), (4, 0), (5, 0)]


def newton_logistic(x_train, y_train, x):
    def predict_proba(design, weights):
        return (1 + np.tanh(design @ weights / 2)) / 2

    design = np.column_stack([np.ones(len(x_train)), x_train])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = predict_proba(design, weights)
        hessian = design.T * (p * (1 - p)) @ design
        weights += np.linalg.solve(hessian, design.T @ (y_train - p)) / 4
    return predict_proba(np.column_stack([np.ones(len(x)), x]), weights)


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - probabilities).clip(min=1e-300))
    )


@pytest.mark.parametrize("labels", [[], [True] * 4, [False, False, True, True]])
def test_probabilities_stay_in_open_unit_interval_for_degenerate_data(spark, labels):
    probability = fit_logistic(
        make_df(spark, "x double, y boolean", enumerate(labels)), ["x"], "y"
    )
    predictions = (
        make_df(spark, "x double", [(-1e9,), (1e9,)]).select(probability).collect()
    )
    assert all(0 < p < 1 for (p,) in predictions)


def test_volatility_forecast_has_no_lookahead_bias(spark, odd_dir):
    panel = read_panel(spark, odd_dir)
    before_cutoff = "obs_date < '2022-08-01'"
    assert_same_rows(
        forecast_volatility(panel.where(before_cutoff)).drop("future_vol"),
        forecast_volatility(panel).where(before_cutoff).drop("future_vol"),
    )
