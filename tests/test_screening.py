"""Sketch-based correlation bounds are valid, preserve results and avoid shuffling most histories."""

import numpy as np
import pandas as pd
import pytest

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators import peers, screening, tiles
from tests.support import make_df, make_panel_rows

BLOCS, BLOC_SIZE = 40, 3


def build_sketches(returns):
    shuffled_days = [
        np.random.default_rng(0).permutation(np.flatnonzero(row == row))
        for row in returns
    ]
    sketches = [
        screening.sketch(days - 100, row[days])
        for days, row in zip(shuffled_days, returns)
    ]
    return screening.SketchBlock.of(sketches, np.arange(returns.shape[1]) - 100)


def pearson(x, y, min_dates):
    overlap = np.isfinite(x) & np.isfinite(y)
    if (
        overlap.sum() < min_dates
        or min(x[overlap].std(ddof=1), y[overlap].std(ddof=1)) < FLOAT_TOLERANCE
    ):
        return np.nan
    return np.corrcoef(x[overlap], y[overlap])[0, 1]


def generate_edge_case_returns(seed, n_markets=60, n_days=300):
    """Generate correlated returns of widely varying scale with gaps, spikes, drifts and zero runs."""
    rng = np.random.default_rng(seed)
    returns = rng.normal(size=(n_markets, 3)) @ rng.normal(size=(3, n_days))
    returns *= 10.0 ** rng.integers(-11, 0, (n_markets, 1))
    for i, row in enumerate(returns):
        start, end = np.sort(rng.integers(0, n_days, 2))
        if i % 4 == 0:
            row[start] = 10.0 ** rng.integers(-2, 3)
        elif i % 4 == 1:
            row[start:end] += 10.0 ** rng.integers(-6, 0)
        elif i % 4 == 2:
            row[start:end] = 0
        row[rng.random(n_days) < 0.1] = np.nan
        row[slice(*np.sort(rng.integers(5, n_days, 2)))] = np.nan
    return returns


@pytest.mark.parametrize("min_dates", [2, 60])
@pytest.mark.parametrize("seed", range(4))
def test_exact_correlations_are_within_bounds(seed, min_dates):
    returns = generate_edge_case_returns(seed)
    lower, upper = screening.correlation_bounds(
        *[build_sketches(returns)] * 2, min_dates
    )
    exact = np.array([[pearson(x, y, min_dates) for y in returns] for x in returns])
    is_defined = np.isfinite(exact)
    assert is_defined.any() and not is_defined.all()
    assert ((lower <= exact) & (exact <= upper))[is_defined].all()
    assert np.isneginf(lower[~is_defined]).all()


def test_bounds_stay_tight_with_outlier_rate_or_constant_drift():
    returns = np.random.default_rng(1).normal(0, 0.005, (20, 1300))
    returns[0, 5:7], returns[1], returns[2:10, :300] = (
        (4.6, -4.6),
        1 + returns[1] / 1000,
        np.nan,
    )
    lower, upper = screening.correlation_bounds(*[build_sketches(returns)] * 2, 20)
    assert (upper - lower).max() < 0.01


@pytest.fixture
def large_group(spark, monkeypatch):
    """Return the panel, markets and correlations for one group of small blocs in 15 partitions."""
    monkeypatch.setattr(tiles, "MARKETS_PER_PART", 8)
    monkeypatch.setattr(screening, "SKETCHES_PER_BLOCK", 25)
    rng = np.random.default_rng(2)
    n_markets = BLOCS * BLOC_SIZE
    returns = rng.normal(0, 0.01, (BLOCS, 120)).repeat(BLOC_SIZE, axis=0)
    returns += rng.normal(0, 0.006, returns.shape)
    fx_rates = np.exp(returns.cumsum(axis=1))
    rows = [
        row
        for market_id, rates in enumerate(fx_rates)
        for row in make_panel_rows(market_id, fx_rate=rates)
    ]
    markets = make_df(
        spark, "markets", [(market_id, "", None, 1) for market_id in range(n_markets)]
    )
    correlations = np.corrcoef(returns[:, 1:])
    np.fill_diagonal(correlations, -np.inf)
    return make_df(spark, "market_panel", rows), markets, correlations


@pytest.fixture
def histories_sent(monkeypatch):
    row_counts = []
    original_map_groups = tiles.map_groups

    def map_groups_spy(df, *args):
        if "history" in df.columns:
            row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(tiles, "map_groups", map_groups_spy)
    return row_counts


def test_currency_blocs_find_all_links_with_bounded_shuffle(
    large_group, histories_sent
):
    panel, markets, correlations = large_group
    actual = peers.currency_blocs(panel, markets).toPandas().sort_values("market_id")
    assert actual["n_links"].tolist() == (correlations >= 0.7).sum(axis=1).tolist()
    assert set(actual["n_links"]) == {0, 1, 2}
    assert 0 < sum(histories_sent) <= len(actual) * (BLOC_SIZE - 1)


@pytest.mark.parametrize("count", [2, 4, 500])
def test_strongest_peers_match_all_pairs_comparison(large_group, histories_sent, count):
    panel, markets, correlations = large_group
    actual = peers.strongest_peers(panel, markets, count).toPandas()
    ranked_peers = pd.pivot(
        actual, index="market_id", columns="peer_rank", values="peer_id"
    )
    assert (
        ranked_peers.to_numpy().tolist()
        == np.argsort(-correlations)[:, :-1][:, :count].tolist()
    )
    assert 0 < sum(histories_sent) <= 1.25 * count * len(ranked_peers)
