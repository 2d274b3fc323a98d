"""Tests for tiled pairwise comparisons and connected components."""

from itertools import combinations, pairwise

import numpy as np
import pytest

from curvewright import session
from curvewright.operators.components import connected_components
from curvewright.operators.peers import currency_blocs, peer_correlations
from curvewright.operators.tiles import compare_in_tiles
from tests.support import make_df, make_panel_rows


def make_single_peer_group(spark, n_markets):
    return make_df(
        spark, "markets", [(market, "", None, 1) for market in range(n_markets)]
    )


def test_tiles_cover_each_pair_once_with_bounded_size(spark, small_pieces):
    members_df = spark.range(63).selectExpr("id AS market_id", "id < 60 AS is_large")
    pairs = compare_in_tiles(
        members_df,
        ["is_large"],
        lambda tile: {
            **tile.pair_ids(tile.distinct_pairs()),
            "size": len(tile.members),
        },
        "market_a bigint, market_b bigint, size int",
    ).collect()
    expected = [*combinations(range(60), 2), *combinations(range(60, 63), 2)]
    assert sorted(pair[:2] for pair in pairs) == expected
    assert max(pair.size for pair in pairs) < 20


@pytest.mark.parametrize("broadcast_rows", [session.MAX_BROADCAST_ROWS, 0])
def test_connected_components_of_path_star_and_cycle_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_rows)
    edges = [
        *pairwise(np.random.default_rng(1).permutation(100).tolist()),
        *((199, leaf) for leaf in range(100, 199)),
        *pairwise([200, 202, 201, 203, 200]),
    ]
    edges_df = make_df(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, node - node % 100) for node in range(204) if node % 100]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_currency_bloc_includes_transitively_connected_markets(spark, small_pieces):
    noise = np.random.default_rng(2).normal(0, 0.01, (3, 2000))
    returns = [
        np.cos(angle) * noise[0] + np.sin(angle) * noise[1]
        for angle in np.arange(5) * 0.6
    ]
    rates = np.exp(np.cumsum([*returns, noise[2]], axis=1))
    rows = [
        row
        for market, path in enumerate(rates)
        for row in make_panel_rows(market, fx_rate=path)
    ]
    blocs_df = currency_blocs(
        make_df(spark, "market_panel", rows), make_single_peer_group(spark, 6)
    )
    expected_bloc = [
        (market, 0, 5, 1 if market in (0, 4) else 2) for market in range(5)
    ]
    assert sorted(blocs_df.collect()) == [*expected_bloc, (5, 5, 1, 0)]


def test_correlation_is_null_for_constant_daily_change(spark):
    linear_rows = make_panel_rows(0, yield_2y=[1] * 50, yield_10y=np.arange(50) * 0.07)
    noisy_rows = make_panel_rows(
        1, yield_2y=[1] * 50, yield_10y=np.random.default_rng(3).normal(size=50)
    )
    panel_df = make_df(spark, "market_panel", linear_rows + noisy_rows)
    pairs_df = peer_correlations(panel_df, make_single_peer_group(spark, 2))
    assert pairs_df.collect() == [(0, 1, 1, 0, None, 49, None)]
