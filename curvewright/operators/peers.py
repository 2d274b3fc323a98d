"""Correlations between the markets of a peer group, and the currency blocs they form."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    size,
    zeroifnull,
)

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.components import connected_components
from curvewright.operators.cross_market import (
    SAME_DAY_MIN_PAIRS,
    with_spread_and_return,
)
from curvewright.operators.fx import daily_returns
from curvewright.operators.grouped import Columns
from curvewright.operators.screening import meetings_above, meetings_of_best
from curvewright.operators.tiles import (
    Tile,
    compare_in_tiles,
    pack_histories,
    unpack_histories,
)
from curvewright.operators.timeline import BY_MARKET
from curvewright.session import prepare_lookup, checkpoint

# A variance below this fraction of its sum of squares indicates catastrophic cancellation.
CANCELLATION_LIMIT = 1e-4
PAIRS_PER_BLOCK = 512

PEER_GROUP_KEY = ["peer_group_id"]


def peer_correlations(
    panel: DataFrame, markets: DataFrame, min_dates: int = SAME_DAY_MIN_PAIRS
) -> DataFrame:
    """Compute pairwise correlations of returns and of spread changes within each peer group.

    There is one row per pair of peers that share a date, so the output is quadratic in the group
    size. For very large groups, prefer ``strongest_peers`` or ``currency_blocs``.
    """

    def correlate_tile(tile: Tile) -> Columns:
        fields = ("day", "return_daily", "spread_change")
        _, (days, returns, changes) = unpack_histories(tile.members["history"], *fields)
        has_row = np.isfinite(days).astype(float)
        overlapping = tile.distinct_pairs() & (
            has_row[tile.left] @ has_row[tile.right].T > 0
        )
        n_returns, return_corr = _correlate(
            returns[tile.left], returns[tile.right], min_dates
        )
        n_changes, change_corr = _correlate(
            changes[tile.left], changes[tile.right], min_dates
        )
        return {
            **tile.pair_ids(overlapping),
            "n_returns": n_returns[overlapping],
            "return_corr": return_corr[overlapping],
            "n_changes": n_changes[overlapping],
            "change_corr": change_corr[overlapping],
        }

    schema = (
        "market_a bigint, market_b bigint, peer_group_id bigint, "
        "n_returns bigint, return_corr double, n_changes bigint, change_corr double"
    )
    change = col("spread_2s10s") - BY_MARKET.lag("spread_2s10s")
    daily_changes = with_spread_and_return(panel).withColumn("spread_change", change)
    peers = _join_peer_groups(
        pack_histories(daily_changes, "return_daily", "spread_change"), markets
    )
    return compare_in_tiles(peers, PEER_GROUP_KEY, correlate_tile, schema)


def currency_blocs(
    panel: DataFrame,
    markets: DataFrame,
    min_correlation: float = 0.7,
    min_dates: int = 60,
) -> DataFrame:
    """Cluster markets into connected components of highly correlated peers.

    A cluster's id is its smallest market id. Edges are never materialised as rows: a tile emits only
    each market's local degree and component. In a large group, a history is shuffled only to the
    tiles in which it may have an edge.
    """

    def find_local_components(tile: Tile) -> Columns:
        _, (returns,) = unpack_histories(tile.members["history"], "return_daily")
        _, correlations = _correlate(returns[tile.left], returns[tile.right], min_dates)
        adjacency = tile.symmetric(correlations >= min_correlation, False)
        has_edges = adjacency.any(axis=1)
        return {
            "node": tile.market_ids[has_edges],
            "parent": tile.market_ids[_label_components(adjacency)][has_edges],
            "n_links": adjacency.sum(axis=1)[has_edges],
        }

    peers = _eligible_return_histories(panel, markets, min_dates)
    schema = "node bigint, parent bigint, n_links bigint"
    screen = partial(
        meetings_above,
        keys=PEER_GROUP_KEY,
        min_correlation=min_correlation,
        min_dates=min_dates,
    )
    local_components = checkpoint(
        compare_in_tiles(peers, PEER_GROUP_KEY, find_local_components, schema, screen)
    )
    roots = connected_components(local_components.where(col("node") != col("parent")))
    sizes = roots.groupBy(col("parent").alias("cluster_id")).agg(
        F.count("*").alias("n_others")
    )
    all_nodes = panel.select(col("market_id").alias("node"), lit(0).alias("n_links"))
    return (
        all_nodes.unionByName(local_components.select("node", "n_links"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("root"), F.sum("n_links").alias("n_links"))
        .withColumn("cluster_id", coalesce("root", "node"))
        .join(prepare_lookup(sizes), "cluster_id", "left")
        .select(
            col("node").alias("market_id"),
            "cluster_id",
            (zeroifnull("n_others") + 1).alias("cluster_size"),
            "n_links",
        )
    )


def strongest_peers(
    panel: DataFrame,
    markets: DataFrame,
    count: int = 5,
    min_dates: int = SAME_DAY_MIN_PAIRS,
) -> DataFrame:
    """Return each market's top ``count`` peers by return correlation.

    Peers are ranked by correlation rounded to nine decimals, then by id; undefined correlations are
    excluded. A tile emits only its local top peers, so the output is linear in the number of
    markets. In a large group, a history is shuffled only to the tiles in which it may have or be a
    top peer.
    """

    def select_top_peers(tile: Tile) -> Columns:
        _, (returns,) = unpack_histories(tile.members["history"], "return_daily")
        pair_stats = _correlate(returns[tile.left], returns[tile.right], min_dates)
        n_returns, correlations = (
            tile.symmetric(values, np.nan) for values in pair_stats
        )
        strength = correlations.round(9)
        top_indices = np.argsort(-strength, axis=1, kind="stable")[:, :count]
        defined = np.isfinite(np.take_along_axis(strength, top_indices, axis=1))
        pairs = np.nonzero(defined)[0], top_indices[defined]
        return {
            "market_id": tile.market_ids[pairs[0]],
            "peer_id": tile.market_ids[pairs[1]],
            "n_returns": n_returns[pairs],
            "return_corr": correlations[pairs],
            "strength": strength[pairs],
        }

    schema = "market_id bigint, peer_id bigint, n_returns bigint, return_corr double, strength double"
    peers = _eligible_return_histories(panel, markets, min_dates)
    screen = partial(
        meetings_of_best, keys=PEER_GROUP_KEY, count=count, min_dates=min_dates
    )
    rank_window = Window.partitionBy("market_id").orderBy(desc("strength"), "peer_id")
    return (
        compare_in_tiles(peers, PEER_GROUP_KEY, select_top_peers, schema, screen)
        .withColumn("peer_rank", row_number().over(rank_window))
        .where(col("peer_rank") <= count)
        .select("market_id", "peer_rank", "peer_id", "n_returns", "return_corr")
    )


def _join_peer_groups(histories: DataFrame, markets: DataFrame) -> DataFrame:
    return histories.join(
        markets.select("market_id", "peer_group_id").dropna(), "market_id"
    )


def _eligible_return_histories(
    panel: DataFrame, markets: DataFrame, min_dates: int
) -> DataFrame:
    """Select the return histories that can be correlated: long enough and not constant."""
    returns = col("history.return_daily")
    can_correlate = (size(returns) >= min_dates) & (
        array_min(returns) < array_max(returns)
    )
    histories = pack_histories(daily_returns(panel), "return_daily")
    return _join_peer_groups(histories.where(can_correlate), markets)


def _correlate(
    x: np.ndarray, y: np.ndarray, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson's r for each pair of ``x`` and ``y`` rows."""
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        a, b = _centre_rows(x, has_x), _centre_rows(y, has_y)
        n = has_x @ has_y.T
        sum_x, sum_y = a @ has_y.T, has_x @ b.T
        squares_x = (a * a) @ has_y.T
        squares_y = has_x @ (b * b).T
        xx = squares_x - sum_x**2 / n
        yy = squares_y - sum_y**2 / n
        xy = a @ b.T - sum_x * sum_y / n

        # If the overlapping values are far from the row mean, recentre on them to avoid cancellation.
        unstable = (xx < CANCELLATION_LIMIT * squares_x) | (
            yy < CANCELLATION_LIMIT * squares_y
        )
        pairs = np.argwhere(unstable & (n >= min_dates)).T
        for i, j in np.array_split(
            pairs, 1 + pairs.shape[1] // PAIRS_PER_BLOCK, axis=1
        ):
            a, b = (_centre_rows(rows, has_x[i] * has_y[j]) for rows in (x[i], y[j]))
            xx[i, j], yy[i, j], xy[i, j] = np.sum([a * a, b * b, a * b], axis=2)
        defined = (n >= min_dates) & (
            np.minimum(xx, yy) >= (n - 1) * FLOAT_TOLERANCE**2
        )
        return n, np.where(defined, xy / np.sqrt(xx * yy), np.nan)


def _centre_rows(rows: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Centre each row on the mean of its ``present`` values and set the other entries to 0."""
    values = np.where(present, rows, 0)
    return np.where(
        present, values - (values.sum(axis=1) / present.sum(axis=1))[:, None], 0
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_neighbour_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_neighbour_labels == labels).all():
            return labels
        labels = min_neighbour_labels[min_neighbour_labels]
