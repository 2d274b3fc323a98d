"""Test threshold joins and hard-negative mining against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from curvewright.llm import hard_negatives, inputs, threshold_join
from curvewright.llm.hard_negatives import MiningConfig, mine_hard_negatives
from curvewright.llm.threshold_join import BandedVectors, PrefixIndex, top_k_per_window
from tests.llm import corpus
from tests.support import make_df

SCHEMA = "vec_id bigint, label string, embedding array<double>"
COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def brute_force_hard_negatives(rows, anchor_ids, rule=MiningConfig()):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, _, vector in rows
    }
    label_by_id = {vec_id: label for vec_id, label, _ in rows}
    triplets = []
    for anchor in anchor_ids:
        scores = {
            other: sum(a * b for a, b in zip(quantised[anchor], quantised[other]))
            for other in quantised
        }
        ranked = sorted(
            quantised.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        positives = [
            other for other in ranked if label_by_id[other] == label_by_id[anchor]
        ]
        negatives = [
            other for other in ranked if label_by_id[other] != label_by_id[anchor]
        ]
        for positive in positives[: rule.positives]:
            low, high = (
                rule.low_percent * scores[positive],
                rule.high_percent * scores[positive],
            )
            hard_negative_ids = [
                other for other in negatives if low <= 100 * scores[other] <= high
            ]
            for rank, other in enumerate(hard_negative_ids[: rule.negatives], start=1):
                triplets.append(
                    (anchor, positive, rank, other, scores[positive], scores[other])
                )
    return sorted(triplets)


def test_prefix_index_omits_suffixes_without_losing_matches():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(2000, 32)) * 40 * 0.9 ** np.arange(32)).astype(np.int64)
    queries = BandedVectors.of(vectors[:20])
    threshold = 60
    index = PrefixIndex(BandedVectors.of(vectors), threshold)
    assert sum(values.size for values in index.lists) < vectors.size / 4

    low = np.ceil(threshold * queries.norms).astype(np.int64)
    scores = vectors[:20] @ vectors.T
    pairs = np.nonzero((scores >= low[:, None]) & (scores <= 2 * low[:, None]))
    matches = sorted(zip(*index.matches(queries, low, 2 * low)))
    assert len(matches) > 500 and matches == list(zip(*pairs, scores[pairs]))


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 20), st.sampled_from([1, 3, 100, 2**27]))
def test_top_k_per_window_matches_brute_force_across_magnitudes(seed, dim, max_abs):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        rng.integers(-max_abs, max_abs + 1, (count, dim))
        // rng.choice([1, 1, 50], (count, 1))
        for count in (6, 60)
    )
    queries[0], vectors[:3] = 0, vectors[3]
    scores = queries @ vectors.T
    low, high = (
        np.take_along_axis(scores, rng.integers(60, size=(6, 3)), 1).T for _ in range(2)
    )
    matches = top_k_per_window(
        queries, vectors, low, high, 4, lambda query, row: (query + row) % 3 > 0
    )
    for window, (query, row, score) in enumerate(matches):
        for i, query_scores in enumerate(scores):
            in_window = (low[window, i] <= query_scores) & (
                query_scores <= high[window, i]
            )
            candidates = [
                (-query_scores[j], j) for j in np.flatnonzero(in_window) if (i + j) % 3
            ]
            assert (
                list(zip(-score[query == i], row[query == i])) == sorted(candidates)[:4]
            )


def test_stops_lowering_threshold_once_top_k_is_found(monkeypatch):
    thresholds = []
    monkeypatch.setattr(
        threshold_join,
        "PrefixIndex",
        lambda vectors, threshold: thresholds.append(threshold)
        or PrefixIndex(vectors, threshold),
    )
    vectors = np.array([[100], [60], [40], [1], [-100]])
    bounds = np.array([[[-999]], [[999]]])
    (matches,) = top_k_per_window(
        np.array([[1]]), vectors, *bounds, 3, lambda query, row: row >= 0
    )
    assert matches.score.tolist() == [100, 60, 40] and thresholds == [70, 49, 35]


@pytest.mark.parametrize(
    "rows_per_cell, rule", [(10_000, MiningConfig()), (25, MiningConfig(2, 3, 50, 100))]
)
def test_mining_handles_label_skew_and_duplicate_vectors(
    spark, monkeypatch, rows_per_cell, rule
):
    monkeypatch.setattr(hard_negatives, "CELL_VALUES", 12 * rows_per_cell)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 12)) * rng.choice([0.01, 0.3, 2], (400, 1))
    vectors[::3] = vectors[0]
    labels = rng.choice(["hot"] * 30 + list("abcdefghijklmnopqrstuvwxyz"), 400).tolist()
    rows = list(zip(range(400), labels, vectors.tolist()))
    triplets_df = mine_hard_negatives(
        make_df(spark, SCHEMA, rows), col("vec_id") % 5 == 0, rule
    )
    assert (
        sorted(triplets_df.collect())
        == brute_force_hard_negatives(rows, range(0, 400, 5), rule)
        != []
    )


def test_score_window_is_inclusive_and_empty_when_positive_score_is_below_zero(spark):
    same_label_values = [1, 100, 0, -10]
    other_label_values = [91, 90, 30, 29, 0, -5]
    rows = [
        (vec_id, "a" if vec_id < len(same_label_values) else "b", [value / 256])
        for vec_id, value in enumerate(same_label_values + other_label_values)
    ]
    triplets_df = mine_hard_negatives(make_df(spark, SCHEMA, rows), col("vec_id") == 0)
    expected = [(0, 1, 1, 5, 100, 90), (0, 1, 2, 6, 100, 30), (0, 2, 1, 8, 0, 0)]
    assert sorted(triplets_df.collect()) == expected


def test_handles_edge_case_rows_and_column_collisions(spark):
    valid_rows = [
        (0, "a", [1, 1]),
        (1, "a", [1, 0, 5]),
        (2, "b", [0.5]),
        (3, "", []),
        (4, "", [0, 0]),
    ]
    ignored_rows = [
        (0, "a", [1, 1]),
        (1, "b", [0.4]),
        (None, "b", [0.6]),
        (5, None, [0.6]),
    ]
    invalid_vectors = [None, [0.6, None], [0.6, math.nan], [0.6, 0, math.inf]]
    ignored_rows += [
        (vec_id, "b", vector) for vec_id, vector in enumerate(invalid_vectors, start=6)
    ]
    collision_columns = {
        name: lit("x") for name in ("score", "rank", "shard", "block", "is_anchor")
    }
    df = corpus.with_collision_columns(
        make_df(spark, SCHEMA, valid_rows + ignored_rows)
    ).withColumns(collision_columns)
    triplets_df = mine_hard_negatives(df, nullif("vec_id", lit(4)) >= 0)
    assert (
        sorted(triplets_df.collect())
        == brute_force_hard_negatives(valid_rows, range(4))
        != []
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a", [1.0])], [(0, "a", [1.0]), (1, "a", [1.0])], [(0, "a", [1.0])]],
)
def test_returns_no_rows_when_anchor_positive_or_negative_is_missing(spark, rows):
    triplets_df = mine_hard_negatives(make_df(spark, SCHEMA, rows), col("vec_id") == 0)
    assert (triplets_df.columns, triplets_df.collect()) == (COLUMNS, [])
