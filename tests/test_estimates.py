"""Tests that approximate jobs match exact results within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from curvewright.operators import sketches
from curvewright.plans import estimates, sql
from tests.support import (
    assert_same_rows,
    read_market_histories,
    make_panel_rows,
    read_pandas,
    run_sql,
    write_tables,
)


def assert_quantiles_within_error(
    values, quantiles: dict[float, float], rank_error: float, atol: float
):
    values, n = np.asarray(values), len(values)
    assert list(quantiles.values()) == sorted(quantiles.values())
    for probability, estimate in quantiles.items():
        assert values.min() - atol <= estimate <= values.max() + atol
        assert np.sum(values < estimate - atol) <= (probability + rank_error) * n + 1
        assert np.sum(values <= estimate + atol) >= (probability - rank_error) * n - 1


def group_by_period(pdf: pd.DataFrame) -> dict[str, pd.DataFrame]:
    months = [f"{day:%Y-%m}" for day in pdf["obs_date"]]
    return {"all": pdf, **dict(list(pdf.groupby(np.array(months))))}


def assert_move_stats_match(quotes_pdf: pd.DataFrame, actual_rows):
    quotes_pdf = (
        quotes_pdf.dropna(subset="price")
        .drop_duplicates()
        .sort_values(["quoted_at", "quote_id"])
    )
    abs_moves = (
        quotes_pdf.groupby(["series_id", quotes_pdf["quoted_at"].dt.date])["price"]
        .diff()
        .abs()
    )
    moves_by_series = dict(list(abs_moves.dropna().groupby(quotes_pdf["series_id"])))
    assert sorted(row.series_id for row in actual_rows) == sorted(moves_by_series)
    for row in actual_rows:
        values = moves_by_series[row.series_id]
        assert (row.n_moves, row.max_move) == (len(values), values.max())
        assert_quantiles_within_error(
            values, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.005, 1e-12
        )


def test_move_quantiles(spark, data_dir):
    actual_rows = estimates.approx_move_quantiles(spark, data_dir).collect()
    assert_move_stats_match(read_pandas(data_dir, "quotes"), actual_rows)


def test_move_sketch_size_is_bounded_for_high_volume_series(spark):
    quotes_df = spark.range(300_000).selectExpr(
        "id AS quote_id",
        "'busy' AS series_id",
        "TIMESTAMP_NTZ '2024-06-17' + make_dt_interval(0, 0, 0, id) AS quoted_at",
        "exp(randn(1)) AS price",
    )
    summaries_df = sketches.daily_move_summaries(quotes_df)
    assert summaries_df.agg(F.max(length("sketch"))).first()[0] < 60_000
    assert_move_stats_match(
        quotes_df.toArrow().to_pandas(), sketches.move_quantiles(summaries_df).collect()
    )


def test_series_coverage(spark, data_dir):
    records_by_period = group_by_period(read_pandas(data_dir, "observations").dropna())
    actual_rows = estimates.approx_series_coverage(spark, data_dir).collect()
    assert sorted(row.period_name for row in actual_rows) == sorted(records_by_period)
    for row in actual_rows:
        period_pdf = records_by_period[row.period_name]
        n_observations = len(period_pdf.drop_duplicates(["series_id", "obs_date"]))
        assert row.n_rows == len(period_pdf)
        assert row.n_series == pytest.approx(
            period_pdf["series_id"].nunique(), rel=0.05
        )
        assert row.n_observations == pytest.approx(n_observations, rel=0.05)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    records_df = spark.range(200_000).selectExpr(
        "string(id div 3) AS series_id",
        "date_add('2024-01-01', int(id % 50)) AS obs_date",
        "1d AS obs_value",
    )
    assert_same_rows(
        sketches.series_coverage(records_df.union(records_df).repartition(7)).drop(
            "n_rows"
        ),
        sketches.series_coverage(records_df).drop("n_rows"),
    )


def assert_similar_pairs_match(spark, data_dir):
    returns = {
        m: pdf.set_index("obs_date")["move"]
        for m, pdf in read_market_histories(data_dir).items()
    }
    demeaned = {
        m: r - r.mean()
        for m, r in returns.items()
        if r.count() >= 60 and r.nunique() > 1
    }
    vectors = pd.DataFrame(demeaned).fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosines = (vectors.T @ vectors).stack()
    expected_pairs = {
        (a, b): cosine for (a, b), cosine in cosines[cosines >= 0.8].items() if a < b
    }
    actual_rows = estimates.approx_correlated_markets(spark, data_dir).collect()
    assert (
        len({(a, b) for a, b, _ in actual_rows})
        == len(actual_rows)
        >= 0.95 * len(expected_pairs)
        > 0
    )
    assert all(
        cosine == pytest.approx(expected_pairs[a, b], abs=1e-12)
        for a, b, cosine in actual_rows
    )


def test_correlated_markets(spark, data_dir):
    assert_similar_pairs_match(spark, data_dir)


def test_finds_correlated_markets_near_threshold(spark, tmp_path):
    rng = np.random.default_rng(5)
    shared_returns = np.repeat(rng.normal(0, 0.002, (150, 100)), 2, axis=0)
    rates = np.exp(
        np.cumsum(shared_returns + rng.normal(0, 0.001, shared_returns.shape), axis=1)
    )
    rows = [
        row
        for market, path in enumerate(rates)
        for row in make_panel_rows(market, fx_rate=path)
    ]
    assert_similar_pairs_match(spark, write_tables(tmp_path, market_panel=rows))
