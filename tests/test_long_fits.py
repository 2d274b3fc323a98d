"""Block-partitioned ADF tests and look-ahead windows match results on the full series."""

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curvewright.operators import blocks, long_series, long_stationarity
from curvewright.operators.cross_market import LeadLag
from curvewright.operators.long_series import BlockedSeries
from curvewright.operators.long_stationarity import SegmentSummary
from curvewright.operators.quotes import tick_lead_lag
from curvewright.operators.stationarity import mackinnon_p_value
from curvewright.plans.intraday import quote_stationarity
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    make_df,
    read_pandas,
)
from tests.test_stationarity import brute_force_adf, fit_adf_regression


def reference_fixed_lag_adf(values, lag):
    x = values.dropna().to_numpy()
    fit = (
        fit_adf_regression(x, lag, len(x) - 1 - lag)
        if len(x) > max(30, 2 * lag + 3)
        else None
    )
    if fit is None:
        return len(x), None, None, None, None, None
    p_value = mackinnon_p_value(fit[0])
    return len(x), lag, len(x) - 1 - lag, fit[0], p_value, p_value < 0.05


def test_quote_stationarity_matches_ols_reference(
    spark, data_dir, odd_dir, monkeypatch
):
    monkeypatch.setattr(long_series, "FAN_IN", 3)
    fixed_lag = 25 if data_dir == odd_dir else 5
    expected = []
    quotes = (
        read_pandas(data_dir, "quotes")
        .dropna(subset="price")
        .drop_duplicates("quote_id")
    )
    for series_id, prices in quotes.sort_values(["quoted_at", "quote_id"]).groupby(
        "series_id"
    )["price"]:
        ratios = prices / prices.shift()
        returns = np.log(ratios.where((ratios > 0) & np.isfinite(ratios)))
        for measure, values in (("level", prices), ("return", returns)):
            expected.append((series_id, measure, "aic", *brute_force_adf(values)))
            expected.append(
                (
                    series_id,
                    measure,
                    "fixed",
                    *reference_fixed_lag_adf(values, fixed_lag),
                )
            )
    actual = quote_stationarity(spark, data_dir, fixed_lag=fixed_lag)
    assert_same_rows(actual, make_arrow_table(actual.schema.toDDL(), expected))


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 300), max_size=30), st.sampled_from([0, 1e6]))
def test_merged_summary_is_independent_of_split_points(split_points, level):
    x = level + np.cumsum(
        np.convolve(np.random.default_rng(0).normal(size=299), [1, 0.8])
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(long_stationarity, "ROWS_PER_STEP", 50)
        merged = reduce(
            SegmentSummary.then,
            (
                SegmentSummary.of(segment, 20)
                for segment in np.split(x, sorted(split_points))
            ),
        )
    assert merged.test() == pytest.approx(brute_force_adf(pd.Series(x))[:5], rel=1e-9)
    assert merged.test(20) == pytest.approx(
        reference_fixed_lag_adf(pd.Series(x), 20)[:5], rel=1e-9
    )


@pytest.mark.parametrize("x", [np.ones(99), np.arange(99) * 0.1, np.arange(99) % 2.0])
def test_singular_or_perfect_fit_across_blocks_returns_nan(x):
    merged = SegmentSummary.of(x[:40], 12).then(SegmentSummary.of(x[40:], 12))
    assert np.isnan([merged.test().adf_stat, merged.test(0).adf_stat]).all()


def test_reduce_splits_long_series_and_merges_blocks_in_order(
    spark, small_pieces, monkeypatch
):
    monkeypatch.setattr(long_series, "FAN_IN", 2)
    df = spark.range(20_000).selectExpr(
        "id % 1000 = 0 AS is_short", "id div 2 AS place"
    )
    summaries = BlockedSeries.of(df, ["is_short"], ["place"]).reduce(
        lambda block: [block["place"].to_pylist()],
        lambda left, right: left + right,
        lambda chunks: {
            "largest": max(map(len, chunks)),
            "places": str(sum(chunks, [])),
        },
        "largest int, places string",
    )
    long_summary, short_summary = sorted(summaries.collect())
    assert (
        long_summary.places == str(list(range(10_000))) and long_summary.largest < 1000
    )
    assert short_summary.places == str(list(range(0, 10_000, 500)))


@pytest.mark.parametrize(
    "blocks_per_task, shifts",
    [(1, LeadLag()), (8, LeadLag(0, 0, 40, 5)), (100, LeadLag(3, 40, 35, 5))],
)
def test_tick_lead_lag_matches_pandas_for_any_blocks_per_task(
    spark, small_pieces, monkeypatch, blocks_per_task, shifts
):
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", blocks_per_task)
    rng = np.random.default_rng(1)
    names = ["yield_2y", "yield_10y", "fx_rate"]
    quotes_pdf = pd.DataFrame(
        {"name": rng.choice(names, 1500), "price": rng.uniform(1, 2, 1500)}
    )
    # Leave entire blocks without FX ticks so that windows must extend across them.
    quotes_pdf.loc[600:800, "name"] = "yield_2y"
    quotes = [
        (n, name, timestamp_at(n), price, timestamp_at(0))
        for n, name, price in quotes_pdf.itertuples()
    ]
    catalog = make_df(
        spark, "series_catalog", [(name, 1, name, None) for name in names]
    )
    actual = tick_lead_lag(
        make_df(spark, "quotes", quotes + quotes[::7]), catalog, shifts
    )

    ticks = quotes_pdf.pivot(columns="name", values="price").ffill()[
        quotes_pdf["name"] == "fx_rate"
    ]
    x = ((ticks["yield_10y"] - ticks["yield_2y"]) * 100).shift(shifts.lag)
    y = np.log(ticks["fx_rate"]).diff().shift(-shifts.lead)
    pair_counts = (x + y).rolling(shifts.window, 0).count()
    columns = (
        ticks.index,
        1,
        x,
        y,
        pair_counts,
        x.rolling(shifts.window, shifts.min_pairs).corr(y),
    )
    assert_same_rows(actual, pd.DataFrame(dict(zip(actual.columns, columns))))
