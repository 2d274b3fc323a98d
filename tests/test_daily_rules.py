"""Tests for the daily analytics business rules, using inputs small enough to verify by hand."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import size

from curvewright.functions.dates import business_days, count_business_days
from curvewright.functions.regimes import curve_regime
from curvewright.operators import cross_market, curve, fx, observations, quality
from curvewright.operators.panel import fill_panel, latest_rows
from curvewright.plans.quality import panel_validation
from curvewright.sources.tables import table_path
from tests.support import collect_column, day, make_df, make_panel_df


def series(spark, **columns):
    """Build a single-market DataFrame with the given double columns."""
    schema = "market_id bigint, obs_date date, " + ", ".join(
        f"{name} double" for name in columns
    )
    return make_df(
        spark,
        schema,
        [(1, day(n), *row) for n, row in enumerate(zip(*columns.values()))],
    )


def make_curve_with_slopes(spark, slopes):
    return curve.curve_table(
        make_panel_df(spark, yield_2y=[0] * len(slopes), yield_10y=slopes)
    )


def test_forward_fill_is_limited_to_five_rows(spark):
    filled_df = fill_panel(make_panel_df(spark, fx_rate=[None, 1] + [None] * 7 + [2]))
    assert collect_column(filled_df, "fx_rate") == [None] + [1] * 6 + [None, None, 2]


def test_nulls_are_counted_before_filling_and_staleness_after(spark):
    counts_df = quality.quality_counts(make_panel_df(spark, fx_rate=[1] + [None] * 9))
    report = {
        row.series_name: row[2:]
        for row in quality.quality_report(counts_df, day(9)).collect()
    }
    assert report["fx_rate"] == (90.0, 0, 4)
    assert report["yield_2y"] == (100.0, 0, None)


def test_null_pct_rounds_half_to_even(spark):
    counts_df = make_df(
        spark, "n_missing bigint, n_rows bigint", [(1, 32), (3, 32), (107, 4000)]
    )
    assert counts_df.select(quality.null_pct()).collect() == [(3.12,), (9.38,), (2.68,)]


def test_no_alert_at_exactly_ten_percent_missing(spark):
    panel_df = make_panel_df(
        spark, yield_2y=[None] + [1] * 9, yield_5y=[None] * 2 + [1] * 8
    )
    alerts = quality.quality_alerts(quality.quality_counts(panel_df)).collect()
    alerted_series = {alert.series_name for alert in alerts}
    assert "yield_5y" in alerted_series and "yield_2y" not in alerted_series


def test_outlier_window_includes_current_row_and_requires_eighteen_values(spark):
    panel_df = make_panel_df(
        spark,
        yield_2y=[None] + [0] * 16 + [1],
        yield_5y=[0] * 17 + [1],
        fx_rate=[0.1] * 18,
    )
    (outlier,) = quality.outlier_cells(panel_df).collect()
    assert (outlier.series_name, outlier.zscore) == (
        "yield_5y",
        pytest.approx(17 / math.sqrt(18)),
    )


def test_variance_overflow_does_not_flag_other_rows_as_outliers(spark):
    panel_df = make_panel_df(
        spark, fx_rate=[1, 2] * 10 + [1.7e308, -1.7e308] + [1, 2] * 10
    )
    assert quality.outlier_cells(panel_df).where("abs(obs_value) < 3").isEmpty()


def test_panel_validation_rejects_missing_value_column(spark, tmp_path):
    incomplete_df = make_panel_df(spark, fx_rate=[1]).drop("yield_30y")
    incomplete_df.write.parquet(table_path(str(tmp_path), "market_panel"))
    with pytest.raises(ValueError, match="yield_30y"):
        panel_validation(spark, str(tmp_path))


def test_latest_rows_preserves_nulls(spark):
    assert latest_rows(make_panel_df(spark, fx_rate=[1, None])).first().fx_rate is None


def test_regime_upper_bounds_are_inclusive(spark):
    spreads_df = series(spark, spread=[-25, 0, 50, (4.03 - 3.53) * 100, 100, 101, None])
    regimes = collect_column(
        spreads_df.withColumn("regime", curve_regime("spread")), "regime"
    )
    assert regimes == [
        "deeply_inverted",
        "inverted",
        "flat",
        "normal",
        "normal",
        "steep",
        None,
    ]


def test_leading_inversion_streak_starts_at_zero_and_later_streaks_at_one(spark):
    curve_df = make_curve_with_slopes(spark, [-1, -1, -1, 5, -1, -1, None, -1, 0, -1])
    assert collect_column(curve_df, "days_inverted") == [0, 1, 2, 0, 1, 2, 0, 1, 0, 1]
    assert collect_column(curve_df, "is_inverted")[5:9] == [True, False, True, False]


def test_zscore_requires_ten_values_and_nonzero_variance(spark):
    zscores = collect_column(
        make_curve_with_slopes(spark, [*range(30), *[0.1] * 30]), "spread_2s10s_zscore"
    )
    assert zscores[:9] == [None] * 9 and zscores[-1] is None
    assert (zscores[9], zscores[29]) == pytest.approx((1.486301, 1.647089))


def test_log_return_requires_positive_ratio(spark):
    returns_df = fx.with_returns(make_panel_df(spark, fx_rate=[1, 2, 0, 1, -1, -2]))
    log_two = pytest.approx(math.log(2))
    assert collect_column(returns_df, "return_daily") == [
        None,
        log_two,
        None,
        None,
        None,
        log_two,
    ]


def test_volatility_requires_full_window_without_nulls(spark):
    volatility_df = fx.with_volatility(
        series(spark, return_daily=[None] + [0.01, -0.01] * 30)
    )
    assert collect_column(volatility_df, "vol_20d")[19:21] == [
        None,
        pytest.approx(16.286901),
    ]
    assert collect_column(volatility_df, "vol_60d")[59:] == [
        None,
        pytest.approx(16.008472),
    ]


def test_pegged_fx_rate_produces_zeros_and_nulls(spark):
    panel_df = make_panel_df(
        spark, fx_rate=[0.7] * 100, yield_2y=[1] * 100, yield_10y=range(100)
    )
    assert latest_rows(fx.fx_table(panel_df)).first()[-4:] == (0, 0, "low", None)
    assert set(
        collect_column(cross_market.cross_market_table(panel_df), "corr_spread_fx_60d")
    ) == {None}


def test_correlation_counts_only_complete_pairs(spark):
    returns = [None if n == 2 else 2 * n for n in range(25)]
    signals_df = series(spark, spread_2s10s=range(25), return_daily=returns)
    correlations = collect_column(
        cross_market.with_same_day_correlation(signals_df), "corr_spread_fx_60d"
    )
    assert correlations == [None] * 20 + [pytest.approx(1)] * 5


def test_lead_lag_correlation_uses_ten_row_offset(spark):
    noise = np.random.default_rng(1).normal(size=130).tolist()
    signals_df = series(spark, spread_2s10s=noise[10:], return_daily=noise[:-10])
    correlations = collect_column(
        cross_market.with_lead_lag(signals_df), "lead_lag_correlation"
    )
    assert correlations == [None] * 34 + [pytest.approx(1)] * 86


def test_business_day_count_matches_numpy(spark):
    date_ranges = [
        (day(start), day(start + n))
        for start in range(-19730, -19716)
        for n in range(15)
    ]
    counts_df = make_df(spark, "a date, b date", date_ranges).withColumn(
        "n", count_business_days("a", "b")
    )
    for start_date, end_date, n in counts_df.collect():
        assert n == np.busday_count(
            np.datetime64(start_date) + 1, np.datetime64(end_date) + 1
        )


def test_reversed_range_has_no_business_days(spark):
    assert spark.range(1).select(size(business_days(day(3), day(0)))).first()[0] == 0


def test_lookback_is_four_365_day_years():
    assert observations.lookback_start(date(2024, 6, 30)) == date(2020, 7, 1)
