"""Check physical plan properties that affect performance at scale but not results."""

import re

import pytest

from curvewright.operators.history import backfill_reports
from curvewright.operators.observations import label_series
from curvewright.plans.inputs import read_catalog
from curvewright.sources.tables import read_table
from tests.support import timestamp_at, day, make_df, session_with, write_tables

SINGLE_SHUFFLE_JOBS = """
    yield_curve_analysis fx_analysis cross_market_analysis quality_alerts rolling_outliers
    ffill_limit stale_runs panel_validation regime_transitions policy_rate_moves vol_quartiles
    vol_regime_as_known fx_trend autocorrelation adf_test adf_regression regime_comovement
    stationarity_gated_correlation lead_lag_profile direction_hit_rate monthly_market_stats
    garch_volatility hidden_vol_regimes spread_change_points curve_factors latest_snapshot
    fx_value_at_risk
""".split()

INTRADAY_JOBS = """
    quote_ffill quote_outliers quote_vol_regime intraday_inversion intraday_spread_fx_corr
""".split()


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_backfill_explodes_records_only_after_final_shuffle(spark, odd_dir, plan):
    observations = read_table(spark, odd_dir, "observations")
    catalog = read_catalog(spark, odd_dir)
    plan_text = plan(backfill_reports(observations, catalog, [day(100), day(150)]))
    assert plan_text.count("Generate") == 1 and plan_text.index(
        "Generate"
    ) < plan_text.index("Exchange")


@pytest.fixture(scope="module")
def one_busy_market(tmp_path_factory):
    names = ("yield_2y", "yield_10y", "fx_rate")
    prices = (50.0 if n % 200 == 0 else 1 + n * n % 1009 / 1000 for n in range(240_000))
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        series_catalog=[(name, 1, name, None) for name in names],
        quotes=[
            (n, names[n % 3], timestamp_at(n // 9), price, timestamp_at(0))
            for n, price in enumerate(prices)
        ],
    )


def test_uses_skew_join_when_catalog_is_too_large_to_broadcast(spark, plan):
    quotes = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS quote_id",
        "if(id % 10 > 0, 'busy', string(id)) AS series_id",
        "TIMESTAMP_NTZ '2024-06-17' AS quoted_at",
        "1d AS price",
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_with(spark, spark_conf):
        catalog = make_df(spark, "series_catalog", [("busy", 1, "fx_rate", None)])
        labelled_df = label_series(quotes, catalog, "fx_rate")
        assert len(labelled_df.collect()) == 36_000
        assert "skew=true" in plan(labelled_df)
