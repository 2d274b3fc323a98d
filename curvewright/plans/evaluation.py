"""Jobs that evaluate signal performance."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.models import causality, value_at_risk
from curvewright.operators import evaluation
from curvewright.operators.cross_market import LEAD_LAG, LeadLag
from curvewright.plans.inputs import read_histories, read_panel
from curvewright.sources.tables import read_table


def recession_signal_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each spread as a recession predictor by its warnings, hits and discriminatory power."""
    labels = read_table(spark, data_dir, "recession_months")
    return evaluation.recession_scorecard(read_panel(spark, data_dir), labels)


def spread_signal_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    lag: int = LEAD_LAG.lag,
    lead: int = 0,
    window: int = LEAD_LAG.window,
    min_pairs: int = LEAD_LAG.min_pairs,
) -> DataFrame:
    """Backtest trading each exchange rate on its lagged spread; return positions, P&L and drawdown."""
    settings = LeadLag(lag, lead, window, min_pairs)
    return evaluation.backtest_spread_signal(read_histories(spark, data_dir), settings)


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily return, spread and beta against the rest of its peer group."""
    markets = read_table(spark, data_dir, "markets")
    return evaluation.peer_benchmark(read_histories(spark, data_dir), markets)


def spread_granger_test(
    spark: SparkSession, data_dir: str, *, lags: int = causality.LAGS
) -> DataFrame:
    """Test whether spread changes Granger-cause returns, and vice versa, across all markets."""
    return causality.granger_tests(read_histories(spark, data_dir), lags)


def fx_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = value_at_risk.WINDOW,
    confidence: float = value_at_risk.CONFIDENCE,
) -> DataFrame:
    """Compute daily value at risk and expected shortfall from prior losses, and flag breaches."""
    panel = read_histories(spark, data_dir)
    return value_at_risk.historical_value_at_risk(panel, window, confidence)
