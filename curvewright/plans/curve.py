"""Yield-curve jobs over the panel data."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import curve
from curvewright.plans.inputs import read_histories, read_panel
from curvewright.schema import PANEL_KEY
from curvewright.sources.tables import read_table


def yield_curve_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads, term premium, regime, z-score and inversion streak per market and date."""
    return curve.curve_table(read_histories(spark, data_dir))


def curve_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2s10s, 5s30s, 2s5s and 2s30s spreads in basis points."""
    return _read_spread_measures(spark, data_dir, *curve.SPREADS)


def term_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-year yield minus the policy rate, in basis points."""
    return _read_spread_measures(spark, data_dir, "term_premium")


def curve_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2s10s spread and its regime, from deeply inverted to steep."""
    return _read_spread_measures(spark, data_dir, "spread_2s10s", "curve_regime")


def inversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2s10s spread and a flag for whether it is non-null and negative."""
    return _read_spread_measures(spark, data_dir, "spread_2s10s", "is_inverted")


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2s10s spread and its 30-row rolling z-score."""
    analysis_df = yield_curve_analysis(spark, data_dir)
    return analysis_df.select(*PANEL_KEY, "spread_2s10s", "spread_2s10s_zscore")


def inversion_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive rows for which each market's curve has been inverted."""
    return yield_curve_analysis(spark, data_dir).select(
        *PANEL_KEY, "is_inverted", "days_inverted"
    )


def curve_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each day's yield curve onto a standard grid of maturities."""
    return curve.interpolate_curve(read_panel(spark, data_dir))


def inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inversion episode with its duration, depth and time to the next recession."""
    recessions = read_table(spark, data_dir, "recession_months")
    return curve.inversion_episodes(read_histories(spark, data_dir), recessions)


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transition counts and probabilities between curve regimes, per market."""
    return curve.regime_transitions(read_histories(spark, data_dir))


def inversion_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inverted markets on each date, by region and overall."""
    markets = read_table(spark, data_dir, "markets")
    return curve.inversion_breadth(read_panel(spark, data_dir), markets)


def policy_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy rate change, its position in the cycle, and the term premium around it."""
    return curve.policy_rate_moves(read_histories(spark, data_dir))


def top_spread_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten markets with the most anomalous 2s10s spread on each date."""
    return curve.top_spread_signals(read_histories(spark, data_dir))


def _read_spread_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    return curve.with_spreads(read_panel(spark, data_dir)).select(*PANEL_KEY, *measures)
