"""Jobs that relate yield curves to exchange rates, and markets to one another."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import cross_market, peers
from curvewright.operators.cross_market import LEAD_LAG, LeadLag
from curvewright.plans.inputs import read_catalog, read_current_values, read_histories
from curvewright.schema import PANEL_KEY
from curvewright.sources.tables import read_table


def cross_market_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    lag: int = LEAD_LAG.lag,
    lead: int = LEAD_LAG.lead
) -> DataFrame:
    """Compute rolling same-day and lead-lag correlations of the 2s10s spread with daily returns."""
    panel = read_histories(spark, data_dir)
    return cross_market.cross_market_table(panel, lead_lag=LeadLag(lag, lead))


def rolling_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60-row rolling correlation of the spread with the same-day return."""
    return cross_market_analysis(spark, data_dir).select(
        *PANEL_KEY, "corr_spread_fx_60d"
    )


def lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-row lag of the spread and the five-row lead of the daily return."""
    analysis_df = cross_market_analysis(spark, data_dir)
    return analysis_df.select(*PANEL_KEY, "spread_lag5", "fx_return_fwd5")


def lead_lag_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 90-row rolling correlation of the lagged spread with the forward return."""
    return cross_market_analysis(spark, data_dir).select(
        *PANEL_KEY, "lead_lag_correlation"
    )


def reindex_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align exchange-rate returns from the record log to each market's yield-curve dates."""
    values = read_current_values(spark, data_dir)
    return cross_market.signals_on_curve_dates(values, read_catalog(spark, data_dir))


def regime_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each market's curve and volatility regimes are stressed at the same time."""
    return cross_market.regime_comovement(read_histories(spark, data_dir))


def stationarity_gated_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of spread and returns, after testing both for stationarity."""
    return cross_market.stationarity_gated_correlation(read_histories(spark, data_dir))


def lead_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-correlation of spread and returns at every offset up to ten rows."""
    return cross_market.lead_lag_profile(read_histories(spark, data_dir))


def direction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the spread's sign predicts exchange-rate direction, by market and year."""
    return cross_market.direction_hit_rate(read_histories(spark, data_dir))


def monthly_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily curve and exchange-rate measures by calendar month."""
    return cross_market.monthly_stats(read_histories(spark, data_dir))


def inversion_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exchange-rate moves before and after curve inversions, pooled over all markets."""
    return cross_market.inversion_event_study(read_histories(spark, data_dir))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of returns and of spread changes within each peer group."""
    markets = read_table(spark, data_dir, "markets")
    return peers.peer_correlations(read_histories(spark, data_dir), markets)


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency blocs: connected components of peers with highly correlated returns."""
    markets = read_table(spark, data_dir, "markets")
    return peers.currency_blocs(read_histories(spark, data_dir), markets)


def strongest_peers(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return each market's top ``count`` peers by return correlation."""
    markets = read_table(spark, data_dir, "markets")
    return peers.strongest_peers(read_histories(spark, data_dir), markets, count)
