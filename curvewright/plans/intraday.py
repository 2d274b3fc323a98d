"""Jobs that process intraday quotes."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import quotes
from curvewright.operators.clipping import clip_outliers
from curvewright.operators.cross_market import LEAD_LAG, LeadLag
from curvewright.operators.long_stationarity import FIXED_LAG, quote_unit_root_tests
from curvewright.plans.inputs import read_catalog, read_current_values
from curvewright.sources.tables import read_table


def quote_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every intraday series by up to five rows."""
    return quotes.fill_quotes(_read_quotes(spark, data_dir))


def quote_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks more than four standard deviations from their 90-tick rolling mean."""
    return quotes.quote_outliers(_read_quotes(spark, data_dir))


def iterative_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation after iteratively removing outliers."""
    return clip_outliers(_read_quotes(spark, data_dir))


def quote_vol_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tick returns, rolling volatility and its exact quartile regime for exchange rates."""
    return quotes.tick_volatility(
        _read_quotes(spark, data_dir), read_catalog(spark, data_dir)
    )


def quote_realised_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily realised volatility of exchange rates from five-minute samples."""
    return quotes.daily_realised_vol(
        _read_quotes(spark, data_dir), read_catalog(spark, data_dir)
    )


def noon_fixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each series' noon rate from its quotes and compare it with the stored daily value."""
    return quotes.noon_fixings(
        _read_quotes(spark, data_dir), read_current_values(spark, data_dir)
    )


def intraday_inversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2s10s spread and inversion streak at each timestamp where either yield is quoted."""
    return quotes.intraday_inversion(
        _read_quotes(spark, data_dir), read_catalog(spark, data_dir)
    )


def intraday_spread_fx_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation between tick returns and the spread as of each tick."""
    return quotes.spread_return_correlation(
        _read_quotes(spark, data_dir), read_catalog(spark, data_dir)
    )


def intraday_lead_lag_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    lag: int = LEAD_LAG.lag,
    lead: int = LEAD_LAG.lead,
    window: int = LEAD_LAG.window,
    min_pairs: int = LEAD_LAG.min_pairs,
) -> DataFrame:
    """Compute the rolling correlation of the spread ``lag`` ticks ago with the return ``lead`` ticks ahead."""
    settings = LeadLag(lag, lead, window, min_pairs)
    return quotes.tick_lead_lag(
        _read_quotes(spark, data_dir), read_catalog(spark, data_dir), settings
    )


def quote_stationarity(
    spark: SparkSession, data_dir: str, *, fixed_lag: int = FIXED_LAG
) -> DataFrame:
    """Run Dickey-Fuller tests on each full series' prices and returns, with automatic and fixed lags."""
    return quote_unit_root_tests(_read_quotes(spark, data_dir), fixed_lag)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")
