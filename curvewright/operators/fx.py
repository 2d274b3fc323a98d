"""Exchange-rate returns, realised volatility, volatility regimes and trends."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    log,
    percentile,
    posexplode,
    try_divide,
    when,
)

from curvewright.functions.numeric import ANNUALISED_PERCENT_FACTOR, log_return
from curvewright.functions.regimes import QUARTILES, quartile_columns, vol_regime
from curvewright.operators.grouped import Columns, apply_per_market
from curvewright.operators.rolling import with_rolling_pair_moments, with_rolling_stats
from curvewright.operators.stationarity import is_stationary
from curvewright.operators.timeline import BY_MARKET, Timeline
from curvewright.schema import PANEL_KEY

# Lookback in rows for each return, and window size in daily returns for each volatility.
RETURN_HORIZONS = {"return_daily": 1, "return_weekly": 5, "return_monthly": 21}
VOL_WINDOWS = {"vol_20d": 20, "vol_60d": 60}

FX_COLUMNS = ("fx_rate", *RETURN_HORIZONS, *VOL_WINDOWS, "vol_regime", "adf_stationary")


def with_returns(
    panel: DataFrame,
    horizons: Mapping[str, int] = RETURN_HORIZONS,
    timeline: Timeline = BY_MARKET,
) -> DataFrame:
    """Add the log return of ``fx_rate`` over each horizon."""
    return panel.withColumns(
        {
            name: log_return("fx_rate", timeline.lag("fx_rate", offset))
            for name, offset in horizons.items()
        }
    )


def daily_returns(panel: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``return_daily``, for methods that ignore gaps."""
    returns = with_returns(panel, {"return_daily": 1}).select(
        *PANEL_KEY, "return_daily"
    )
    return returns.where(col("return_daily").isNotNull())


def with_volatility(
    returns: DataFrame,
    windows: Mapping[str, int] = VOL_WINDOWS,
    timeline: Timeline = BY_MARKET,
) -> DataFrame:
    """Add annualised volatilities in percent. Each requires a full window of non-null returns."""
    for name, size in windows.items():
        stats = with_rolling_stats(returns, timeline, name, "return_daily", size, size)
        returns = stats.withColumn(name, col(name)["std"] * ANNUALISED_PERCENT_FACTOR)
    return returns


def with_short_volatility(
    panel: DataFrame, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Add ``return_daily`` and ``vol_20d``, the volatility that regimes are based on."""
    returns = with_returns(panel, {"return_daily": 1}, timeline)
    return with_volatility(returns, {"vol_20d": VOL_WINDOWS["vol_20d"]}, timeline)


def with_vol_regime(volatility: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Add ``vol_regime``, the quartile of ``vol_20d`` within the market's full history.

    This label has look-ahead bias. Use ``vol_regime_as_known`` for the point-in-time label.
    """
    return (
        volatility.withColumn("_quartiles", _quartiles().over(timeline.whole))
        .withColumns(quartile_columns("_quartiles"))
        .withColumn("vol_regime", vol_regime("vol_20d"))
        .drop("_quartiles", *QUARTILES)
    )


def with_fx_measures(panel: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Add all of ``FX_COLUMNS``."""
    returns = with_returns(panel, timeline=timeline)
    measures = with_vol_regime(with_volatility(returns, timeline=timeline), timeline)
    return measures.withColumn(
        "adf_stationary", is_stationary("return_daily", timeline)
    )


def fx_table(panel: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Return the exchange-rate measures for every market and date."""
    return with_fx_measures(panel, timeline).select(*timeline.row_key, *FX_COLUMNS)


def vol_quartiles(panel: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Compute the exact quartiles of each market's ``vol_20d``, used as its regime thresholds."""
    return (
        with_short_volatility(panel, timeline)
        .groupBy(*timeline.keys)
        .agg(count("vol_20d").alias("n_values"), _quartiles().alias("quartiles"))
        .withColumns(quartile_columns("quartiles"))
        .drop("quartiles")
    )


def vol_regime_as_known(panel: DataFrame) -> DataFrame:
    """Classify each day's volatility regime using expanding quartiles, without look-ahead bias."""
    volatility = with_short_volatility(panel).where(col("vol_20d").isNotNull())
    schema = "obs_date date, vol_20d double, q25 double, q50 double, q75 double"
    thresholds = apply_per_market(
        volatility, ["obs_date", "vol_20d"], _expanding_quartiles, schema
    )
    return thresholds.withColumn("vol_regime", vol_regime("vol_20d"))


def fx_trend(panel: DataFrame, size: int = 60, min_values: int = 20) -> DataFrame:
    """Return the per-row slope and R-squared of a linear fit to the last ``size`` log FX rates."""
    points = panel.withColumns(
        {"row_no": BY_MARKET.row_number(), "log_rate": log("fx_rate")}
    )
    n, xx, yy, xy = (col("line")[field] for field in ("n", "xx", "yy", "xy"))
    return with_rolling_pair_moments(
        points, BY_MARKET, "line", "row_no", "log_rate", size
    ).select(
        *PANEL_KEY,
        n.alias("n_values"),
        when(n >= min_values, try_divide(xy, xx)).alias("trend_slope"),
        when(n >= min_values, try_divide(xy * xy, xx * yy)).alias("r_squared"),
    )


def return_autocorrelation(panel: DataFrame, max_lag: int = 20) -> DataFrame:
    """Compute autocorrelations and cumulative Ljung-Box statistics of returns and squared returns.

    Autocorrelation indicates persistence in returns, and volatility clustering in squared returns.
    """
    timeline = Timeline(("market_id", "measure_name"))
    daily_return = col("return_daily")
    centred = col("centred")
    measures = create_map(
        lit("return"), daily_return, lit("squared_return"), daily_return * daily_return
    )
    lags = range(1, max_lag + 1)
    sums = (
        daily_returns(panel)
        .select(*PANEL_KEY, explode(measures).alias("measure_name", "x"))
        .withColumn("centred", col("x") - avg("x").over(timeline.whole))
        .withColumns({f"lag_{lag}": timeline.lag(centred, lag) for lag in lags})
        .groupBy(*timeline.keys)
        .agg(
            count("*").alias("n_values"),
            when(F.min("x") < F.max("x"), F.sum(centred * centred)).alias("squares"),
            array(*(expr(f"sum(centred * lag_{lag})") for lag in lags)).alias(
                "products"
            ),
        )
    )
    n = col("n_values")
    lag_rows = col("lag_rows")
    acf = col("acf")
    lag_window = Timeline(timeline.keys, "lag_rows").so_far
    return (
        sums.select("*", posexplode("products").alias("index", "product"))
        .select(
            *timeline.keys,
            (col("index") + 1).alias("lag_rows"),
            n,
            try_divide("product", "squares").alias("acf"),
        )
        .where(lag_rows < n)
        .withColumn(
            "ljung_box",
            n * (n + 2) * F.sum(acf * acf / (n - lag_rows)).over(lag_window),
        )
    )


def _quartiles() -> Column:
    return percentile("vol_20d", list(QUARTILES.values()))


def _expanding_quartiles(dates: np.ndarray, values: np.ndarray) -> Columns:
    """Compute expanding quartiles, sorting once; a windowed ``percentile`` re-sorts per row."""
    ranks = np.outer(np.arange(len(values)), list(QUARTILES.values()))
    neighbour_ranks = np.hstack([np.floor(ranks), np.ceil(ranks)]).astype(int)
    lower, upper = np.hsplit(_expanding_order_statistics(values, neighbour_ranks), 2)
    quartiles = lower + (upper - lower) * (ranks % 1)
    return {"obs_date": dates, "vol_20d": values, **dict(zip(QUARTILES, quartiles.T))}


def _expanding_order_statistics(
    values: np.ndarray, target_ranks: np.ndarray
) -> np.ndarray:
    """For each row ``i``, return the values of rank ``target_ranks[i]`` in ``values[: i + 1]``.

    Runs a vectorised wavelet matrix query for all rows. Each level partitions the values' ranks by
    one bit, and narrows every row's range to the partition that contains its target value.
    """
    order = np.argsort(values)
    ranks = np.argsort(order)
    start, end = np.zeros_like(target_ranks), np.arange(1, len(values) + 1)[:, None]
    for bit in reversed(range(len(values).bit_length())):
        is_zero = (ranks >> bit & 1) == 0
        zero_counts = np.concatenate([[0], np.cumsum(is_zero)])
        n_zeros = zero_counts[end] - zero_counts[start]
        in_upper = target_ranks >= n_zeros
        target_ranks = target_ranks - n_zeros * in_upper
        start, end = (
            np.where(
                in_upper, zero_counts[-1] + idx - zero_counts[idx], zero_counts[idx]
            )
            for idx in (start, end)
        )
        ranks = np.concatenate([ranks[is_zero], ranks[~is_zero]])
    return values[order[ranks[start]]]
