"""Co-movement between a market's yield curve and its exchange rate."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    max_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    year,
)

from curvewright.functions.dates import month_start
from curvewright.functions.numeric import (
    ANNUALISED_PERCENT_FACTOR,
    correlation,
    log_return,
    pair_moments,
    spread_2s10s,
)
from curvewright.functions.regimes import STRESSED_CURVE_REGIMES, STRESSED_VOL_REGIMES
from curvewright.operators.curve import with_spreads
from curvewright.operators.fx import (
    with_returns,
    with_short_volatility,
    with_vol_regime,
)
from curvewright.operators.observations import label_series, series_pivot_aggregates
from curvewright.operators.panel import with_row_numbers
from curvewright.operators.rolling import with_rolling_correlation
from curvewright.operators.stationarity import is_stationary
from curvewright.operators.timeline import BY_MARKET, Timeline
from curvewright.schema import PANEL_KEY, SPREAD_LEGS

# Window size and minimum number of non-null pairs for each rolling correlation.
SAME_DAY_WINDOW, SAME_DAY_MIN_PAIRS = 60, 20
LEAD_LAG_WINDOW, LEAD_LAG_MIN_PAIRS = 90, 30
SHIFT_ROWS = 5

LEAD_LAG_COLUMNS = ("spread_lag5", "fx_return_fwd5", "lead_lag_correlation")
CROSS_MARKET_COLUMNS = ("corr_spread_fx_60d", *LEAD_LAG_COLUMNS)


class LeadLag(NamedTuple):
    """Rolling correlation settings for the spread ``lag`` rows back and return ``lead`` rows ahead.

    With ``lead=0`` the correlation uses only data available as of the row's date.
    """

    lag: int = SHIFT_ROWS
    lead: int = SHIFT_ROWS
    window: int = LEAD_LAG_WINDOW
    min_pairs: int = LEAD_LAG_MIN_PAIRS

    def shifts(self, timeline: Timeline, return_col: str) -> dict[str, Column]:
        """Return the lagged ``spread_2s10s`` and forward return columns, named by their offsets."""
        return {
            f"spread_lag{self.lag}": timeline.lag("spread_2s10s", self.lag),
            f"fx_return_fwd{self.lead}": timeline.lead(return_col, self.lead),
        }


LEAD_LAG = LeadLag()


def with_spread_and_return(
    panel: DataFrame, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Add the two signals that this module compares, ``spread_2s10s`` and ``return_daily``."""
    spreads = panel.withColumn("spread_2s10s", spread_2s10s())
    return with_returns(spreads, {"return_daily": 1}, timeline)


def with_same_day_correlation(
    signals: DataFrame,
    window: int = SAME_DAY_WINDOW,
    min_pairs: int = SAME_DAY_MIN_PAIRS,
    timeline: Timeline = BY_MARKET,
    correlate: Callable[..., DataFrame] = with_rolling_correlation,
) -> DataFrame:
    """Add ``corr_spread_fx_60d``, the rolling correlation of the spread level and same-day return.

    The number in the column name is the ``window`` size. If there is no downstream window
    operation, passing ``with_colocated_correlation`` as ``correlate`` is faster.
    """
    name = f"corr_spread_fx_{window}d"
    return correlate(
        signals, timeline, name, "spread_2s10s", "return_daily", window, min_pairs
    )


def with_lead_lag(
    signals: DataFrame,
    settings: LeadLag = LEAD_LAG,
    timeline: Timeline = BY_MARKET,
    correlate: Callable[..., DataFrame] = with_rolling_correlation,
) -> DataFrame:
    """Add the lagged spread, the forward daily return, and their ``lead_lag_correlation``.

    The first two are named by their offsets, by default ``spread_lag5`` and ``fx_return_fwd5``.
    These are ten rows apart, and the forward return is not available as of the row's date.
    """
    shifts = settings.shifts(timeline, "return_daily")
    shifted = signals.withColumns(shifts)
    return correlate(
        shifted,
        timeline,
        "lead_lag_correlation",
        *shifts,
        settings.window,
        settings.min_pairs,
    )


def cross_market_table(
    panel: DataFrame,
    window: int = SAME_DAY_WINDOW,
    min_pairs: int = SAME_DAY_MIN_PAIRS,
    lead_lag: LeadLag = LEAD_LAG,
    timeline: Timeline = BY_MARKET,
) -> DataFrame:
    """Compute the rolling correlations for each market and date."""
    signal_cols = ("spread_2s10s", "return_daily")
    signals = with_spread_and_return(panel, timeline).select(
        *timeline.row_key, *signal_cols
    )
    same_day = with_same_day_correlation(signals, window, min_pairs, timeline)
    return with_lead_lag(same_day, lead_lag, timeline).drop(*signal_cols)


def signals_on_curve_dates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Align the spread and daily return to the curve's dates, for series on different calendars.

    Returns are computed first, on the exchange rate's own calendar. FX-only dates produce no output
    row, but still supply the previous price for the next return.
    """
    by_series = Timeline(("market_id", "series_id"))
    is_fx = col("series_name") == "fx_rate"
    fx_return = log_return("obs_value", by_series.lag("obs_value"))
    return (
        label_series(observations, catalog, *SPREAD_LEGS, "fx_rate")
        .transform(BY_MARKET.colocate)
        .withColumn("return_daily", when(is_fx, fx_return))
        .groupBy(*PANEL_KEY)
        .agg(
            *series_pivot_aggregates(col("obs_value"), *SPREAD_LEGS),
            F.max("return_daily").alias("return_daily"),
            bool_or(~is_fx).alias("is_curve_date"),
        )
        .where("is_curve_date")
        .select(*PANEL_KEY, spread_2s10s().alias("spread_2s10s"), "return_daily")
    )


def regime_comovement(panel: DataFrame) -> DataFrame:
    """Count co-occurrences of curve and volatility regimes per market.

    ``regimes_agree`` is true when both regimes are stressed or neither is.
    """
    counts = (
        with_vol_regime(with_short_volatility(with_spreads(panel)))
        .dropna(subset=["curve_regime", "vol_regime"])
        .groupBy("market_id", "curve_regime", "vol_regime")
        .agg(count("*").alias("n_rows"))
    )
    curve_stressed = col("curve_regime").isin(*STRESSED_CURVE_REGIMES)
    vol_stressed = col("vol_regime").isin(*STRESSED_VOL_REGIMES)
    return counts.withColumns(
        {
            "share": col("n_rows")
            / F.sum("n_rows").over(Window.partitionBy("market_id")),
            "regimes_agree": curve_stressed == vol_stressed,
        }
    )


def stationarity_gated_correlation(
    panel: DataFrame, min_pairs: int = SAME_DAY_MIN_PAIRS
) -> DataFrame:
    """Correlate the spread with returns, choosing a ``basis`` that avoids spurious correlation.

    The basis is the spread's ``level`` if that is stationary and its daily ``change`` if not. It
    is ``none`` unless the returns are stationary and the spread could be tested.
    """
    spread = col("spread_2s10s")
    stationarity_flags = {
        "spread_stationary": is_stationary(spread, BY_MARKET),
        "return_stationary": is_stationary("return_daily", BY_MARKET),
    }
    basis = (
        when(col("return_stationary") & col("spread_stationary"), "level")
        .when(col("return_stationary") & ~col("spread_stationary"), "change")
        .otherwise("none")
    )
    signal = when(col("basis") == "level", spread).when(
        col("basis") == "change", col("spread_change")
    )
    return (
        with_spread_and_return(panel)
        .withColumn("spread_change", spread - BY_MARKET.lag(spread))
        .withColumns(stationarity_flags)
        .withColumn("basis", basis)
        .groupBy("market_id", *stationarity_flags, "basis")
        .agg(pair_moments(signal, "return_daily").alias("moments"))
        .transform(_with_correlation, min_pairs)
    )


def lead_lag_profile(
    panel: DataFrame, max_offset: int = 10, min_pairs: int = LEAD_LAG_MIN_PAIRS
) -> DataFrame:
    """Cross-correlate the spread and return at each offset; at positive offsets the spread leads."""
    offsets = range(-max_offset, max_offset + 1)
    shifted_returns = array(
        *(BY_MARKET.lead("return_daily", offset) for offset in offsets)
    )
    by_strength = Window.partitionBy("market_id").orderBy(
        F.abs("correlation").desc(), "offset_rows"
    )
    is_strongest = (row_number().over(by_strength) == 1) & col(
        "correlation"
    ).isNotNull()
    return (
        with_spread_and_return(panel)
        .withColumn("around", shifted_returns)
        .select(
            "market_id",
            "spread_2s10s",
            posexplode("around").alias("index", "later_return"),
        )
        .groupBy("market_id", (col("index") - max_offset).alias("offset_rows"))
        .agg(pair_moments("spread_2s10s", "later_return").alias("moments"))
        .transform(_with_correlation, min_pairs)
        .withColumn("is_strongest", is_strongest)
    )


def direction_hit_rate(panel: DataFrame, lag: int = SHIFT_ROWS) -> DataFrame:
    """Compute how often the return and lagged spread have the same sign, per market and year."""
    signal = col("signal")
    fx_return = col("return_daily")
    n_hits = count_if((signal > 0) == (fx_return > 0))
    return (
        with_spread_and_return(panel)
        .withColumn("signal", BY_MARKET.lag("spread_2s10s", lag))
        .where((signal != 0) & (fx_return != 0))
        .groupBy("market_id", year("obs_date").alias("obs_year"))
        .agg(
            count("*").alias("n_trials"),
            n_hits.alias("n_hits"),
            (n_hits / count("*")).alias("hit_rate"),
            (count_if(fx_return > 0) / count("*")).alias("up_rate"),
        )
    )


def monthly_stats(panel: DataFrame) -> DataFrame:
    """Aggregate the spread, exchange rate and returns by market and calendar month."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("obs_date")))

    return (
        with_spread_and_return(panel)
        .groupBy("market_id", month_start("obs_date").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            count_if(col("spread_2s10s") < 0).alias("n_inverted"),
            avg("spread_2s10s").alias("mean_spread"),
            last_non_null("spread_2s10s").alias("end_spread"),
            last_non_null("fx_rate").alias("end_fx_rate"),
            F.sum("return_daily").alias("total_return"),
            (stddev_samp("return_daily") * ANNUALISED_PERCENT_FACTOR).alias(
                "realised_vol"
            ),
        )
    )


def inversion_event_study(panel: DataFrame, max_offset: int = 21) -> DataFrame:
    """Summarise FX log returns relative to each inversion onset by offset, across all markets."""
    is_onset = (col("spread_2s10s") < 0) & (BY_MARKET.lag("spread_2s10s") >= 0)
    # Onsets are rare, so index into a per-market array of rates instead of adding a column per
    # offset to every row. The array size is bounded by the number of calendar dates.
    histories = (
        with_row_numbers(panel.withColumn("spread_2s10s", spread_2s10s()))
        .withColumn("onset", when(is_onset, col("row_no").cast("int") - 1))
        .groupBy("market_id")
        .agg(
            sort_array(collect_list(struct("row_no", "fx_rate")))["fx_rate"].alias(
                "rates"
            ),
            collect_list("onset").alias("onsets"),
        )
    )

    def compute_event_returns(onset: Column) -> Column:
        indices = sequence(onset - max_offset, onset + max_offset)
        return transform(
            indices, lambda i: log_return(get("rates", i), get("rates", onset))
        )

    return (
        histories.select(
            "market_id",
            explode(transform("onsets", compute_event_returns)).alias("moves"),
        )
        .select("market_id", posexplode("moves").alias("index", "move"))
        .where(col("move").isNotNull())
        .groupBy((col("index") - max_offset).alias("offset_rows"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("market_id").alias("n_markets"),
            avg("move").alias("mean_move"),
            stddev_samp("move").alias("std_move"),
            (count_if(col("move") > 0) / count("*")).alias("up_share"),
        )
    )


def _with_correlation(groups: DataFrame, min_pairs: int) -> DataFrame:
    return groups.withColumns(
        {"n_pairs": col("moments.n"), "correlation": correlation("moments", min_pairs)}
    ).drop("moments")
