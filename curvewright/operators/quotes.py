"""Intraday versions of the daily quality checks and signals.

Quotes can be heavily skewed towards one series. These operators either aggregate to time buckets
first or use ``BlockedSeries``; none partitions a window over raw quotes by series alone.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

from curvewright.functions.dates import time_bucket_start
from curvewright.functions.numeric import (
    TRADING_DAYS,
    spread_bps,
    correlation,
    finite_or_null,
    is_finite,
    log_return,
    zscore,
)
from curvewright.functions.regimes import QUARTILES, quartile_columns, vol_regime
from curvewright.operators.columns import with_columns_once
from curvewright.operators.cross_market import (
    LEAD_LAG,
    SAME_DAY_MIN_PAIRS,
    SAME_DAY_WINDOW,
    LeadLag,
)
from curvewright.operators.long_series import BEFORE, RunningAggregate, BlockedSeries
from curvewright.operators.lookups import SeriesLookup
from curvewright.operators.observations import catalog_entries, filter_date_range
from curvewright.operators.quality import (
    OUTLIER_RULE,
    OutlierRule,
    is_outlier,
    with_baseline,
)
from curvewright.operators.quantiles import with_quantiles
from curvewright.operators.rolling import (
    with_rolling_correlation,
    with_rolling_pair_moments,
    with_rolling_stats,
)
from curvewright.operators.timeline import FILL_LIMIT, Timeline, forward_fill
from curvewright.schema import SPREAD_LEGS

# Order by event time. Duplicate timestamps are common, so arrival order is the tiebreaker.
QUOTE_ORDER = ("quoted_at", "quote_id")

TICK_VOL_WINDOW = 20
MAX_QUOTE_AGE = timedelta(minutes=30)


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Select the quote columns, replacing NaN and infinite prices with null."""
    return quotes.select(
        "quote_id", "series_id", "quoted_at", finite_or_null("price").alias("price")
    )


def priced(quotes: DataFrame) -> DataFrame:
    """Filter to quotes with a finite price. Zero and negative prices are valid."""
    return quotes.where(is_finite("price"))


def market_quotes(
    quotes: DataFrame, catalog: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return quotes with a finite price for the series in ``names``. FX rates must be positive."""
    return market_labeller(quotes, catalog, names)(quotes)


def market_labeller(
    quotes: DataFrame, catalog: DataFrame, names: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``market_quotes`` transform for any subset of ``quotes``, planning the join once."""
    lookup = SeriesLookup.of(catalog_entries(catalog, *names), quotes)

    def join_catalog(df: DataFrame) -> DataFrame:
        return (
            lookup.join(priced(df))
            .where(~_is_series("fx_rate") | (col("price") > 0))
            .select(
                "quote_id",
                "series_id",
                "market_id",
                "series_name",
                "quoted_at",
                "price",
            )
        )

    return join_catalog


def quote_date() -> Column:
    """Return the date of the quote's event time."""
    return col("quoted_at").cast("date")


def fill_quotes(quotes: DataFrame, limit: int = FILL_LIMIT) -> DataFrame:
    """Add row numbers per series and forward-fill up to ``limit`` consecutive missing prices."""
    series = (
        BlockedSeries.of(clean_quotes(quotes), ["series_id"], QUOTE_ORDER)
        .with_columns(was_missing=isnull("price"))
        .trailing(limit, partial(forward_fill, columns=["price"], limit=limit))
        .fold(row_no=RunningAggregate(F.sum, lit(1)))
    )
    return series.rows.select(
        "quote_id",
        "series_id",
        "row_no",
        col("price").alias("filled_price"),
        (col("was_missing") & isnotnull("price")).alias("was_filled"),
    )


def price_outliers(
    series: BlockedSeries, rule: OutlierRule = OUTLIER_RULE
) -> DataFrame:
    """Return rows whose ``price`` is an outlier in its trailing window, with their ``zscore``."""
    baseline_df = series.trailing(
        rule.window - 1, partial(with_baseline, value="price", rule=rule)
    ).rows
    return with_columns_once(baseline_df, zscore=zscore("price", "baseline")).where(
        is_outlier(rule)
    )


def quote_outliers(quotes: DataFrame, rule: OutlierRule = OUTLIER_RULE) -> DataFrame:
    """Detect outlier ticks in each series, evaluating quotes in event-time order."""
    series = BlockedSeries.of(clean_quotes(quotes), ["series_id"], QUOTE_ORDER)
    outliers = price_outliers(series, rule)
    return outliers.select("quote_id", "series_id", "quoted_at", "price", "zscore")


def tick_volatility(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute FX tick returns, their 20-tick volatility in basis points and the volatility regime."""
    join_catalog = market_labeller(quotes, catalog, ["fx_rate"])

    def select_fx_rates(df: DataFrame) -> DataFrame:
        return join_catalog(df).select("series_id", *QUOTE_ORDER, "price")

    def with_return_stats(df: DataFrame, timeline: Timeline) -> DataFrame:
        returns = _with_tick_return(df, timeline)
        size = TICK_VOL_WINDOW
        return with_rolling_stats(returns, timeline, "stats", "tick_return", size, size)

    series = (
        BlockedSeries.of(quotes, ["series_id"], QUOTE_ORDER, prepare=select_fx_rates)
        .trailing(TICK_VOL_WINDOW, with_return_stats)
        .with_columns(vol_20=col("stats.std") * 10_000)
    )
    return (
        with_quantiles(series, "quartiles", "vol_20", list(QUARTILES.values()))
        .withColumns(quartile_columns("quartiles"))
        .withColumn("vol_regime", vol_regime("vol_20"))
        .select("quote_id", "series_id", "tick_return", "vol_20", "vol_regime")
    )


def daily_realised_vol(
    quotes: DataFrame, catalog: DataFrame, bucket_minutes: int = 5
) -> DataFrame:
    """Compute annualised volatility per FX rate and day from the last price in each time bucket."""
    intraday_timeline = Timeline(("series_id", "quote_date"), "slot")
    samples = (
        market_quotes(quotes, catalog, ["fx_rate"])
        .distinct()
        .withColumns(
            {
                "quote_date": quote_date(),
                "slot": time_bucket_start("quoted_at", bucket_minutes),
            }
        )
        .groupBy(*intraday_timeline.keys, "market_id", "slot")
        .agg(
            count("*").alias("n"), max_by("price", struct(*QUOTE_ORDER)).alias("price")
        )
    )
    tick_return = col("tick_return")
    return (
        _with_tick_return(samples, intraday_timeline)
        .groupBy(*intraday_timeline.keys, "market_id")
        .agg(
            F.sum("n").alias("n_quotes"),
            count(tick_return).alias("n_returns"),
            (100 * sqrt(TRADING_DAYS * F.sum(tick_return * tick_return))).alias(
                "realised_vol"
            ),
        )
    )


def noon_fixings(quotes: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Compare each series' price as of noon on every quoted day with the stored daily value.

    A day with no quote by noon falls back to the closing quote of the previous quoted day.
    """
    quote = struct(*QUOTE_ORDER, "price")
    quoted_by_noon = col("quoted_at") <= quote_date().cast("timestamp_ntz") + timedelta(
        hours=12
    )
    daily_timeline = Timeline(("series_id",), "quote_date")
    fixings = (
        priced(quotes)
        .groupBy("series_id", quote_date().alias("quote_date"))
        .agg(
            F.max(when(quoted_by_noon, quote)).alias("morning"),
            F.max(quote).alias("close"),
        )
        .withColumn("fixing", coalesce("morning", daily_timeline.lag("close")))
    )
    # Stored values span years and quotes only days, so filter by date first to reduce the shuffle.
    date_range = quotes.agg(F.min(quote_date()), F.max(quote_date())).first()
    stored = filter_date_range(daily_values, *date_range).withColumnRenamed(
        "obs_date", "quote_date"
    )
    return fixings.join(
        stored.hint("merge"), ["series_id", "quote_date"], "left"
    ).select(
        "series_id",
        "quote_date",
        col("fixing.price").alias("noon_price"),
        "fixing.quoted_at",
        col("obs_value").alias("stored_value"),
        (col("fixing.price") - col("obs_value")).alias("difference"),
    )


def intraday_inversion(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the 2s10s spread and its inversion streak whenever either yield is quoted."""
    select_legs = partial(market_quotes, catalog=catalog, names=SPREAD_LEGS)
    yields = BlockedSeries.of(
        quotes, ["market_id"], ["quoted_at"], prepare=select_legs
    ).merge_ties(
        *(
            max_by("price", when(_is_series(leg), col("quote_id"))).alias(leg)
            for leg in SPREAD_LEGS
        )
    )
    is_inverted = col("spread_2s10s") < 0
    was_inverted = coalesce(
        spread_bps("last_10y.value", "last_2y.value") < 0, lit(False)
    )
    spread = spread_bps(
        coalesce("yield_10y", "last_10y.value"), coalesce("yield_2y", "last_2y.value")
    )
    series = (
        yields.fold(
            row_no=RunningAggregate(F.sum, lit(1)),
            last_2y=yields.latest("yield_2y", BEFORE),
            last_10y=yields.latest("yield_10y", BEFORE),
        )
        .with_columns(spread_2s10s=spread)
        .fold(onset=yields.latest(when(is_inverted & ~was_inverted, col("row_no"))))
    )
    streak_length = col("row_no") - col("onset.value") + 1
    return series.rows.where(col("spread_2s10s").isNotNull()).select(
        "market_id",
        "quoted_at",
        "spread_2s10s",
        when(is_inverted, streak_length).otherwise(0).alias("streak_rows"),
        when(is_inverted, col("onset.quoted_at")).alias("inverted_since"),
    )


def ticks_with_spread(quotes: DataFrame, catalog: DataFrame) -> BlockedSeries:
    """Return each market's FX quotes with the ``spread_2s10s`` as of each quote.

    The as-of join sorts a market's three series together, with yields first on equal timestamps,
    and carries the latest yields forward to each tick.
    """
    join_catalog = market_labeller(quotes, catalog, [*SPREAD_LEGS, "fx_rate"])

    def prepare_quotes(df: DataFrame) -> DataFrame:
        return (
            join_catalog(df)
            .drop("series_id")
            .withColumn("is_tick", _is_series("fx_rate"))
        )

    merged = BlockedSeries.of(
        quotes, ["market_id"], ["quoted_at", "is_tick", "quote_id"], prepare_quotes
    )
    return (
        merged.fold(
            **{
                leg: merged.latest(when(_is_series(leg), col("price")))
                for leg in SPREAD_LEGS
            }
        )
        .with_columns(spread_2s10s=spread_bps("yield_10y.value", "yield_2y.value"))
        .where(col("is_tick"))
    )


def spread_return_correlation(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the return, the as-of spread and their rolling correlation for each FX tick."""

    def with_correlation(df: DataFrame, timeline: Timeline) -> DataFrame:
        return with_rolling_correlation(
            _with_tick_return(df, timeline),
            timeline,
            "correlation",
            "tick_return",
            "spread_2s10s",
            SAME_DAY_WINDOW,
            SAME_DAY_MIN_PAIRS,
        )

    series = ticks_with_spread(quotes, catalog).trailing(
        SAME_DAY_WINDOW, with_correlation
    )
    return series.rows.select(
        "quote_id", "market_id", "tick_return", "spread_2s10s", "correlation"
    )


def tick_lead_lag(
    quotes: DataFrame, catalog: DataFrame, settings: LeadLag = LEAD_LAG
) -> DataFrame:
    """Compute the lagged spread, forward return and their rolling correlation for each FX tick.

    ``n_pairs`` counts the complete pairs in the window. Offsets are in ticks and can span days.
    """
    if min(settings.lag, settings.lead) < 0:
        raise ValueError("The lag and the lead can't be negative.")

    def with_moments(df: DataFrame, timeline: Timeline) -> DataFrame:
        shifted_columns = settings.shifts(timeline, "tick_return")
        shifted_df = _with_tick_return(df, timeline).withColumns(shifted_columns)
        return with_rolling_pair_moments(
            shifted_df, timeline, "moments", *shifted_columns, settings.window
        )

    # The window's first row needs its lagged spread, and at least one prior row for its return.
    lookback = settings.window - 1 + max(settings.lag, 1)
    ticks = ticks_with_spread(quotes, catalog).stored("price", "spread_2s10s")
    return ticks.around(lookback, settings.lead, with_moments).rows.select(
        "quote_id",
        "market_id",
        *settings.shifts(ticks.timeline, "tick_return"),
        col("moments.n").alias("n_pairs"),
        correlation("moments", settings.min_pairs).alias("lead_lag_correlation"),
    )


def asof_spreads(
    leg_quotes: DataFrame, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """As-of join 10-year quotes from ``market_quotes`` to the last 2-year quote within ``max_age``."""
    flagged = leg_quotes.withColumn("is_long_leg", _is_series("yield_10y"))
    merged = BlockedSeries.of(
        flagged, ["market_id"], ["quoted_at", "is_long_leg", "quote_id"]
    )
    is_fresh = col("last_2y.quoted_at") >= col("quoted_at") - max_age
    return (
        merged.fold(last_2y=merged.latest(when(_is_series("yield_2y"), col("price"))))
        .rows.where("is_long_leg")
        .withColumn("partner", when(is_fresh, col("last_2y")))
        .select(
            "quote_id",
            "market_id",
            "quoted_at",
            col("partner.quote_id").alias("partner_quote_id"),
            spread_bps("price", "partner.value").alias("spread_2s10s"),
        )
    )


def _is_series(series_name: str) -> Column:
    return col("series_name") == series_name


def _with_tick_return(df: DataFrame, timeline: Timeline) -> DataFrame:
    return df.withColumn("tick_return", log_return("price", timeline.lag("price")))
