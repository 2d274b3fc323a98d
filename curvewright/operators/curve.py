"""Yield-curve signals: spreads, regimes, inversions and policy moves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    ifnull,
    inline,
    last,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from curvewright.functions.numeric import FLOAT_TOLERANCE, spread_bps, zscore
from curvewright.functions.regimes import curve_regime
from curvewright.operators.quantiles import quantile, cumulative_value_counts
from curvewright.operators.rolling import with_rolling_stats
from curvewright.operators.timeline import BY_MARKET, Timeline, with_runs
from curvewright.schema import PANEL_KEY, TENORS

# Each spread is its first rate minus its second, in basis points.
SPREADS = {
    "spread_2s10s": ("yield_10y", "yield_2y"),
    "spread_5s30s": ("yield_30y", "yield_5y"),
    "spread_2s5s": ("yield_5y", "yield_2y"),
    "spread_2s30s": ("yield_30y", "yield_2y"),
}
CURVE_COLUMNS = (
    *SPREADS,
    "term_premium",
    "curve_regime",
    "spread_2s10s_zscore",
    "is_inverted",
    "days_inverted",
)

ZSCORE_WINDOW = 30
ZSCORE_MIN_VALUES = 10
STANDARD_TENORS = (2, 3, 5, 7, 10, 20, 30)


def with_spreads(panel: DataFrame) -> DataFrame:
    """Add the row-level measures: spreads, ``term_premium``, ``curve_regime`` and ``is_inverted``.

    ``is_inverted`` requires a negative spread, although a zero spread has the regime ``inverted``.
    """
    spreads = {name: spread_bps(*legs) for name, legs in SPREADS.items()}
    premium = spread_bps("yield_10y", "policy_rate")
    return panel.withColumns({**spreads, "term_premium": premium}).withColumns(
        {
            "curve_regime": curve_regime("spread_2s10s"),
            "is_inverted": coalesce(col("spread_2s10s") < 0, lit(False)),
        }
    )


def with_spread_zscore(
    spreads: DataFrame,
    window: int = ZSCORE_WINDOW,
    min_values: int = ZSCORE_MIN_VALUES,
    timeline: Timeline = BY_MARKET,
) -> DataFrame:
    """Add ``spread_2s10s_zscore``, the spread's rolling z-score over the last ``window`` rows."""
    name = "spread_2s10s_zscore"
    stats = with_rolling_stats(
        spreads, timeline, name, "spread_2s10s", window, min_values
    )
    return stats.withColumn(
        name, zscore("spread_2s10s", name, min_deviation=FLOAT_TOLERANCE)
    )


def with_inversion_streak(
    spreads: DataFrame, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Add ``days_inverted``, the number of rows since the last non-inverted row.

    A null spread resets the count. A series that starts inverted counts from its first row, so its
    initial run is numbered 0, 1, 2 while later runs are numbered 1, 2, 3.
    """
    row_no = col("_row")
    last_non_inverted = F.max(when(~col("is_inverted"), row_no)).over(timeline.so_far)
    return (
        spreads.withColumn("_row", timeline.row_number())
        .withColumn("days_inverted", row_no - coalesce(last_non_inverted, lit(1)))
        .drop("_row")
    )


def with_curve_measures(panel: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Add all of ``CURVE_COLUMNS``."""
    scored = with_spread_zscore(with_spreads(panel), timeline=timeline)
    return with_inversion_streak(scored, timeline)


def curve_table(panel: DataFrame, timeline: Timeline = BY_MARKET) -> DataFrame:
    """Compute the yield-curve measures for each market and date."""
    return with_curve_measures(panel, timeline).select(
        *timeline.row_key, *CURVE_COLUMNS
    )


def interpolate_curve(
    panel: DataFrame, tenors: Sequence[int] = STANDARD_TENORS
) -> DataFrame:
    """Linearly interpolate each day's yields at ``tenors`` from that day's non-null yields.

    Tenors outside the range of observed maturities are omitted rather than extrapolated.
    """
    tenor = col("tenor_years")

    def build_point(name: str, is_candidate: Column) -> Column:
        point = struct(lit(TENORS[name]).alias("years"), col(name).alias("rate"))
        return when(is_candidate & col(name).isNotNull(), point)

    lower = coalesce(
        *(build_point(name, tenor >= TENORS[name]) for name in reversed(TENORS))
    )
    upper = coalesce(*(build_point(name, tenor <= TENORS[name]) for name in TENORS))
    tenor_offset = tenor - col("below.years")
    weight = zeroifnull(
        try_divide(tenor_offset, col("above.years") - col("below.years"))
    )
    rate = col("below.rate") + (col("above.rate") - col("below.rate")) * weight
    return (
        panel.withColumn("tenor_years", explode(lit(list(tenors))))
        .withColumns({"below": lower, "above": upper})
        .where(col("below").isNotNull() & col("above").isNotNull())
        .select(
            *PANEL_KEY,
            tenor,
            rate.alias("yield_pct"),
            (tenor_offset > 0).alias("is_interpolated"),
        )
    )


def inversion_episodes(panel: DataFrame, recession_months: DataFrame) -> DataFrame:
    """Return each contiguous inversion period with its trough and lead time to the next recession."""
    spread = col("spread_2s10s")
    flagged = with_spreads(panel).withColumn("is_last", BY_MARKET.is_last())
    is_trough = spread - col("lowest") <= FLOAT_TOLERANCE
    episodes = (
        with_runs(flagged, BY_MARKET, "is_inverted")
        .where("is_inverted")
        .withColumn(
            "lowest", F.min(spread).over(Window.partitionBy("market_id", "run_start"))
        )
        .groupBy("market_id", col("run_start").alias("start_date"))
        .agg(
            F.max("obs_date").alias("end_date"),
            count("*").alias("n_rows"),
            F.min(spread).alias("min_spread"),
            F.min(when(is_trough, col("obs_date"))).alias("trough_date"),
            bool_or("is_last").alias("is_ongoing"),
        )
    )
    # The collected set stays small: at most one entry per calendar month for each market.
    recessions = (
        recession_months.where("in_recession")
        .groupBy("market_id")
        .agg(collect_set("month_start").alias("months"))
    )
    later_months = F.filter("months", lambda month: month > col("start_date"))
    return (
        episodes.join(recessions, "market_id", "left")
        .withColumn("next_recession", array_min(later_months))
        .withColumn(
            "lead_days", datediff("next_recession", "start_date").cast("bigint")
        )
        .drop("months")
    )


def regime_transitions(panel: DataFrame) -> DataFrame:
    """Compute curve regime transition counts and probabilities for each market."""
    counts = (
        with_spreads(panel)
        .select(
            "market_id",
            BY_MARKET.lag("curve_regime").alias("from_regime"),
            col("curve_regime").alias("to_regime"),
        )
        .dropna()
        .groupBy("market_id", "from_regime", "to_regime")
        .agg(count("*").alias("n_transitions"))
    )
    n_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("market_id", "from_regime")
    )
    return counts.withColumn("probability", col("n_transitions") / n_outgoing)


def inversion_breadth(panel: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the median spread and share of inverted markets per date, by region and overall.

    ``scope_name`` is ``region``, ``unknown`` for markets without one, or ``all``. Spreads are
    pre-aggregated into value counts before the exact median is computed.
    """
    region = col("region")

    def build_scope(name: Column, region_name: Column) -> Column:
        return struct(name.alias("scope_name"), region_name.alias("region_name"))

    scopes = array(
        build_scope(
            when(region.isNull(), "unknown").otherwise("region"),
            ifnull(region, lit("")),
        ),
        build_scope(lit("all"), lit("")),
    )
    group_keys = ["obs_date", "scope_name", "region_name"]
    regions = markets.select("market_id", col("region_name").alias("region"))
    scoped = (
        with_spreads(panel)
        .join(regions, "market_id", "left")
        .select("obs_date", "spread_2s10s", inline(scopes))
    )
    n_inverted = F.sum(when(col("spread_2s10s") < 0, col("count")).otherwise(0))
    return (
        cumulative_value_counts(scoped, group_keys, "spread_2s10s")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_markets"),
            n_inverted.alias("n_inverted"),
            (n_inverted / F.sum("count")).alias("inverted_share"),
            quantile("spread_2s10s", 0.5).alias("median_spread"),
        )
    )


def policy_rate_moves(panel: DataFrame, rows_after: int = 5) -> DataFrame:
    """Return each policy rate change with its position in a cycle of hikes or cuts.

    The result includes the term premium before and after the change. Each rate is compared with the
    previous non-null rate, regardless of the gap between them.
    """
    preceding_window = BY_MARKET.window.rowsBetween(Window.unboundedPreceding, -1)
    changes = (
        with_spreads(panel)
        .withColumns(
            {
                "old_rate": last("policy_rate", ignorenulls=True).over(
                    preceding_window
                ),
                "premium_before": BY_MARKET.lag("term_premium"),
                "premium_after": BY_MARKET.lead("term_premium", rows_after),
            }
        )
        .where(col("policy_rate") != col("old_rate"))
    )
    return with_runs(changes, BY_MARKET, col("policy_rate") > col("old_rate")).select(
        *PANEL_KEY,
        "policy_rate",
        spread_bps("policy_rate", "old_rate").alias("change_bps"),
        datediff("obs_date", BY_MARKET.lag("obs_date"))
        .cast("bigint")
        .alias("days_since_move"),
        col("run_position").alias("cycle_step"),
        "premium_before",
        "premium_after",
    )


def top_spread_signals(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` markets by absolute spread z-score for each date.

    Each task keeps only its local top N before the shuffle by date. Scores are compared at six
    decimal places so that floating-point error doesn't break ties.
    """
    abs_zscore = F.round(F.abs("zscore"), 6)
    rank_window = Window.partitionBy("obs_date").orderBy(abs_zscore.desc(), "market_id")
    return (
        with_spread_zscore(with_spreads(panel))
        .withColumnRenamed("spread_2s10s_zscore", "zscore")
        .where(col("zscore").isNotNull())
        .withColumn("signal_rank", row_number().over(rank_window))
        .where(col("signal_rank") <= top_n)
        .select("obs_date", "signal_rank", "market_id", "spread_2s10s", "zscore")
    )
