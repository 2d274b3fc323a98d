"""Signal evaluation: recession prediction, trading backtests and peer benchmarks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from curvewright.functions.dates import month_start
from curvewright.functions.numeric import FLOAT_TOLERANCE, finite_or_null
from curvewright.operators.cross_market import (
    SAME_DAY_MIN_PAIRS,
    SAME_DAY_WINDOW,
    LeadLag,
    with_lead_lag,
    with_spread_and_return,
)
from curvewright.operators.curve import SPREADS, with_spread_zscore, with_spreads
from curvewright.operators.long_series import BEFORE, RunningAggregate, BlockedSeries
from curvewright.operators.quantiles import cumulative_value_counts
from curvewright.operators.rolling import with_rolling_pair_moments
from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import PANEL_KEY
from curvewright.session import prepare_lookup, checkpoint

SIGNALS = (*SPREADS, "term_premium")
HORIZON_MONTHS = (6, 12, 18, 24)

# A correlation or z-score this close to zero is treated as zero, so no position is taken.
DEAD_BAND = 1e-6

PEER_DAY_KEY = ["peer_group_id", "obs_date"]


def recession_scorecard(
    panel: DataFrame,
    recession_months: DataFrame,
    horizons: Sequence[int] = HORIZON_MONTHS,
) -> DataFrame:
    """Count how often a negative month-end value preceded a recession, per spread and horizon.

    ``auc`` is the fraction of (recession, non-recession) pairs in which the recession case has the
    lower value, with ties counting as half. It is computed exactly from ranks, without a self-join.
    """

    def month_end_value(name: str) -> Column:
        valid_date = when(finite_or_null(name).isNotNull(), col("obs_date"))
        return F.round(max_by(name, valid_date), 6).alias(name)

    by_month = with_spreads(panel).groupBy(
        "market_id", month_start("obs_date").alias("month")
    )
    keys = ["signal_name", "horizon_months"]
    in_recession = col("in_recession")
    value_counts = checkpoint(
        by_month.agg(*map(month_end_value, SIGNALS))
        .withColumn("horizon_months", explode(lit(list(horizons))))
        .withColumn("month_start", add_months("month", "horizon_months"))
        .join(recession_months.dropna(), ["market_id", "month_start"])
        .unpivot(
            ["horizon_months", "in_recession"], list(SIGNALS), "signal_name", "reading"
        )
        .dropna()
        .groupBy(*keys, "reading")
        .agg(
            count_if(in_recession).alias("hits"),
            count_if(~in_recession).alias("others"),
        )
    )
    ranked = BlockedSeries.of(value_counts, keys, ["reading"], has_copies=False)
    n_pos = col("hits")
    n_neg = col("others")
    is_warning = (col("reading") < 0).cast("int")
    u_statistic = F.sum(n_neg * (col("hits_below") + n_pos / 2))
    return (
        ranked.fold(hits_below=RunningAggregate(F.sum, "hits", BEFORE))
        .rows.groupBy(*keys)
        .agg(
            F.sum(n_pos + n_neg).alias("n_cases"),
            F.sum(n_pos).alias("n_recessions"),
            F.sum(is_warning * (n_pos + n_neg)).alias("n_warnings"),
            F.sum(is_warning * n_pos).alias("n_hits"),
            try_divide(u_statistic, F.sum(n_pos).cast("double") * F.sum(n_neg)).alias(
                "auc"
            ),
        )
    )


def backtest_spread_signal(panel: DataFrame, settings: LeadLag) -> DataFrame:
    """Backtest trading each FX rate on its lagged spread; return daily exposure, gain and drawdown.

    The exposure is the sign of the lagged z-score times that of yesterday's lead-lag correlation.
    With a lead of 0 there is no look-ahead bias. Transaction costs and interest are ignored.
    """

    def sign_with_dead_band(value: Column) -> Column:
        return when(F.abs(value) > DEAD_BAND, signum(value)).otherwise(0).cast("int")

    correlation = col("lead_lag_correlation")
    total = col("total_gain")
    lagged_zscore = BY_MARKET.lag("spread_2s10s_zscore", settings.lag)
    return (
        with_lead_lag(with_spread_zscore(with_spread_and_return(panel)), settings)
        .withColumn(
            "exposure",
            sign_with_dead_band(BY_MARKET.lag(correlation))
            * sign_with_dead_band(lagged_zscore),
        )
        .withColumn("gain", zeroifnull(col("exposure") * col("return_daily")))
        .withColumn("total_gain", F.sum("gain").over(BY_MARKET.so_far))
        .withColumn(
            "drawdown", greatest(F.max(total).over(BY_MARKET.so_far), lit(0)) - total
        )
        .withColumn("correlation", correlation)
        .select(*PANEL_KEY, "correlation", "exposure", "gain", "total_gain", "drawdown")
    )


def peer_benchmark(
    panel: DataFrame,
    markets: DataFrame,
    window: int = SAME_DAY_WINDOW,
    min_pairs: int = SAME_DAY_MIN_PAIRS,
) -> DataFrame:
    """Compute each market's return, spread and rolling beta relative to the rest of its peer group.

    To avoid a self-join, each group is aggregated once per day. Each market's leave-one-out mean is
    then derived from the group sum, and its leave-one-out median from the three middle values.
    """
    signals = with_spread_and_return(panel).select(
        *PANEL_KEY, "spread_2s10s", "return_daily"
    )
    peer_groups = markets.select("market_id", "peer_group_id").dropna()
    peers = checkpoint(signals.join(peer_groups, "market_id"))
    daily_return = col("return_daily")
    spread = col("spread_2s10s")
    sums = peers.groupBy(PEER_DAY_KEY).agg(
        count(daily_return).alias("n_moves"), F.sum(daily_return).alias("moves")
    )
    daily_stats = prepare_lookup(
        sums.join(_with_median_candidates(peers), PEER_DAY_KEY, "left")
    )

    n_peers = col("n_moves") - daily_return.isNotNull().cast("int")
    compared = peers.join(daily_stats, PEER_DAY_KEY).select(
        *PANEL_KEY,
        "peer_group_id",
        n_peers.alias("n_peers"),
        try_divide(col("moves") - zeroifnull(daily_return), n_peers).alias(
            "peer_return"
        ),
        (daily_return - col("peer_return")).alias("excess_return"),
        (spread - _leave_one_out_median(spread)).alias("spread_gap"),
        daily_return,
    )
    moments = with_rolling_pair_moments(
        BY_MARKET.colocate(compared),
        BY_MARKET,
        "fit",
        "peer_return",
        "return_daily",
        window,
    )
    n, xx, xy = (col("fit")[name] for name in ("n", "xx", "xy"))
    beta = when(
        (n >= min_pairs) & (xx >= (n - 1) * FLOAT_TOLERANCE**2), try_divide(xy, xx)
    )
    return moments.withColumn("peer_beta", beta).drop("fit", "return_daily")


def _with_median_candidates(peers: DataFrame) -> DataFrame:
    """Return the count and three middle spreads for each group and day with two or more spreads."""
    rank_exprs = {
        "below": "total div 2",
        "middle": "total div 2 + 1",
        "above": "total div 2 + 2",
    }
    candidates = (
        expr(f"min(spread_2s10s) FILTER (WHERE through >= {rank_expr}) AS {name}")
        for name, rank_expr in rank_exprs.items()
    )
    ranked = cumulative_value_counts(peers, PEER_DAY_KEY, "spread_2s10s").where(
        col("total") > 1
    )
    return ranked.groupBy(PEER_DAY_KEY).agg(
        F.max("total").alias("n_spreads"), *candidates
    )


def _leave_one_out_median(excluded: Column) -> Column:
    """Return the median without ``excluded``; removing it shifts later values down one rank."""
    below = col("below")
    middle = col("middle")
    above = col("above")
    lower = when(excluded > below, below).otherwise(middle)
    upper = when(excluded > middle, middle).otherwise(above)
    return when(col("n_spreads") % 2 == 0, lower).otherwise((lower + upper) / 2)
