"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from curvewright.functions.dates import month_start
from curvewright.functions.numeric import is_finite
from curvewright.functions.regimes import QUARTILES, quartile_columns
from curvewright.operators.fx import with_short_volatility
from curvewright.operators.long_series import BlockedSeries
from curvewright.operators.quotes import QUOTE_ORDER, clean_quotes, priced, quote_date
from curvewright.operators.timeline import Timeline

# Gives a rank error of at most 1 in 10,000.
PERCENTILE_ACCURACY = 10_000

# Gives a rank error of about 0.15%, using up to roughly 50 KB per sketch.
MOVE_SKETCH_SIZE = 2048
MOVE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MOVE_SUMMARY_SCHEMA = (
    "series_id string, quote_date date, n_moves bigint, max_move double, sketch binary"
)

# Exact up to 2 ** 14 distinct values, with a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14


def pooled_vol_quartiles(panel: DataFrame) -> DataFrame:
    """Estimate quartiles of ``vol_20d`` across all markets, per month and overall (``all``)."""
    quartiles = percentile_approx(
        "vol_20d", list(QUARTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        with_short_volatility(panel)
        .where(col("vol_20d").isNotNull())
        .withColumn("month", month_start("obs_date"))
        .rollup("month")
        .agg(count("*").alias("n_values"), quartiles.alias("quartiles"))
        .withColumns(quartile_columns("quartiles"))
        .drop("quartiles")
        .transform(_label_periods)
    )


def daily_move_summaries(quotes: DataFrame) -> DataFrame:
    """Compute the count, maximum and KLL sketch of absolute tick-to-tick moves per series and day."""

    def with_price_move(df: DataFrame, timeline: Timeline) -> DataFrame:
        return df.withColumn("move", F.abs(col("price") - timeline.lag("price")))

    def prepare_quotes(df: DataFrame) -> DataFrame:
        return clean_quotes(priced(df)).withColumn("quote_date", quote_date())

    group_keys = ["series_id", "quote_date"]
    moves = (
        BlockedSeries.of(quotes, group_keys, QUOTE_ORDER, prepare=prepare_quotes)
        .trailing(1, with_price_move)
        .rows
    )
    return (
        moves.where(col("move").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_moves"),
            F.max("move").alias("max_move"),
            kll_sketch_agg_double("move", MOVE_SKETCH_SIZE).alias("sketch"),
        )
    )


def move_quantiles(summaries: DataFrame) -> DataFrame:
    """Merge any set of ``daily_move_summaries`` and estimate price move quantiles per series."""
    merged = summaries.groupBy("series_id").agg(
        F.sum("n_moves").alias("n_moves"),
        F.max("max_move").alias("max_move"),
        kll_merge_agg_double("sketch", MOVE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(probability))
        for name, probability in MOVE_QUANTILES.items()
    }
    return merged.withColumns(quantiles).drop("sketch")


def series_coverage(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observations, per month and overall (``all``).

    A theta sketch depends only on the set of values, so duplicates and row order don't affect it.
    """
    key_hashes = {
        "n_series": xxhash64("series_id"),
        "n_observations": xxhash64("series_id", "obs_date"),
    }
    monthly = (
        records.where(col("obs_date").isNotNull() & is_finite("obs_value"))
        .groupBy(month_start("obs_date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    estimates = (
        theta_sketch_estimate(theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(name)
        for name in key_hashes
    )
    return _label_periods(
        monthly.rollup("month").agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def _label_periods(rolled_up: DataFrame) -> DataFrame:
    period_name = coalesce(date_format("month", "yyyy-MM"), lit("all"))
    return rolled_up.select(period_name.alias("period_name"), "*").drop("month")
