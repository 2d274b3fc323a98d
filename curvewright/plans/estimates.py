"""Approximate jobs that accept a small, bounded error in exchange for speed."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import sketches
from curvewright.operators.similarity import correlated_markets
from curvewright.plans.inputs import read_histories
from curvewright.session import make_unique_path
from curvewright.sources.tables import read_table


def approx_vol_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of 20-day volatility pooled over all markets, by month and overall."""
    return sketches.pooled_vol_quartiles(read_histories(spark, data_dir))


def approx_move_quantiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write daily summaries of each series' moves, and estimate tail quantiles from them alone.

    Each run writes a new ``daily_move_summaries-<time>`` directory.
    """
    path = make_unique_path(spark, "daily_move_summaries", output_dir)
    summaries = sketches.daily_move_summaries(read_table(spark, data_dir, "quotes"))
    summaries.write.parquet(path)
    return sketches.move_quantiles(
        spark.read.schema(sketches.MOVE_SUMMARY_SCHEMA).parquet(path)
    )


def approx_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and observation counts in the record log, by month and overall."""
    return sketches.series_coverage(read_table(spark, data_dir, "observations"))


def approx_correlated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market pairs with highly correlated exchange-rate moves, regardless of peer group."""
    return correlated_markets(read_histories(spark, data_dir))
