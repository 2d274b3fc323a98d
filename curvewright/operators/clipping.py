"""Sigma clipping: strip outliers again and again, so that large ones can't mask smaller ones.

Prices sit on a tick grid, so a series is first reduced to its distinct prices with their counts.
Each pass is then a distributed aggregation of the series that the pass before has changed. No
series is ever brought together, and all are treated alike, whatever their size.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, max_by, sqrt, var_pop, when

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.quality import OUTLIER_RULE
from curvewright.operators.quotes import clean_quotes, priced
from curvewright.session import broadcast_if_small, checkpoint


def clip_outliers(quotes: DataFrame) -> DataFrame:
    """Per series: how many passes removed how many prices, and the mean and deviation left.

    A pass removes every price strictly more than four deviations from the mean of those that
    remain. A price on that edge stays, whichever way the sums happen to be rounded.
    """
    levels = checkpoint(
        clean_quotes(priced(quotes)).distinct().groupBy("series_id", "price").count()
    )
    passes = [checkpoint(_weighted_moments(levels, n_rounds=0))]
    while not (clipped := passes[-1].where(_has_outliers())).isEmpty():
        bounds = broadcast_if_small(clipped.select("series_id", "mean", "std"))
        kept = levels.join(bounds, "series_id").where(~_is_outlier("price"))
        levels = checkpoint(kept.select(*levels.columns))
        passes.append(checkpoint(_weighted_moments(levels, n_rounds=len(passes))))
    return (
        reduce(DataFrame.unionByName, passes)
        .groupBy("series_id")
        .agg(
            F.max("n").alias("n_values"),
            F.max("n_rounds").alias("n_rounds"),
            (F.max("n") - F.min("n")).alias("n_removed"),
            max_by("mean", "n_rounds").alias("clean_mean"),
            max_by("std", "n_rounds").alias("clean_std"),
        )
    )


def _is_outlier(price: str) -> Column:
    limit = OUTLIER_RULE.deviations * (1 + FLOAT_TOLERANCE) * col("std")
    return F.abs(col(price) - col("mean")) > limit


def _has_outliers() -> Column:
    can_clip = (col("n") >= OUTLIER_RULE.min_values) & (col("std") > 0)
    return can_clip & (_is_outlier("lowest") | _is_outlier("highest"))


def _weighted_moments(levels: DataFrame, n_rounds: int) -> DataFrame:
    """The built-in variance takes no weights, so it runs per count and the results are pooled."""
    parts = levels.groupBy("series_id", "count").agg(
        F.sum("count").alias("size"),
        avg("price").alias("centre"),
        var_pop("price").alias("variance"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    size = col("size")
    centre = col("centre")
    series = Window.partitionBy("series_id")
    mean = F.sum(size * centre).over(series) / F.sum(size).over(series)
    n = F.sum(size)
    squares = F.sum(size * (col("variance") + (centre - col("mean")) ** 2))
    varies = F.min("lowest") < F.max("highest")
    return (
        parts.withColumn("mean", mean)
        .groupBy("series_id")
        .agg(
            lit(n_rounds).alias("n_rounds"),
            n.alias("n"),
            F.max("mean").alias("mean"),
            when(varies, sqrt(squares / (n - 1))).when(n > 1, 0.0).alias("std"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
