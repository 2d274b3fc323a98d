"""Exact, linearly interpolated quantiles of groups of any size.

The built-in ``percentile`` collects a group's distinct values in one task. Here they are counted
and ranked across the cluster, and the values at the target ranks are selected without moving the
group to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    percentile,
    when,
)

from curvewright.operators.blocks import IS_SPLIT
from curvewright.operators.long_series import WHOLE, RunningAggregate, BlockedSeries
from curvewright.session import checkpoint


def cumulative_value_counts(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, for ``quantile`` to aggregate.

    Each row has the value's ``count``, the cumulative count ``through`` and the group's ``total``.
    """
    value_counts = checkpoint(
        rows.where(isnotnull(value)).groupBy(*keys, value).count()
    )
    by_value = BlockedSeries.of(value_counts, keys, [value], has_copies=False)
    return by_value.fold(
        through=RunningAggregate(F.sum, "count"),
        total=RunningAggregate(F.sum, "count", WHOLE),
    ).rows


def quantile(value: str, probability: float) -> Column:
    """Aggregate a group of ``cumulative_value_counts`` to its quantile at ``probability``."""
    rank = f"(total - 1) * {probability!r}D"
    lower, upper = (
        f"min(`{value}`) FILTER (WHERE through > {round_fn}({rank}))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} % 1)")


def with_quantiles(
    blocked: BlockedSeries, name: str, value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Add an array column ``name`` with the quantiles of ``value`` for each row's series.

    A series that fits in a single block is small enough for the built-in ``percentile``.
    """
    keys = list(blocked.series.keys)
    split_series_quantiles = (
        cumulative_value_counts(blocked.where(IS_SPLIT).rows, keys, value)
        .groupBy(*keys)
        .agg(array(*(quantile(value, p) for p in probabilities)).alias(name))
    )
    block_quantiles = percentile(when(~col(IS_SPLIT), col(value)), list(probabilities))
    # Safe to broadcast: split series cannot outnumber split points, which the session config bounds.
    return (
        blocked.rows.withColumn(
            "_of_block", block_quantiles.over(blocked.timeline.whole)
        )
        .join(broadcast(split_series_quantiles), keys, "left")
        .select(*blocked.rows.columns, coalesce(name, "_of_block").alias(name))
    )
