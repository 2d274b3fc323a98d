"""Change-point detection for the mean of the 2s10s spread, using binary segmentation."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.curve import with_spreads
from curvewright.operators.grouped import Columns, apply_per_market

SEGMENT_SCHEMA = "start_date date, end_date date, n_rows bigint, mean_spread double"


def segment_spreads(
    panel: DataFrame, min_rows: int = 60, min_shift_bps: float = 25
) -> DataFrame:
    """Split each market's spread series into segments with a stable mean.

    Segments are split recursively at the point that explains the most variance, provided both sides
    have at least ``min_rows`` rows and their means differ by more than ``min_shift_bps``.
    """

    def segment_market(dates: np.ndarray, spreads: np.ndarray) -> Columns:
        starts, ends = np.array(
            sorted(_binary_segmentation(spreads, min_rows, min_shift_bps))
        ).T
        return {
            "start_date": dates[starts],
            "end_date": dates[ends - 1],
            "n_rows": ends - starts,
            "mean_spread": np.add.reduceat(spreads, starts) / (ends - starts),
        }

    spreads_df = with_spreads(panel).where(col("spread_2s10s").isNotNull())
    return apply_per_market(
        spreads_df, ["obs_date", "spread_2s10s"], segment_market, SEGMENT_SCHEMA
    )


def _binary_segmentation(
    values: np.ndarray, min_rows: int, min_shift: float
) -> Iterator[tuple[int, int]]:
    pending = [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], min_rows, min_shift)
        if split is None:
            yield start, end
        else:
            pending += [(start, start + split), (start + split, end)]


def _find_best_split(values: np.ndarray, min_rows: int, min_shift: float) -> int | None:
    n_left = np.arange(min_rows, len(values) - min_rows + 1)
    if not len(n_left):
        return None
    n_right = len(values) - n_left
    centred = values - values.mean()
    left_sum = np.cumsum(centred)[n_left - 1]
    right_sum = centred.sum() - left_sum
    sse = np.maximum(
        centred @ centred - left_sum**2 / n_left - right_sum**2 / n_right, 0
    )
    # Break ties within floating-point tolerance by choosing the earliest split.
    split = int(n_left[np.argmax(sse <= sse.min() * (1 + FLOAT_TOLERANCE))])
    return (
        split
        if abs(values[:split].mean() - values[split:].mean()) > min_shift
        else None
    )
