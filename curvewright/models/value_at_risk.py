"""One-day value at risk by historical simulation, with a running backtest."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.fx import daily_returns
from curvewright.operators.grouped import Columns, apply_per_market

WINDOW = 250
CONFIDENCE = 0.99

SCHEMA = (
    "obs_date date, loss double, value_at_risk double, tail_loss double, is_breach boolean, "
    "breach_rate double"
)


def historical_value_at_risk(
    panel: DataFrame, window: int = WINDOW, confidence: float = CONFIDENCE
) -> DataFrame:
    """Estimate and backtest value at risk for each day from the preceding ``window`` losses.

    A loss is a negated log return; days without a return or a full window are skipped.
    ``value_at_risk`` is the exact, interpolated ``confidence`` quantile of the preceding losses,
    and ``tail_loss`` (expected shortfall) is the mean of those at or above it. ``breach_rate`` is
    the cumulative fraction of days whose loss exceeded the estimate, which should be close to
    ``1 - confidence``. There is no look-ahead bias.

    A quantile over a sliding SQL frame would collect and sort the frame for every row, so each
    market's windows are processed as one array instead.
    """
    if window < 1 or not 0 <= confidence <= 1:
        raise ValueError("The window must be positive, and the confidence from 0 to 1.")

    def backtest(dates: np.ndarray, returns: np.ndarray) -> Columns | None:
        if len(returns) <= window:
            return None
        losses = 0.0 - returns
        loss_windows = sliding_window_view(losses[:-1], window)
        thresholds = np.quantile(loss_windows, confidence, axis=1)
        breaches = losses[window:] > thresholds + FLOAT_TOLERANCE
        return {
            "obs_date": dates[window:],
            "loss": losses[window:],
            "value_at_risk": thresholds,
            "tail_loss": loss_windows.mean(
                axis=1, where=loss_windows >= thresholds[:, None] - FLOAT_TOLERANCE
            ),
            "is_breach": breaches,
            "breach_rate": np.cumsum(breaches) / np.arange(1, len(breaches) + 1),
        }

    return apply_per_market(
        daily_returns(panel), ["obs_date", "return_daily"], backtest, SCHEMA
    )
