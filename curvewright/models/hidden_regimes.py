"""A two-state hidden Markov model of calm and stressed exchange rate regimes."""

import numpy as np
from pyspark.sql import DataFrame

from curvewright.functions.numeric import ANNUALISED_PERCENT_FACTOR
from curvewright.operators.fx import daily_returns
from curvewright.operators.grouped import Columns, apply_per_market

MIN_RETURNS = 250
EM_ITERATIONS = 20

# Variances are multiples of the market's mean squared return, ordered (calm, stressed).
INITIAL_VARIANCES = (0.5, 2.0)
VARIANCE_FLOOR = 0.01
INITIAL_TRANSITIONS = ((0.95, 0.05), (0.05, 0.95))

FIT_SCHEMA = (
    "obs_date date, stress_probability double, calm_vol double, stressed_vol double"
)


def fit_hidden_regimes(panel: DataFrame) -> DataFrame:
    """Return daily stress probabilities, smoothed over the full history, and state volatilities.

    Returns are modelled as zero-mean normal in both states. The fit runs 20 Baum-Welch iterations
    from fixed initial values, so it is deterministic. Markets with fewer than 250 returns or a
    constant exchange rate are omitted.
    """
    return apply_per_market(
        daily_returns(panel), ["obs_date", "return_daily"], _fit, FIT_SCHEMA
    )


def _fit(dates: np.ndarray, returns: np.ndarray) -> Columns | None:
    mean_square = np.mean(returns**2)
    if len(returns) < MIN_RETURNS or mean_square == 0:
        return None
    squared_returns = returns**2 / mean_square
    variances = np.array(INITIAL_VARIANCES)
    transitions = np.array(INITIAL_TRANSITIONS)
    for _ in range(EM_ITERATIONS):
        posteriors, transition_counts = _forward_backward(
            squared_returns, variances, transitions
        )
        occupancy = posteriors.sum(axis=1)
        outgoing_counts = transition_counts.sum(axis=1, keepdims=True)
        # States with zero occupancy keep their current parameters.
        np.divide(
            posteriors @ squared_returns, occupancy, out=variances, where=occupancy > 0
        )
        np.divide(
            transition_counts,
            outgoing_counts,
            out=transitions,
            where=outgoing_counts > 0,
        )
        variances = np.maximum(variances, VARIANCE_FLOOR)
    posteriors, _ = _forward_backward(squared_returns, variances, transitions)
    calm_vol, stressed_vol = ANNUALISED_PERCENT_FACTOR * np.sqrt(
        variances * mean_square
    )
    return {
        "obs_date": dates,
        "stress_probability": posteriors[1],
        "calm_vol": calm_vol,
        "stressed_vol": stressed_vol,
    }


def _forward_backward(
    squared_returns: np.ndarray, variances: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily posterior state probabilities and the expected transition counts."""
    log_density = -0.5 * (
        np.log(variances)[:, None] + squared_returns / variances[:, None]
    )
    density = np.exp(log_density - log_density.max(axis=0))
    # weights[i, j, t] is the weight of transition i -> j on day t. Day 0 uses a uniform prior.
    weights = transitions[:, :, None] * density
    weights[:, :, 0] = density[:, 0] / 2
    forward = _prefix_products(weights)[0]
    backward = np.ones_like(forward)
    backward[:, -2::-1] = _prefix_products(weights[:, :, :0:-1].swapaxes(0, 1)).sum(
        axis=0
    )
    posteriors = forward * backward
    pair_posteriors = forward[:, None, :-1] * weights[:, :, 1:] * backward[:, 1:]
    return posteriors / posteriors.sum(axis=0), (
        pair_posteriors / pair_posteriors.sum(axis=(0, 1))
    ).sum(axis=2)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute cumulative matrix products, up to a scale factor, using a doubling prefix scan."""
    products = matrices.copy()
    span = 1
    while span < products.shape[2]:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products
