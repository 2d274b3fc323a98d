"""Nelson-Siegel (1987) yield curve fitting, with one decay parameter per market.

Fitting three betas to four yields leaves a residual along a single direction, which depends only on
the decay ``tau``. A market's residual sum of squares is therefore a quadratic form in the
cross-product sums of its yields. Spark aggregates those sums, which are sufficient to estimate
``tau``, and each day's betas are then computed as dot products.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pandas_udf

from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import PANEL_KEY, TENORS, YIELDS

MIN_TAU, MAX_TAU = 1.0, 10.0
COARSE_STEP = 0.01
REFINEMENT_STEPS = 22

# Coefficient names in solver matrix row order; the last row gives the residual norm, up to sign.
COEFFICIENTS = ("beta0", "beta1", "beta2", "residual")


def fit_nelson_siegel(panel: DataFrame) -> DataFrame:
    """Return ``tau``, the three betas and the ``rmse`` for each row that has all four yields."""
    complete_df = panel.dropna(subset=list(YIELDS))
    base_yield, longer_yields = YIELDS[0], YIELDS[1:]
    # The level beta absorbs any parallel shift, so only spreads over the shortest tenor matter.
    spreads = [col(name) - col(base_yield) for name in longer_yields]
    sums = array(*(F.sum(a * b) for a, b in product(spreads, repeat=2)))
    decay_udf = pandas_udf(_choose_decay, "tau double, solver array<double>")
    sums_df = BY_MARKET.colocate(
        complete_df.groupBy("market_id").agg(sums.alias("sums"))
    )
    fitted_df = complete_df.join(
        sums_df.select("market_id", decay_udf("sums").alias("fit")), "market_id"
    )
    weights = col("fit.solver")
    coefficients = {
        name: sum(
            weights[row * len(spreads) + column] * spread
            for column, spread in enumerate(spreads)
        )
        for row, name in enumerate(COEFFICIENTS)
    }
    return fitted_df.select(
        *PANEL_KEY,
        "fit.tau",
        (coefficients["beta0"] + col(base_yield)).alias("beta0"),
        coefficients["beta1"].alias("beta1"),
        coefficients["beta2"].alias("beta2"),
        (F.abs(coefficients["residual"]) / len(YIELDS) ** 0.5).alias("rmse"),
    )


def _choose_decay(sums: pd.Series) -> pd.DataFrame:
    """Grid-search the full range of ``tau``, then refine the best value by step halving."""
    sums = np.stack(sums.to_numpy())
    grid = np.arange(MIN_TAU, MAX_TAU + COARSE_STEP / 2, COARSE_STEP).clip(max=MAX_TAU)
    tau = grid[np.argmin(sums @ _residual_weights(grid).T, axis=1)]
    for step in COARSE_STEP / 2 ** np.arange(1, REFINEMENT_STEPS + 1):
        candidates = (tau[:, None] + [0, -step, step]).clip(MIN_TAU, MAX_TAU)
        errors = np.einsum("mk,mck->mc", sums, _residual_weights(candidates))
        tau = candidates[np.arange(len(tau)), errors.argmin(axis=1)]
    basis = np.concatenate(
        [_loadings(tau), _residual_direction(tau)[..., None]], axis=-1
    )
    solvers = np.linalg.inv(basis)[:, :, 1:]
    return pd.DataFrame({"tau": tau, "solver": list(solvers.reshape(len(tau), -1))})


def _loadings(tau: np.ndarray) -> np.ndarray:
    """Return the level, slope and curvature loadings at the benchmark tenors for each ``tau``."""
    scaled_tenors = np.array(list(TENORS.values())) / tau[..., None]
    slope = -np.expm1(-scaled_tenors) / scaled_tenors
    return np.stack(
        [np.ones_like(slope), slope, slope - np.exp(-scaled_tenors)], axis=-1
    )


def _residual_direction(tau: np.ndarray) -> np.ndarray:
    """Return the unit vector orthogonal to all three loadings."""
    return np.linalg.qr(_loadings(tau), mode="complete").Q[..., -1]


def _residual_weights(tau: np.ndarray) -> np.ndarray:
    """Return the weights that map a market's cross-product sums to its residual sum of squares."""
    direction = _residual_direction(tau)[..., 1:]
    return (direction[..., :, None] * direction[..., None, :]).reshape(*tau.shape, -1)
