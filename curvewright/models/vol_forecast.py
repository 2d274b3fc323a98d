"""Walk-forward forecast of the next 20 days' volatility from trailing 20- and 60-day volatility.

Least squares needs only sums of cross products. Spark aggregates them per calendar year in one
pass, and each year's model is fitted from the cumulative sums of the preceding years.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expm1,
    isnotnull,
    lit,
    log1p,
    map_from_arrays,
    try_element_at,
)

from curvewright.functions.numeric import clamp
from curvewright.operators.fx import VOL_WINDOWS, with_returns, with_volatility
from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import PANEL_KEY
from curvewright.session import checkpoint

HORIZON = VOL_WINDOWS["vol_20d"]

# Prevents overflow when an extreme prediction is converted back from log scale.
MAX_LOG_VOLATILITY = 700.0


def forecast_volatility(panel: DataFrame, min_training_rows: int = 100) -> DataFrame:
    """Return ``forecast_vol`` and realised ``future_vol`` for rows with both trailing volatilities.

    One model per year is fitted across all markets on ln(1 + volatility), using only outcomes known
    before the start of that year. Years with insufficient training data are omitted.
    """
    examples = checkpoint(
        with_volatility(with_returns(panel))
        .select(
            *PANEL_KEY,
            *VOL_WINDOWS,
            BY_MARKET.lead("vol_20d", HORIZON).alias("future_vol"),
            F.year(BY_MARKET.lead("obs_date", HORIZON)).alias("known_in"),
        )
        .dropna(subset=list(VOL_WINDOWS))
    )
    models = _fit_yearly_models(examples, min_training_rows)
    weights_by_year = map_from_arrays(lit(list(models)), lit(list(models.values())))
    weights = try_element_at(
        weights_by_year.cast("map<int, array<double>>"), F.year("obs_date")
    )
    terms = [lit(1.0), *(log1p(name) for name in VOL_WINDOWS)]
    predicted = sum(term * col("weights")[index] for index, term in enumerate(terms))
    clamped = clamp(predicted, 0.0, MAX_LOG_VOLATILITY)
    return (
        examples.withColumn("weights", weights)
        .where(isnotnull("weights"))
        .select(
            *PANEL_KEY, *VOL_WINDOWS, "future_vol", expm1(clamped).alias("forecast_vol")
        )
    )


def _fit_yearly_models(
    examples: DataFrame, min_training_rows: int
) -> dict[int, list[float]]:
    """Fit an intercept and two slopes per year, collecting one row per year to the driver."""
    terms = [lit(1.0), *(log1p(name) for name in (*VOL_WINDOWS, "future_vol"))]
    yearly_sums = dict(
        examples.where(col("future_vol").isNotNull())
        .groupBy("known_in")
        .agg(array(*(F.sum(a * b) for a, b in product(terms, repeat=2))))
        .collect()
    )
    if not yearly_sums:
        return {}
    last_year = examples.agg(F.max(F.year("obs_date"))).first()[0]
    totals = np.zeros((len(terms), len(terms)))
    models = {}
    for year in range(min(yearly_sums), last_year):
        if year in yearly_sums:
            totals += np.reshape(yearly_sums[year], totals.shape)
        if totals[0, 0] >= min_training_rows:
            weights = np.linalg.lstsq(totals[:-1, :-1], totals[:-1, -1], rcond=1e-13)[0]
            models[year + 1] = weights.tolist()
    return models
