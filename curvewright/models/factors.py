"""Level, slope and curvature: the principal components of a market's daily yield changes."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_samp,
    expr,
    greatest,
    pandas_udf,
    posexplode,
    when,
)

from curvewright.functions.numeric import finite_or_null
from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import TENORS, YIELDS

MIN_TOTAL_VARIANCE = 1e-12

# Markets with a change above HUGE_CHANGE are scaled by SHRINKING to avoid overflow when squaring.
HUGE_CHANGE, SHRINKING = 2.0**400, 2.0**-600


def curve_factors(panel: DataFrame, min_changes: int = 60) -> DataFrame:
    """Return four principal components per market, by descending variance, with yield loadings.

    Spark aggregates the covariances, so only ten values per market are sent to Python. Each factor's
    sign is chosen to make its largest loading positive. Variances that overflow a double are null.
    """
    lagged_df = panel.withColumns(
        {f"{name}_before": BY_MARKET.lag(name) for name in YIELDS}
    )
    complete_df = lagged_df.dropna(
        subset=[*YIELDS, *(f"{name}_before" for name in YIELDS)]
    )
    max_change = greatest(*(expr(f"abs({name} - {name}_before)") for name in YIELDS))
    scale = when(
        F.max(max_change).over(BY_MARKET.whole) > HUGE_CHANGE, SHRINKING
    ).otherwise(1)
    changes_df = complete_df.withColumn("scale", scale).withColumns(
        {name: expr(f"{name} * scale - {name}_before * scale") for name in YIELDS}
    )
    upper_triangle = (
        covar_samp(a, b) for a, b in combinations_with_replacement(YIELDS, 2)
    )
    covariances_df = (
        changes_df.groupBy("market_id", "scale")
        .agg(
            count("*").alias("n_changes"),
            sum(covar_samp(name, name) for name in YIELDS).alias("total_variance"),
            array(*upper_triangle).alias("covariances"),
        )
        .where(col("n_changes") >= min_changes)
        .where(_unscale_variance(col("total_variance")) > MIN_TOTAL_VARIANCE)
    )
    decompose_udf = pandas_udf(_eigendecompose, "array<array<double>>")
    ranked_factors = posexplode(decompose_udf("covariances")).alias("rank", "factor")
    factor = col("factor")
    return covariances_df.select("*", ranked_factors).select(
        "market_id",
        (col("rank") + 1).alias("factor_no"),
        "n_changes",
        finite_or_null(_unscale_variance(factor[0])).alias("factor_variance"),
        (factor[0] / col("total_variance")).alias("variance_share"),
        *(
            factor[i].alias(f"loading_{years}y")
            for i, years in enumerate(TENORS.values(), start=1)
        ),
    )


def _unscale_variance(variance: Column) -> Column:
    return variance / col("scale") / col("scale")


def _eigendecompose(upper_triangles: pd.Series) -> pd.Series:
    """Return ``[eigenvalue, *eigenvector]`` for each market and factor."""
    n_yields = len(YIELDS)
    matrices = np.zeros((len(upper_triangles), n_yields, n_yields))
    matrices[:, *np.triu_indices(n_yields)] = np.stack(upper_triangles.to_numpy())
    eigvals, eigvecs = np.linalg.eigh(matrices, UPLO="U")
    top_loadings = np.take_along_axis(
        eigvecs, np.abs(eigvecs).argmax(axis=1, keepdims=True), axis=1
    )
    eigenpairs = np.concatenate(
        [eigvals.clip(min=0)[:, None], eigvecs * np.sign(top_loadings)], axis=1
    )
    return pd.Series(eigenpairs.swapaxes(1, 2)[:, ::-1].tolist())
