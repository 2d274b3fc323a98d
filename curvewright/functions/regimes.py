"""Regime labels for the slope of the yield curve and for volatility."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from curvewright.functions.numeric import FLOAT_TOLERANCE, ColumnOrName, as_column

# Curve regimes in ascending order of 2s10s spread, and their bin edges in basis points.
CURVE_REGIMES = ("deeply_inverted", "inverted", "flat", "normal", "steep")
CURVE_EDGES = (-25, 0, 50, 100)

# Volatility regimes in ascending order, and the quantiles that separate them.
VOL_REGIMES = ("low", "moderate", "elevated", "high")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

STRESSED_CURVE_REGIMES = ("deeply_inverted", "inverted")
STRESSED_VOL_REGIMES = ("elevated", "high")


def label_bins(
    value: ColumnOrName, edges: Sequence[Column | float], labels: Sequence[str]
) -> Column:
    """Label a value using ascending, right-inclusive bins.

    Nulls are preserved. If edges coincide, the lowest matching label is used.
    """
    value = as_column(value)
    label = when(value.isNull(), lit(None).cast("string"))
    for edge, name in zip(edges, labels[:-1], strict=True):
        label = label.when(value <= edge, name)
    return label.otherwise(labels[-1])


def curve_regime(spread: ColumnOrName) -> Column:
    """Classify a 2s10s spread given in basis points. A spread of exactly zero is ``inverted``."""
    return label_bins(spread, CURVE_EDGES, CURVE_REGIMES)


def vol_regime(volatility: ColumnOrName) -> Column:
    """Classify volatility using the row's ``q25``, ``q50`` and ``q75`` columns.

    A small tolerance is added to each edge so floating-point error does not change the regime.
    """
    return label_bins(
        volatility, [col(edge) + FLOAT_TOLERANCE for edge in QUARTILES], VOL_REGIMES
    )


def quartile_columns(quartiles: ColumnOrName) -> dict[str, Column]:
    """Split an array of the three quartiles into ``q25``, ``q50`` and ``q75``."""
    return {name: as_column(quartiles)[index] for index, name in enumerate(QUARTILES)}
