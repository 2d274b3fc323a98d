"""Arithmetic on market data. Undefined results return null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    log,
    nanvl,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

ColumnOrName = Column | str

TRADING_DAYS = 252

# Converts the standard deviation of daily returns to annualised volatility in percent.
ANNUALISED_PERCENT_FACTOR = math.sqrt(TRADING_DAYS) * 100

# Differences below this are floating-point error rather than market moves.
FLOAT_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Plain comparisons allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def power_of_two_scale(max_value: float | None, bits: int) -> float:
    """Return a power of two, at most 1, that scales ``max_value`` losslessly below ``2**bits``."""
    return math.ldexp(1, min(bits - math.frexp(max_value or 0)[1], 0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null for a zero denominator or a NaN caused by overflow."""
    return nanvl(try_divide(numerator, denominator), lit(None))


def spread_bps(rate: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the spread of ``rate`` over ``base`` in basis points. Both inputs are in percent."""
    return (as_column(rate) - as_column(base)) * 100


def spread_2s10s() -> Column:
    """Return ``yield_10y`` minus ``yield_2y``, in basis points."""
    return spread_bps("yield_10y", "yield_2y")


def log_return(price: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``log(price / base)``, or null unless the ratio is finite and positive."""
    return log(finite_or_null(try_divide(price, base)))


def zscore(
    value: ColumnOrName, stats: ColumnOrName, min_deviation: float = 0.0
) -> Column:
    """Compute the z-score of a value from ``stats.mean`` and ``stats.std``."""
    stats = as_column(stats)
    score = ratio(as_column(value) - stats["mean"], stats["std"])
    return when(stats["std"] >= min_deviation, score) if min_deviation else score


def pair_moments(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate non-null pairs to their count ``n`` and centred sums ``xx``, ``yy`` and ``xy``."""
    return struct(
        regr_count(y, x).alias("n"),
        regr_sxx(y, x).alias("xx"),
        regr_syy(y, x).alias("yy"),
        regr_sxy(y, x).alias("xy"),
    )


def correlation(moments: ColumnOrName, min_pairs: int) -> Column:
    """Compute Pearson correlation from pair moments; null for too few pairs or zero variance.

    The built-in ``corr`` fails the job if either series is constant, as pegged rates often are.
    """
    moments = as_column(moments)
    n = moments["n"]
    xx = moments["xx"]
    yy = moments["yy"]
    has_variance = least(xx, yy) >= (n - 1) * FLOAT_TOLERANCE**2
    return when((n >= min_pairs) & has_variance, ratio(moments["xy"], sqrt(xx * yy)))
