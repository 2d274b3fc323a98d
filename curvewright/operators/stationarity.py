"""Augmented Dickey-Fuller (ADF) tests with a constant (Said and Dickey, 1984).

Spark groups the history by market, and a single QR factorisation in the task then yields every
candidate regression. Normal equations could be aggregated in SQL, but they lose half the precision
and can't distinguish a pegged rate from a nearly pegged one. For intraday series, see
``long_stationarity``.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from curvewright.functions.numeric import ColumnOrName
from curvewright.operators.grouped import Columns, apply_per_market
from curvewright.operators.timeline import Timeline
from curvewright.schema import SERIES

MIN_VALUES = 31
SIGNIFICANCE = 0.05

# MacKinnon (1994): the range of statistics that the approximation covers, the point where its two
# polynomials meet, and their coefficients in ascending order of degree.
LOWEST_STATISTIC = -18.83
BRANCH_POINT = -1.61
HIGHEST_STATISTIC = 2.74
LOWER_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
UPPER_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

# A column counts as linearly dependent if its residual is at most this fraction of its norm.
DEPENDENCE_TOLERANCE = 1e-10

TEST_SCHEMA = (
    "n_values bigint, used_lag int, n_obs bigint, adf_stat double, p_value double"
)

# Maps a lag order to the R factor of the centred ``regression_rows``, or None if rank-deficient.
Factoriser = Callable[[int], np.ndarray | None]


class UnitRootTest(NamedTuple):
    """The result of an ADF test. Without a valid fit, all fields except ``n_values`` are NaN."""

    n_values: int
    used_lag: float = math.nan
    n_obs: float = math.nan
    adf_stat: float = math.nan
    p_value: float = math.nan


def unit_root_tests(
    panel: DataFrame, column: str, lags: int | None = None
) -> DataFrame:
    """Run an ADF test on each market's non-null ``column``, selecting ``lags`` by AIC if omitted."""
    results = apply_per_market(
        panel, [column], lambda x: unit_root_test(x, lags)._asdict(), TEST_SCHEMA
    )
    return results.withColumn("adf_stationary", col("p_value") < SIGNIFICANCE)


def is_stationary(value: ColumnOrName, timeline: Timeline) -> Column:
    """Flag each row with whether its whole series is stationary, or null if it can't be tested.

    As a window function, this reuses the shuffle and sort of the other measures and needs no join.
    """

    @arrow_udf("double")
    def unit_root_p_value(values: pa.Array) -> float:
        p_value = unit_root_test(values.to_numpy(zero_copy_only=False)).p_value
        return None if math.isnan(p_value) else p_value

    return unit_root_p_value(value).over(timeline.whole) < SIGNIFICANCE


def level_statistics(panel: DataFrame, lags: Sequence[int] = (0, 1, 5)) -> DataFrame:
    """Compute the ADF statistic of every series in levels, for each lag order in ``lags``."""

    def compute_statistics(*columns: np.ndarray) -> Columns:
        rows = []
        for name, column in zip(SERIES, columns):
            x = column[np.isfinite(column)]
            rows += [
                (name, p, max(len(x) - 1 - p, 0), dickey_fuller(x, p)) for p in lags
            ]
        return dict(zip(("series_name", "n_lags", "n_obs", "adf_stat"), zip(*rows)))

    schema = "series_name string, n_lags int, n_obs bigint, adf_stat double"
    return apply_per_market(panel, SERIES, compute_statistics, schema)


def unit_root_test(values: np.ndarray, lags: int | None = None) -> UnitRootTest:
    """Run an ADF test on the finite ``values`` of an in-memory series."""
    x = values[np.isfinite(values)]
    return run_regressions(len(x), partial(_factorise, x), lags)


def dickey_fuller(x: np.ndarray, lags: int) -> float:
    """Return the lagged level's t-statistic; NaN for a short series or a singular or perfect fit."""
    return unit_root_test(x, lags).adf_stat


def run_regressions(n: int, factorise: Factoriser, lags: int | None) -> UnitRootTest:
    """Fit the ADF regression on all usable rows, selecting ``lags`` by AIC if it is None."""
    if n >= MIN_VALUES and lags is None:
        lags = _select_lag_by_aic(n, factorise)
    if n < MIN_VALUES or lags is None:
        return UnitRootTest(n)
    n_obs = n - 1 - lags
    degrees_of_freedom = n_obs - (lags + 2)
    r_factor = factorise(lags) if degrees_of_freedom > 0 else None
    if r_factor is None:
        return UnitRootTest(n)
    level_row = np.linalg.inv(r_factor[:-1, :-1])[0]
    standard_error = (
        abs(r_factor[-1, -1])
        / math.sqrt(degrees_of_freedom)
        * np.linalg.norm(level_row)
    )
    statistic = float(level_row @ r_factor[:-1, -1] / standard_error)
    return UnitRootTest(n, lags, n_obs, statistic, mackinnon_p_value(statistic))


def largest_lag(n: int) -> int:
    """Return the maximum lag order for AIC selection on ``n`` values (Schwert, 1989)."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)


def regression_rows(x: np.ndarray, lags: int, origin: float) -> np.ndarray:
    """Build the regression matrix [lagged level minus ``origin``, lagged differences, difference]."""
    diffs = sliding_window_view(np.diff(x), lags + 1)[:, ::-1]
    return np.column_stack([x[lags:-1] - origin, diffs[:, 1:], diffs[:, 0]])


def factor_if_full_rank(
    r_factor: np.ndarray, column_norms: np.ndarray, max_abs_value: float, n_obs: int
) -> np.ndarray | None:
    """Return the R factor, or None if a column is linearly dependent (a singular or perfect fit)."""
    # Differences of large levels inherit the levels' floating-point error, which isn't signal.
    representation_error = 4 * np.spacing(max_abs_value) * math.sqrt(n_obs)
    tolerance = DEPENDENCE_TOLERANCE * column_norms + representation_error
    return r_factor if (np.abs(np.diag(r_factor)) > tolerance).all() else None


def mackinnon_p_value(statistic: float) -> float:
    """Return MacKinnon's approximate p-value under the null hypothesis of a unit root."""
    if statistic < LOWEST_STATISTIC:
        return 0.0
    if statistic > HIGHEST_STATISTIC:
        return 1.0
    polynomial = LOWER_POLYNOMIAL if statistic <= BRANCH_POINT else UPPER_POLYNOMIAL
    return NormalDist().cdf(
        sum(c * statistic**power for power, c in enumerate(polynomial))
    )


def _select_lag_by_aic(n: int, factorise: Factoriser) -> int | None:
    """Return the lag order with the lowest AIC, comparing all orders on the maximum lag's sample."""
    max_lag = largest_lag(n)
    r_factor = factorise(max_lag)
    if r_factor is None:
        return None
    # The residual sum of squares for p lags comes from R's last column, below its first p + 1 rows.
    rss = np.cumsum(r_factor[:0:-1, -1] ** 2)[::-1]
    return int(np.argmin((n - 1 - max_lag) * np.log(rss) + 2 * np.arange(max_lag + 1)))


def _factorise(x: np.ndarray, lags: int) -> np.ndarray | None:
    """Return the regression's R factor, or None if rank-deficient. Centring replaces the intercept."""
    rows = regression_rows(x, lags, origin=x[lags])
    r_factor = np.linalg.qr(rows - rows.mean(axis=0), mode="r")
    return factor_if_full_rank(
        r_factor, np.linalg.norm(rows, axis=0), np.abs(x).max(), len(rows)
    )
