"""Augmented Dickey-Fuller tests of series that are too long for one task.

A least-squares problem is fully described by its triangular QR factor, and factorising two stacked
factors gives the factor of all their rows (TSQR; Demmel et al., 2012). Each block of a series is
therefore reduced to a factor, and adjacent blocks are merged in a tree reduction. A summary also
keeps its first and last few values to build the rows that span a block boundary. The quotes are
shuffled once, and every lag order up to the maximum is fitted from the same summary, without the
precision loss of summing normal equations.
"""

from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curvewright.operators import stationarity
from curvewright.operators.grouped import Columns
from curvewright.operators.long_series import WHOLE, RunningAggregate, BlockedSeries
from curvewright.operators.quotes import QUOTE_ORDER, priced

FIXED_LAG = 5

# Batch size for building and factorising a block's regression rows.
ROWS_PER_STEP = 8192


class SegmentSummary(NamedTuple):
    """Sufficient statistics of ``n`` consecutive values for regressions with up to ``lags`` lags.

    Attributes:
        largest: The maximum absolute value.
        head: The first ``lags + 1`` values, or all if there are fewer.
        tail: The last ``lags + 1`` values, or all if there are fewer.
        factor: The R factor of the rows [1, level minus the first value, lagged changes, change].
    """

    lags: int
    n: int
    largest: float
    head: np.ndarray
    tail: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, lags: int) -> Self:
        """Summarise a possibly empty array of finite values."""
        factor = np.empty((0, lags + 3))
        for start in range(0, len(x) - lags - 1, ROWS_PER_STEP):
            factor = _merge_qr_factors(
                factor,
                _regression_matrix(
                    x[start : start + ROWS_PER_STEP + lags + 1], lags, x[0]
                ),
            )
        return cls(
            lags,
            len(x),
            np.abs(x).max(initial=0),
            x[: lags + 1],
            x[-lags - 1 :],
            factor,
        )

    def then(self, later: Self) -> Self:
        """Merge this summary with ``later``, the summary of the next segment."""
        if not (self.n and later.n):
            return self if self.n else later
        rebased = later.factor.copy()
        rebased[:, 1] += (later.head[0] - self.head[0]) * rebased[:, 0]
        boundary_rows = _regression_matrix(
            np.append(self.tail, later.head), self.lags, self.head[0]
        )
        return self._replace(
            n=self.n + later.n,
            largest=max(self.largest, later.largest),
            head=np.append(self.head, later.head)[: self.lags + 1],
            tail=np.append(self.tail, later.tail)[-self.lags - 1 :],
            factor=_merge_qr_factors(self.factor, boundary_rows, rebased),
        )

    def test(self, lags: int | None = None) -> stationarity.UnitRootTest:
        """Run the ADF test with ``lags`` lags, or select the lag order by AIC if None."""
        return stationarity.run_regressions(self.n, self._centred_factor, lags)

    def _centred_factor(self, lags: int) -> np.ndarray | None:
        """Return the centred factor for ``lags`` lags, or None if it is rank-deficient.

        A lower lag order drops columns and adds early rows, which are built from ``head``.
        """
        columns = [*range(lags + 2), -1]
        factor = _merge_qr_factors(
            self.factor[:, columns], _regression_matrix(self.head, lags, self.head[0])
        )
        norms = np.linalg.norm(factor[:, 1:], axis=0)
        return stationarity.factor_if_full_rank(
            factor[1:, 1:], norms, self.largest, self.n - 1 - lags
        )


def quote_unit_root_tests(quotes: DataFrame, fixed_lag: int = FIXED_LAG) -> DataFrame:
    """Test each series' prices and tick returns, with both AIC-selected lags and ``fixed_lag``.

    Non-finite prices and undefined returns are skipped. Duplicate quotes are counted once.
    """
    if fixed_lag < 0:
        raise ValueError("The number of lags can't be negative.")
    prices = quotes.select("series_id", *QUOTE_ORDER, "price")
    series = BlockedSeries.of(prices, ["series_id"], QUOTE_ORDER, prepare=priced)
    tests = series.fold(n_prices=RunningAggregate(F.sum, lit(1), WHOLE)).reduce(
        partial(_summarise_block, fixed_lag=fixed_lag),
        _merge,
        partial(_test_aic_and_fixed_lag, fixed_lag=fixed_lag),
        f"measure_name string, lag_rule string, {stationarity.TEST_SCHEMA}",
    )
    return tests.withColumn(
        "adf_stationary", col("p_value") < stationarity.SIGNIFICANCE
    )


def _summarise_block(block: pa.Table, fixed_lag: int) -> list[tuple]:
    """Return the segment summaries of a block's prices and returns as plain tuples."""
    prices = block["price"].to_numpy()
    n = block["n_prices"][0].as_py()
    # A series has fewer returns than prices, and no fit has more lags than half its length.
    lags = max(stationarity.largest_lag(n), min(fixed_lag, n // 2))
    return [tuple(SegmentSummary.of(x, lags)) for x in (prices, _log_returns(prices))]


def _merge(earlier: list[tuple], later: list[tuple]) -> list[tuple]:
    prices, returns, later_prices, later_returns = map(
        SegmentSummary._make, [*earlier, *later]
    )
    boundary_return = _log_returns(np.array([prices.tail[-1], later_prices.head[0]]))
    all_returns = reduce(
        SegmentSummary.then,
        [returns, SegmentSummary.of(boundary_return, prices.lags), later_returns],
    )
    return [tuple(prices.then(later_prices)), tuple(all_returns)]


def _test_aic_and_fixed_lag(summary: list[tuple], fixed_lag: int) -> Columns:
    rows = [
        (measure, rule, *segment.test(lags))
        for measure, segment in zip(
            ("level", "return"), map(SegmentSummary._make, summary)
        )
        for rule, lags in (("aic", None), ("fixed", fixed_lag))
    ]
    return dict(
        zip(
            ("measure_name", "lag_rule", *stationarity.UnitRootTest._fields), zip(*rows)
        )
    )


def _log_returns(prices: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        returns = np.log(prices[1:] / prices[:-1])
    return returns[np.isfinite(returns)]


def _regression_matrix(x: np.ndarray, lags: int, origin: float) -> np.ndarray:
    if len(x) < lags + 2:
        return np.empty((0, lags + 3))
    return np.insert(stationarity.regression_rows(x, lags, origin), 0, 1, axis=1)


def _merge_qr_factors(*matrices: np.ndarray) -> np.ndarray:
    return np.linalg.qr(np.vstack(matrices), mode="r")
