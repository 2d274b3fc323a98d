"""Prune candidate market pairs using compact sketches, so that fewer full histories are shuffled.

A sketch stores a market's returns in half precision plus a bitmap of its days, at a fifth of the
size of a daily history. Two sketches give guaranteed bounds on the correlation over their common
days. Sketches are compared in wide tiles, and each history is then sent only to tiles where it has
a candidate pair. Pruning never changes the result: pairs with inconclusive bounds are kept.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, desc, lit, row_number
from pyspark.sql.pandas.types import from_arrow_type

from curvewright.functions.numeric import FLOAT_TOLERANCE
from curvewright.operators.grouped import Columns
from curvewright.operators.tiles import Tile, compare_in_tiles
from curvewright.session import checkpoint

SKETCH = pa.struct(
    {
        "first_day": pa.int32(),
        "days": pa.binary(),
        "unit": pa.float64(),
        "values": pa.binary(),
    }
)

# Number of history parts covered by one sketch part. Each sketch part is compared block by block.
WIDENING = 4
SKETCHES_PER_BLOCK = 512

# The relative rounding errors of half and single precision.
HALF_ERROR, SINGLE_ERROR = 2.0**-11, 2.0**-24

# Returns are scaled up to LARGEST_VALUE. Below SMALLEST_VALUE, the absolute error bound is constant.
LARGEST_VALUE, SMALLEST_VALUE = 2.0**15, 2.0**-14

# The bounds use twice the first-order error, which covers the total error up to this margin.
MAX_MARGIN = 0.25


class SketchBlock(NamedTuple):
    """Decoded sketches as market-by-day matrices (0 if missing) and each market's ``noise`` variance."""

    present: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    noise: np.ndarray

    @classmethod
    def of(cls, sketches: Sequence[dict], days: np.ndarray) -> Self:
        """Align ``sketch`` results to ``days``, which must be ascending and include all their days."""
        present, values = np.zeros((2, len(sketches), len(days)), np.float32)
        for row, market_sketch in enumerate(sketches):
            columns = np.searchsorted(days, _decode_days(market_sketch))
            present[row, columns] = 1
            values[row, columns] = np.frombuffer(market_sketch["values"], np.float16)
        noise = np.square(
            [FLOAT_TOLERANCE / market_sketch["unit"] for market_sketch in sketches]
        ).astype(np.float32)
        return cls(present, values, values * values, noise)


def meetings_above(
    members: DataFrame, keys: Sequence[str], min_correlation: float, min_dates: int
) -> DataFrame:
    """A ``CandidateFilter`` that keeps every pair with a return correlation >= ``min_correlation``."""
    sketches = _build_sketches(members, keys).withColumn(
        "floor", lit(float(min_correlation))
    )
    return _candidate_parts(sketches, keys, min_dates)


def meetings_of_best(
    members: DataFrame, keys: Sequence[str], count: int, min_dates: int
) -> DataFrame:
    """A ``CandidateFilter`` that keeps each market's ``count`` most correlated peers, including ties."""

    def select_top_lower_bounds(tile: Tile) -> Columns:
        k = int(np.clip(count, 1, len(tile.members)))
        top_bounds = np.full((len(tile.members), k), -np.inf, np.float32)
        for rows, _, lower, _ in _bounds_by_block(tile, min_dates):
            top_bounds[rows] = np.partition(np.hstack([top_bounds[rows], lower]), -k)[
                :, -k:
            ]
        has_bound = np.isfinite(top_bounds)
        return {
            "market_id": tile.market_ids[np.nonzero(has_bound)[0]],
            "floor": top_bounds[has_bound],
        }

    sketches = _build_sketches(members, keys)
    schema = "market_id bigint, floor double"
    rank_window = Window.partitionBy("market_id").orderBy(desc("floor"))
    thresholds = (
        compare_in_tiles(
            sketches, keys, select_top_lower_bounds, schema, widening=WIDENING
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") == count)
        .drop("rank")
    )
    with_thresholds = sketches.join(
        checkpoint(thresholds).hint("merge"), "market_id", "left"
    )
    return _candidate_parts(with_thresholds.fillna(-np.inf, "floor"), keys, min_dates)


def sketch(days: np.ndarray, returns: np.ndarray) -> dict:
    """Build a ``SKETCH`` from a market's finite returns on distinct days, given in any order.

    Returns are centred on their median so that a constant drift does not reduce precision.
    """
    centred = (returns - np.median(returns))[np.argsort(days)]
    scale = np.abs(centred).max() / LARGEST_VALUE or 1.0
    return {
        "first_day": days.min(),
        "days": np.packbits(np.bincount(days - days.min())).tobytes(),
        "unit": scale,
        "values": (centred / scale).astype(np.float16).tobytes(),
    }


def correlation_bounds(
    x: SketchBlock, y: SketchBlock, min_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on Pearson's r for each pair of markets from ``x`` and ``y``.

    Rounding and summation errors are a fraction of the sum of squares. Centring can't increase
    them, so r changes by at most that fraction times the ratio of raw to centred sums of squares.

    The lower bound is -inf if r may be undefined. The upper bound is NaN if r must be undefined.
    """
    n = x.present @ y.present.T
    sum_x = x.values @ y.present.T
    sum_y = x.present @ y.values.T
    side_stats = (
        (sum_x, x.squares @ y.present.T, x.noise[:, None]),
        (sum_y, x.present @ y.squares.T, y.noise),
    )
    ratios = np.zeros_like(n)
    may_vary = n >= min_dates
    must_vary = n >= min_dates
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        estimate = x.values @ y.values.T - sum_x * sum_y / n
        for total, sum_squares, noise in side_stats:
            centred_squares, noise_floor = (
                np.maximum(sum_squares - total**2 / n, 0),
                (n - 1) * noise,
            )
            estimate /= np.sqrt(centred_squares)
            ratios += (sum_squares + n * SMALLEST_VALUE**2) / centred_squares
            may_vary &= (
                2 * (sum_squares + n * (2 * HALF_ERROR * SMALLEST_VALUE) ** 2)
                >= noise_floor
            )
            must_vary &= centred_squares >= 2 * noise_floor
        margin = 2 * (HALF_ERROR + 3 * SINGLE_ERROR * n) * ratios
        is_tight = margin < MAX_MARGIN
        lower = np.where(is_tight & must_vary, estimate - margin, -np.inf)
        upper = np.where(is_tight, estimate + margin, np.inf)
    return lower, np.where(may_vary, upper, np.nan)


def _decode_days(one: dict) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(one["days"], np.uint8))
    return one["first_day"] + np.flatnonzero(bits.view(bool))


def _build_sketches(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    @arrow_udf(from_arrow_type(SKETCH))
    def sketch_batch(days: pa.Array, returns: pa.Array) -> pa.Array:
        sketches = (
            sketch(d.values.to_numpy(), r.values.to_numpy())
            for d, r in zip(days, returns)
        )
        return pa.array(sketches, SKETCH)

    sketch_column = sketch_batch("history.day", "history.return_daily").alias("sketch")
    return checkpoint(members.select(*keys, "market_id", "part", sketch_column))


def _candidate_parts(
    sketches: DataFrame, keys: Sequence[str], min_dates: int
) -> DataFrame:
    """For each market, return the parts with a peer whose correlation may reach either's ``floor``."""

    def find_candidates(tile: Tile) -> Columns:
        thresholds = tile.members["floor"].to_numpy()
        parts, part_indices = np.unique(
            tile.members["part"].to_numpy(), return_inverse=True
        )
        is_candidate = np.zeros((len(thresholds), len(parts)), bool)
        for rows, columns, _, upper in _bounds_by_block(tile, min_dates):
            row, column = np.nonzero(
                (upper >= thresholds[rows, None]) | (upper >= thresholds[columns])
            )
            is_candidate[rows[row], part_indices[columns[column]]] = True
        market, part = np.nonzero(is_candidate)
        return {"market_id": tile.market_ids[market], "part": parts[part]}

    schema = "market_id bigint, part bigint"
    return compare_in_tiles(sketches, keys, find_candidates, schema, widening=WIDENING)


def _bounds_by_block(tile: Tile, min_dates: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(rows, columns, lower, upper)`` per block. Each pair appears once in each direction."""
    sketches = tile.members["sketch"].to_pylist()
    days = np.sort(pa.chunked_array(map(_decode_days, sketches), pa.int32()).unique())

    def iter_blocks(side: np.ndarray) -> Iterator[tuple[np.ndarray, SketchBlock]]:
        for indices in np.split(
            side, range(SKETCHES_PER_BLOCK, len(side), SKETCHES_PER_BLOCK)
        ):
            yield indices, SketchBlock.of([sketches[i] for i in indices], days)

    right_blocks = list(iter_blocks(tile.right))
    for block_index, (rows, x) in enumerate(
        right_blocks if tile.is_diagonal else iter_blocks(tile.left)
    ):
        for columns, y in right_blocks[block_index if tile.is_diagonal else 0 :]:
            lower, upper = correlation_bounds(x, y, min_dates)
            if x is y:
                np.fill_diagonal(lower, -np.inf)
                np.fill_diagonal(upper, np.nan)
            else:
                yield columns, rows, lower.T, upper.T
            yield rows, columns, lower, upper
