"""Exact inner-product threshold search, based on L2AP (Anastasiu and Karypis, 2014).

A vector suffix contributes at most its norm times the query norm to a score. The inverted index
therefore omits each vector's longest suffix that cannot reach the threshold on its own. A query
accumulates partial scores over the posting lists, prunes rows whose upper bound is below the
threshold, and computes full scores only for the remaining candidates.

To find the top ``k`` rows in a score range (a *window*), the search starts at a high threshold,
where the index is small, and lowers it until the window is full or exhausted.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np

from curvewright.llm import arrays

# Number of bands the dimensions are split into. Each band's posting lists are accumulated with one
# matrix product, and the pruning bounds are checked between bands.
BANDS = 8

# Threshold decay factor, and the point where decay stops, as a fraction of the median row norm.
LOWERING, LOWEST_SHARE = 0.7, 0.1

# Number of (query, row) partial scores held in memory at a time.
ACCUMULATORS = 1 << 18

# Widen every bound by this fraction of the maximum possible score to absorb rounding in the norms.
ROUNDING_TOLERANCE = 1e-9

# Takes query indices and row indices, and returns a mask of the pairs eligible to match.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Matches(NamedTuple):
    """(query index, row index) pairs and their inner products."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, *parts: Self) -> Self:
        """Concatenate zero or more sets of matches."""
        return cls(*map(np.concatenate, zip([np.empty(0, np.int64)] * 3, *parts)))

    def take(self, selector: np.ndarray) -> Self:
        """Select pairs by boolean mask or index array."""
        return type(self)(*(field[selector] for field in self))


class BandedVectors(NamedTuple):
    """Vectors split into ``bands``, with the suffix norm at each band and a trailing 0."""

    bands: list[np.ndarray]
    suffix_norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Split each row of a matrix into bands and compute its suffix norms."""
        bands = [
            np.ascontiguousarray(band)
            for band in np.array_split(vectors, BANDS, axis=1)
        ]
        squared_norms = [np.square(band, dtype=float).sum(axis=1) for band in bands]
        reverse_cumsum = np.cumsum(
            [np.zeros(len(vectors)), *reversed(squared_norms)], axis=0
        )
        return cls(bands, np.sqrt(reverse_cumsum[::-1]))

    @property
    def norms(self) -> np.ndarray:
        """The L2 norms of the full vectors."""
        return self.suffix_norms[0]

    def take(self, places: np.ndarray) -> Self:
        """Select the vectors at the given indices."""
        return type(self)(
            [band[places] for band in self.bands], self.suffix_norms[:, places]
        )


class PrefixIndex:
    """An inverted index for queries with a threshold of at least ``unit_threshold * norm``.

    ``order`` sorts rows by indexed prefix length, descending. Each dimension's posting list is
    therefore a leading slice of that order and only needs to store values.
    """

    def __init__(self, rows: BandedVectors, unit_threshold: float) -> None:
        is_indexed = rows.suffix_norms[:-1] * (1 + ROUNDING_TOLERANCE) >= unit_threshold
        self.rows = rows
        self.order = np.argsort(-is_indexed.sum(axis=0), kind="stable")
        self.lengths = [*is_indexed.sum(axis=1), 0]
        self.lists = [
            band[self.order[:n]].T for band, n in zip(rows.bands, self.lengths)
        ]

    def matches(
        self, queries: BandedVectors, low: np.ndarray, high: np.ndarray
    ) -> Matches:
        """Return all pairs whose score is within the query's ``[low, high]`` range."""
        margin = ROUNDING_TOLERANCE * queries.norms * self.rows.norms.max()
        min_score, max_score = low - margin, high + margin
        partial_scores = np.zeros((len(low), self.lengths[0]), self.lists[0].dtype)
        candidates = Matches.joined()
        for band, (query_band, row_band) in enumerate(
            zip(queries.bands, self.rows.bands)
        ):
            partial_scores[:, : self.lengths[band]] += query_band @ self.lists[band]
            band_scores = np.einsum(
                "ij,ij->i", query_band[candidates.query], row_band[candidates.row]
            )
            candidates = candidates._replace(
                score=candidates.score + band_scores.astype(np.int64)
            )

            # Rows whose indexed prefix ends here become candidates if they can still reach min_score.
            query_suffix_norms = queries.suffix_norms[band + 1]
            row_suffix_norms = self.rows.suffix_norms[band + 1]
            completed = slice(self.lengths[band + 1], self.lengths[band])
            rows = self.order[completed]
            scores = partial_scores[:, completed]
            query, col = np.nonzero(
                scores + np.outer(query_suffix_norms, row_suffix_norms[rows])
                >= min_score[:, None]
            )
            new_candidates = Matches(
                query, rows[col], scores[query, col].astype(np.int64)
            )

            query, row, score = candidates = Matches.joined(candidates, new_candidates)
            bound = query_suffix_norms[query] * row_suffix_norms[row]
            is_feasible = (score + bound >= min_score[query]) & (
                score - bound <= max_score[query]
            )
            candidates = candidates.take(is_feasible)
        return _filter_by_score(candidates, low, high)


def top_k_per_window(
    queries: np.ndarray,
    rows: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    k: int,
    pair_filter: PairFilter,
) -> list[Matches]:
    """Return up to ``k`` top-scoring rows per window and query, breaking ties by lowest row index.

    Args:
        queries: Integer query vectors.
        rows: Integer vectors to search, with the same dimensionality.
        low: Minimum scores, indexed by window and query.
        high: Maximum scores, with the same shape. A window with ``low > high`` is empty.
        k: Maximum number of rows per window and query.
        pair_filter: Predicate that selects the pairs eligible to match.

    Returns:
        The matches of all queries, for each window (row of ``low`` and ``high``).
    """
    banded_queries, banded_rows = _build_banded_vectors(queries, rows)
    results = [[] for _ in low]
    remaining = np.full(low.shape, k)
    high = high.copy()
    for unit_threshold in _descending_thresholds(banded_rows.norms):
        threshold = np.maximum(
            np.ceil(unit_threshold * banded_queries.norms).astype(np.int64), low
        )
        is_open = (remaining > 0) & (threshold <= high)
        for matches in _join_open_windows(
            banded_queries, banded_rows, threshold, high, is_open
        ):
            matches = matches.take(pair_filter(matches.query, matches.row))
            for window, parts in enumerate(results):
                window_matches = _filter_by_score(
                    matches, threshold[window], high[window]
                )
                parts.append(_top_matches(window_matches, remaining[window]))
                np.subtract.at(remaining[window], parts[-1].query, 1)
        # Scores at or above the threshold are covered, so the next pass searches only below it.
        high = np.minimum(high, threshold - 1)
    return [Matches.joined(*parts) for parts in results]


def _build_banded_vectors(
    queries: np.ndarray, rows: np.ndarray
) -> tuple[BandedVectors, BandedVectors]:
    """Band both inputs with the highest-magnitude dimensions first to shorten indexed prefixes."""
    squares = [np.square(side, dtype=float) for side in (queries, rows)]
    order = np.argsort(-squares[1].sum(axis=0), kind="stable")
    # float64 multiplication is much faster, and every sum is exact below this limit.
    fits_double = max(side.sum(axis=1).max() for side in squares) < 2**52
    dtype = float if fits_double else np.int64
    return BandedVectors.of(queries[:, order].astype(dtype)), BandedVectors.of(
        rows[:, order].astype(dtype)
    )


def _descending_thresholds(norms: np.ndarray) -> Iterator[float]:
    """Yield decreasing thresholds per unit of query norm. The last is a lower bound on all scores."""
    threshold = norms.max()
    min_threshold = LOWEST_SHARE * max(np.median(norms), 1)
    while (threshold := threshold * LOWERING) >= min_threshold:
        yield threshold
    yield from (0.0, -norms.max() * (1 + ROUNDING_TOLERANCE))


def _join_open_windows(
    queries: BandedVectors,
    rows: BandedVectors,
    low: np.ndarray,
    high: np.ndarray,
    is_open: np.ndarray,
) -> Iterator[Matches]:
    """Run a single threshold join over all open windows, processing queries in batches."""
    active = np.flatnonzero(is_open.any(axis=0))
    if not len(active):
        return
    limits = np.iinfo(np.int64)
    low = low.min(axis=0, where=is_open, initial=limits.max)
    high = high.max(axis=0, where=is_open, initial=limits.min)
    index = PrefixIndex(
        rows, (low[active] / np.maximum(queries.norms[active], 1)).min()
    )
    batch_size = max(ACCUMULATORS // max(index.lengths[0], 1), 1)
    for start in range(0, len(active), batch_size):
        batch = active[start : start + batch_size]
        matches = index.matches(queries.take(batch), low[batch], high[batch])
        yield matches._replace(query=batch[matches.query])


def _filter_by_score(matches: Matches, low: np.ndarray, high: np.ndarray) -> Matches:
    query, _, score = matches
    return matches.take((score >= low[query]) & (score <= high[query]))


def _top_matches(matches: Matches, limits: np.ndarray) -> Matches:
    """Return each query's top-scoring matches, up to its entry in ``limits``."""
    ordered = matches.take(np.lexsort((matches.row, -matches.score, matches.query)))
    ranks = arrays.concat_ranges(0, np.unique_counts(ordered.query).counts)
    return ordered.take(ranks < limits[ordered.query])
