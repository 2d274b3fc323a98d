"""Window utilities for ordered series: lag and lead, frames, forward fills and runs.

Frames count rows, not days, and rows with null values still count towards a frame.

A window processes each series in a single task. That suits daily data, where the calendar bounds a
series' length. Intraday series are unbounded and get their timeline from ``BlockedSeries`` instead.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, rank, when

from curvewright.functions.numeric import ColumnOrName, as_column
from curvewright.session import shuffle_partitions

# The maximum number of consecutive nulls to forward-fill: one trading week.
FILL_LIMIT = 5


@dataclass(frozen=True)
class Timeline:
    """The partition keys that identify a series, and the columns that order its rows."""

    keys: tuple[str, ...]
    order: str = "obs_date"
    tie_break: tuple[str, ...] = ()

    @property
    def ordering(self) -> tuple[str, ...]:
        """The sort columns, including tie-breakers."""
        return (self.order, *self.tie_break)

    @property
    def row_key(self) -> tuple[str, ...]:
        """All the columns that identify a row."""
        return (*self.keys, *self.ordering)

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by series, with no explicit frame."""
        return Window.partitionBy(*self.keys).orderBy(*self.ordering)

    @cached_property
    def so_far(self) -> WindowSpec:
        """The expanding window from the series' first row through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def whole(self) -> WindowSpec:
        """The unbounded window over the whole series."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, size: int) -> WindowSpec:
        """Return a rolling window of the last ``size`` rows, including the current row."""
        return self.window.rowsBetween(1 - size, Window.currentRow)

    def row_number(self) -> Column:
        """Return the row's 1-based position in its series."""
        return F.row_number().over(self.window).cast("bigint")

    def lag(self, value: ColumnOrName, rows: int = 1) -> Column:
        """Return the value ``rows`` rows earlier."""
        return F.lag(value, rows).over(self.window)

    def lead(self, value: ColumnOrName, rows: int = 1) -> Column:
        """Return the value ``rows`` rows later, or earlier if ``rows`` is negative."""
        return F.lead(value, rows).over(self.window)

    def is_last(self) -> Column:
        """Flag the last row of each series."""
        return self.lead(self.order).isNull()

    def is_tied(self) -> Column:
        """Flag rows that have the same sort key as the previous row."""
        return F.row_number().over(self.window) > rank().over(self.window)

    def colocate(self, rows: DataFrame, min_partitions: int = 1) -> DataFrame:
        """Repartition by the series keys so later windows and aggregations share one shuffle.

        The partition count is fixed because Spark would otherwise size partitions by bytes, and
        series analytics cost far more per byte than it assumes. The count is the greater of the
        session's shuffle partitions and ``min_partitions``.
        """
        return rows.repartition(
            max(shuffle_partitions(rows.sparkSession), min_partitions), *self.keys
        )


BY_MARKET = Timeline(("market_id",))
BY_SERIES = Timeline(("series_id",))
BY_MARKET_SERIES = Timeline(("market_id", "series_name"))


def forward_fill(
    rows: DataFrame, timeline: Timeline, columns: Iterable[str], limit: int = FILL_LIMIT
) -> DataFrame:
    """Forward-fill at most ``limit`` consecutive nulls in each of ``columns``."""
    fill_window = timeline.trailing(limit + 1)
    return rows.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in columns}
    )


def with_runs(rows: DataFrame, timeline: Timeline, value: ColumnOrName) -> DataFrame:
    """Split each series into runs of equal ``value`` (gaps and islands), treating nulls as equal.

    Adds ``run_start``, the order column at the run's first row, and the 1-based ``run_position``.
    """
    equals_previous = timeline.lag(value).eqNullSafe(as_column(value))
    flagged_df = rows.withColumns(
        {"_row": timeline.row_number(), "_repeats": equals_previous}
    )
    is_run_start = (col("_row") == 1) | ~col("_repeats")

    def get_run_start_value(name: str) -> Column:
        return F.max(when(is_run_start, col(name))).over(timeline.so_far)

    return flagged_df.withColumns(
        {
            "run_start": get_run_start_value(timeline.order),
            "run_position": col("_row") - get_run_start_value("_row") + 1,
        }
    ).drop("_row", "_repeats")
