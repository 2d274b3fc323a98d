"""Window operations on series of any length, without loading a long series into a single task.

Long series are split into blocks, and the table is shuffled once, by series and block. Dependencies
between the blocks of a series are handled in one of three ways:

* a bounded window copies overlap rows from neighbouring blocks (``trailing``, ``around``);
* an unbounded window joins a one-row summary of the other blocks (``fold``);
* a whole-series fit merges the summaries of neighbouring blocks in a tree reduction (``reduce``).

Only split series need these steps, and the session config bounds their number of blocks. Their rows
are materialised once, so later steps never rescan the input for them.
"""

import functools
import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from curvewright.functions.numeric import ColumnOrName, as_column
from curvewright.operators.blocks import (
    BLOCK,
    IS_SPLIT,
    draw_sample,
    target_block_count,
    with_blocks,
)
from curvewright.operators.grouped import Columns, map_groups
from curvewright.operators.timeline import Timeline
from curvewright.session import checkpoint, shuffle_partitions

TASK = "_task"

# Upper bounds for a running aggregate's window frame. Every frame starts at the series' first row.
BEFORE = -1
SO_FAR = Window.currentRow
WHOLE = Window.unboundedFollowing

# Approximate maximum number of neighbouring block summaries merged by one task.
FAN_IN = 16

Summary = TypeVar("Summary")


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` of a value, from series start to frame bound ``reach``."""

    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    reach: int = SO_FAR

    def combine(self, carry_col: str, local_col: str) -> Column:
        """Combine the aggregate carried over from other blocks with the block-local aggregate."""
        if self.reach == WHOLE:
            return coalesce(carry_col, local_col)
        if self.aggregate is F.sum:
            return zeroifnull(carry_col) + zeroifnull(local_col)
        return {F.min: least, F.max: greatest}[self.aggregate](carry_col, local_col)


@dataclass(frozen=True)
class BlockedSeries:
    """A DataFrame whose rows are assigned to blocks within each series.

    Attributes:
        series: The ordering of each full series. Must not be used for a window over all rows.
        has_copies: Whether the rows still need to be deduplicated.
        is_shuffled: Whether the rows have been repartitioned by block.
    """

    rows: DataFrame
    series: Timeline
    has_copies: bool = True
    is_shuffled: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        has_copies: bool = True,
    ) -> Self:
        """Split the series in ``prepare(rows)`` into blocks.

        Rows with equal key and order columns are treated as duplicates and count once. ``rows`` is
        counted and sampled first, so it should be cheap to read; put filters and lookups in
        ``prepare``.
        """
        series = Timeline(tuple(keys), order[0], tuple(order[1:]))
        blocked = with_blocks(prepare(rows), series, sample=prepare(draw_sample(rows)))
        return cls(_assign_tasks_round_robin(blocked, keys), series, has_copies)

    @property
    def timeline(self) -> Timeline:
        """The row ordering within each block."""
        return replace(self.series, keys=(*self.series.keys, BLOCK, IS_SPLIT, TASK))

    def latest(self, value: ColumnOrName, frame_end: int = SO_FAR) -> RunningAggregate:
        """Build an aggregate for the last non-null ``value``, in a struct with its order columns."""
        value = as_column(value)
        entry = struct(*self.series.ordering, value.alias("value"))
        return RunningAggregate(F.max, when(value.isNotNull(), entry), frame_end)

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: ColumnOrName) -> Self:
        """Filter the rows; later windows include only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def stored(self, *columns: str) -> Self:
        """Select the row key and ``columns``, and checkpoint them for downstream reuse."""
        return replace(
            self, rows=checkpoint(self.rows.select(*self.timeline.row_key, *columns))
        )

    def merge_ties(self, *aggregates: Column) -> Self:
        """Aggregate rows tied on keys and order. Call this first if ties are not duplicates."""
        merged = self.rows.groupBy(*self.timeline.keys, *self.series.ordering).agg(
            *aggregates
        )
        return replace(self, rows=merged, has_copies=False)

    def trailing(
        self, lookback: int, compute: Callable[[DataFrame, Timeline], DataFrame]
    ) -> Self:
        """Apply ``compute``, whose windows look back at most ``lookback`` rows and never ahead."""
        return self.around(lookback, 0, compute)

    def around(
        self,
        lookback: int,
        lookahead: int,
        compute: Callable[[DataFrame, Timeline], DataFrame],
    ) -> Self:
        """Apply ``compute``, whose combined windows stay within ``lookback`` and ``lookahead``."""
        padded = self.rows
        for n_rows, direction in ((lookback, 1), (lookahead, -1)):
            if n_rows > 0:
                overlap = self._lent_rows(n_rows, direction).withColumn(
                    "_is_borrowed", lit(True)
                )
                padded = padded.unionByName(overlap, allowMissingColumns=True)
        blocks = replace(self, rows=padded, is_shuffled=False)._in_blocks()
        computed = compute(blocks, self.timeline)
        trimmed = computed.where(isnull("_is_borrowed")).drop("_is_borrowed")
        return replace(self, rows=trimmed, has_copies=False, is_shuffled=True)

    def fold(self, **folds: RunningAggregate) -> Self:
        """Add running aggregates whose frames start at the first row of the series."""
        block_window = self.timeline.window
        local = self._in_blocks().withColumns(
            {
                name: fold.aggregate(fold.value).over(
                    block_window.rowsBetween(Window.unboundedPreceding, fold.reach)
                )
                for name, fold in folds.items()
            }
        )
        combined = {
            name: fold.combine(f"_carry.{name}", name) for name, fold in folds.items()
        }
        joined = local.join(
            broadcast(self._carries(folds)), list(self.timeline.keys), "left"
        )
        aggregated = joined.withColumns(combined).select(*local.columns)
        return replace(self, rows=aggregated, has_copies=False, is_shuffled=True)

    def reduce(
        self,
        summarise: Callable[[pa.Table], Summary],
        merge: Callable[[Summary, Summary], Summary],
        finalise: Callable[[Summary], Columns],
        schema: str,
    ) -> DataFrame:
        """Tree-reduce each series, returning its keys followed by the columns of ``schema``.

        ``summarise`` receives a block's sorted rows, ``merge`` combines the summaries of two
        adjacent ranges (earlier first), and ``finalise`` converts the series summary to output
        rows. A summary must contain only built-in types and arrays. An unsplit series is finalised
        in its own task, with no further shuffle.
        """
        keys = self.series.keys
        sort_keys = [(name, "ascending") for name in self.series.ordering]
        key_schema = self.rows.select(*keys).schema.toNullable().toDDL()
        partial_schema = f"{key_schema}, {BLOCK} int, summary binary"
        result_schema = f"{key_schema}, {schema}"

        def summarise_block(block: pa.Table) -> Summary:
            return summarise(block.sort_by(sort_keys))

        def merge_partials(partials: pa.Table) -> Summary:
            summaries = map(
                pickle.loads, partials.sort_by(BLOCK)["summary"].to_pylist()
            )
            return functools.reduce(merge, summaries)

        def serialise(
            summary_fn: Callable[[pa.Table], Summary], group: pa.Table
        ) -> Columns:
            summary = pa.array([pickle.dumps(summary_fn(group))])
            return {BLOCK: group[BLOCK].to_numpy().min(), "summary": summary}

        blocks = self._in_blocks()
        block_keys = self.timeline.keys
        unsplit = map_groups(
            blocks.where(~col(IS_SPLIT)),
            block_keys,
            _compose(summarise_block, finalise),
            result_schema,
        )
        split = map_groups(
            blocks.where(IS_SPLIT),
            block_keys,
            functools.partial(serialise, summarise_block),
            partial_schema,
        )
        for level in range(
            1, math.ceil(math.log(target_block_count(blocks.sparkSession), FAN_IN))
        ):
            partials = split.withColumn("_span", expr(f"{BLOCK} div {FAN_IN**level}"))
            split = map_groups(
                partials,
                [*keys, "_span"],
                functools.partial(serialise, merge_partials),
                partial_schema,
            )
        return unsplit.unionByName(
            map_groups(split, keys, _compose(merge_partials, finalise), result_schema)
        )

    def _in_blocks(self) -> DataFrame:
        """Repartition by block if needed, then drop adjacent duplicates without another shuffle."""
        rows = self.rows
        if not self.is_shuffled:
            rows = rows.repartitionById(shuffle_partitions(rows.sparkSession), TASK)
        if not self.has_copies:
            return rows
        flagged = rows.withColumn("_is_copy", self.timeline.is_tied())
        return flagged.where("NOT _is_copy").drop("_is_copy")

    def _lent_rows(self, n_rows: int, direction: int) -> DataFrame:
        """Replicate each block's boundary rows to every other block within ``n_rows`` of them.

        ``direction`` 1 copies the last rows to later blocks; -1 copies the first to earlier blocks.
        """
        sort_order, farthest = (desc, F.max) if direction > 0 else (asc, F.min)
        boundary_window = self.timeline.window.orderBy(
            *map(sort_order, self.series.ordering)
        )
        overlap_window = self.series.window.rowsBetween(
            *sorted((0, direction * n_rows))
        )
        return (
            self.rows.where(IS_SPLIT)
            .withColumn("_from_edge", dense_rank().over(boundary_window))
            .where(f"_from_edge <= {n_rows}")
            .distinct()
            .withColumn("_farthest", farthest(BLOCK).over(overlap_window))
            .where(f"_farthest <> {BLOCK}")
            .withColumn(BLOCK, explode(sequence(col(BLOCK) + direction, "_farthest")))
            .drop("_from_edge", "_farthest")
            .transform(_assign_tasks_round_robin, self.series.keys)
        )

    def _carries(self, folds: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried into each block of a split series from its other blocks."""
        split = self.where(IS_SPLIT)
        needs_dedup = any(fold.aggregate is F.sum for fold in folds.values())
        totals = (
            (split._in_blocks() if needs_dedup else split.rows)
            .groupBy(*self.timeline.keys)
            .agg(
                *(
                    fold.aggregate(fold.value).alias(name)
                    for name, fold in folds.items()
                )
            )
        )
        blocks = Timeline(self.series.keys, BLOCK)
        preceding = blocks.window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = (
            fold.aggregate(name)
            .over(blocks.whole if fold.reach == WHOLE else preceding)
            .alias(name)
            for name, fold in folds.items()
        )
        return totals.select(*self.timeline.keys, struct(*carry_cols).alias("_carry"))


def _compose(first: Callable, second: Callable) -> Callable:
    return lambda x: second(first(x))


def _assign_tasks_round_robin(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each series' blocks to partitions round-robin to avoid hash collisions."""
    slot = F.hash(*keys).cast("bigint") + col(BLOCK)
    return rows.withColumn(
        TASK, pmod(slot, shuffle_partitions(rows.sparkSession)).cast("int")
    )
