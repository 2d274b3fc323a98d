"""Rolling means, standard deviations and co-moments at a cost independent of window size.

Spark recomputes a sliding frame for every row, so a 90-row window costs 90 updates per row, while
an expanding frame costs one. Large windows are therefore built from two expanding frames. The
series is split into strides of the window size: a row's window is the *head* of its own stride, up
to and including the row, plus the *tail* of the previous stride. Their moments are pooled as in
Chan, Golub and LeVeque (1983). Values are never subtracted from a running total, so an outlier
leaves no residual rounding error and constant values have a standard deviation of exactly zero.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, isnotnull, struct, when

from curvewright.functions.numeric import correlation
from curvewright.operators.timeline import Timeline

# Up to this many rows, a sliding frame is cheaper than the two sorts that strides need.
MAX_SLIDING_FRAME_ROWS = 30


def with_rolling_stats(
    rows: DataFrame, timeline: Timeline, name: str, x: str, size: int, min_values: int
) -> DataFrame:
    """Add a struct ``(n, mean, std)`` of ``x`` over the last ``size`` rows.

    ``n`` counts non-null values. The mean and sample standard deviation require ``n >= min_values``.
    """
    if size > MAX_SLIDING_FRAME_ROWS:
        moments_df = with_head_and_tail(rows, timeline, {name: [x]}, size)
        return moments_df.withColumn(name, pooled_stats(name, min_values))
    window_sql = over_clause(timeline, f"ROWS {size - 1} PRECEDING")
    fields = (
        f"{function}(`{x}`) {window_sql} AS {function}"
        for function in ("count", "avg", "stddev")
    )
    aggregated = rows.withColumn(name, expr(f"struct({', '.join(fields)})"))
    stats = _stats_sql(f"{name}.count", f"{name}.avg", f"{name}.stddev", min_values)
    return aggregated.withColumn(name, expr(stats))


def with_rolling_pair_moments(
    rows: DataFrame, timeline: Timeline, name: str, x: str, y: str, size: int
) -> DataFrame:
    """Add a ``pair_moments`` struct computed over the complete pairs in the last ``size`` rows."""
    is_complete = isnotnull(x) & isnotnull(y)
    paired = rows.withColumns(
        {"_x": when(is_complete, col(x)), "_y": when(is_complete, col(y))}
    )
    sums = ", ".join(
        f"{_centred_sum_sql(name, a, b)} AS {a}{b}" for a, b in ("xx", "yy", "xy")
    )
    return (
        with_head_and_tail(paired, timeline, {name: ["_x", "_y"]}, size)
        .withColumn(name, expr(f"struct({_count_sql(name)} AS n, {sums})"))
        .drop("_x", "_y")
    )


def with_rolling_correlation(
    rows: DataFrame,
    timeline: Timeline,
    name: str,
    x: str,
    y: str,
    size: int,
    min_pairs: int,
) -> DataFrame:
    """Add the correlation of ``x`` and ``y`` over the complete pairs in the last ``size`` rows."""
    moments_df = with_rolling_pair_moments(rows, timeline, name, x, y, size)
    return moments_df.withColumn(name, correlation(name, min_pairs))


def with_colocated_correlation(
    rows: DataFrame,
    timeline: Timeline,
    name: str,
    x: str,
    y: str,
    size: int,
    min_pairs: int,
) -> DataFrame:
    """Like ``with_rolling_correlation``, for input already partitioned by series by a prior window.

    Uses one sort and one pass over two columns instead of three of each over full rows. Spark loses
    the partitioning information afterwards, so call this after the last window operation.
    """

    def compute_moments(series: list[np.ndarray]) -> pa.Array:
        series_moments = (trailing_moments(values, size) for values in series)
        n, *sums = np.hstack(
            [[n, s[0, 0], s[1, 1], s[0, 1]] for n, _, s in series_moments]
        )
        return pa.StructArray.from_arrays(
            [n.astype("int64"), *sums], ["n", "xx", "yy", "xy"]
        )

    @arrow_udf("struct<n bigint, xx double, yy double, xy double>")
    def pair_moments(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return map(compute_moments, _iter_complete_series(batches))

    # Results depend on neighbouring rows, so mark the UDF nondeterministic to block filter pushdown.
    value_columns = (col(column).cast("double") for column in (x, y))
    moments = pair_moments.asNondeterministic()(struct(*timeline.keys), *value_columns)
    moments_df = rows.sortWithinPartitions(*timeline.row_key).withColumn(name, moments)
    return moments_df.withColumn(name, correlation(name, min_pairs))


def with_head_and_tail(
    rows: DataFrame,
    timeline: Timeline,
    source_columns: Mapping[str, Sequence[str]],
    size: int,
) -> DataFrame:
    """For each output name, add the head and tail moments of its one or two source columns.

    All outputs share the same two sorts, so it is cheaper to compute them in a single call.
    """
    lag_names = {
        source: f"_earlier_{source}"
        for group in source_columns.values()
        for source in group
    }
    ordered_window = over_clause(timeline)
    unbounded_window = over_clause(
        timeline, _expanding_frame_sql("UNBOUNDED FOLLOWING")
    )
    # Strides are aligned to the end of the series. Only the first can be short, and it has no tail.
    strided = rows.selectExpr(
        "*",
        f"(row_number() {ordered_window} - count(*) {unbounded_window}) div {size} AS _stride",
        *(
            f"lag(`{source}`, {size}) {ordered_window} AS `{name}`"
            for source, name in lag_names.items()
        ),
    )
    stride_timeline = replace(timeline, keys=(*timeline.keys, "_stride"))
    tail_window = over_clause(
        stride_timeline, _expanding_frame_sql("1 PRECEDING"), direction="DESC"
    )
    head_window = over_clause(stride_timeline, _expanding_frame_sql("CURRENT ROW"))
    moments = {}
    for name, group in source_columns.items():
        tail = _moments_sql(tail_window, *(lag_names[source] for source in group))
        moments[name] = expr(
            f"struct({tail} AS tail, {_moments_sql(head_window, *group)} AS head)"
        )
    return strided.withColumns(moments).drop("_stride", *lag_names.values())


def pooled_stats(moments: str, min_values: int) -> Column:
    """Pool the moments in a ``with_head_and_tail`` column into the window's ``(n, mean, std)``."""
    return expr(_pooled_stats_sql(moments, min_values))


def trailing_moments(
    values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the count, means and centred sums of products over the last ``size`` steps of a series.

    ``values`` has one row per variable, and time is the last axis of each result. A step where any
    variable is NaN occupies a position in the window but is excluded from the statistics.
    """
    n_variables, n_steps = values.shape
    padded = np.full((n_variables, size + n_steps + -n_steps % size), np.nan)
    padded[:, size : size + n_steps] = values
    strides = padded.reshape(n_variables, -1, size)
    # Tails are accumulated in reverse and exclude the step that has just left the window.
    reversed_strides = np.roll(strides[:, :-1, ::-1], 1, axis=-1)
    reversed_strides[..., 0] = np.nan
    with np.errstate(all="ignore"):
        n_head, head_mean, head_sums = _running_moments(strides[:, 1:])
        n_tail, tail_mean, tail_sums = (
            stat[..., ::-1] for stat in _running_moments(reversed_strides)
        )
        n = n_head + n_tail
        mean_delta = np.where(n_head * n_tail > 0, tail_mean - head_mean, 0)
        mean_shift = mean_delta * (n_tail / np.maximum(n, 1))
        mean = np.where(n_head > 0, head_mean, tail_mean) + mean_shift
        sums = head_sums + tail_sums + mean_delta[:, np.newaxis] * mean_shift * n_head
    return tuple(
        stat.reshape(*stat.shape[:-2], -1)[..., :n_steps] for stat in (n, mean, sums)
    )


def over_clause(timeline: Timeline, frame: str = "", direction: str = "ASC") -> str:
    """Return a timeline's OVER clause. Large plans build faster from SQL than from the Column API."""
    partition_by = ", ".join(f"`{name}`" for name in timeline.keys)
    order_by = ", ".join(f"`{name}` {direction}" for name in timeline.ordering)
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


def _running_moments(strides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute cumulative moments, centring on each stride's first valid value to limit cancellation."""
    is_valid = ~np.isnan(strides).any(axis=0, keepdims=True)
    origin = np.take_along_axis(
        strides, is_valid.argmax(axis=-1, keepdims=True), axis=-1
    )
    centred = np.where(is_valid, strides - origin, 0)
    n = is_valid[0].cumsum(axis=-1)
    total = centred.cumsum(axis=-1)
    mean_offset = total / np.maximum(n, 1)
    products = (centred[:, np.newaxis] * centred).cumsum(axis=-1)
    return n, origin + mean_offset, products - total[:, np.newaxis] * mean_offset


def _iter_complete_series(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[list[np.ndarray]]:
    """Group sorted (key struct, values) batches by key and yield the series each batch completes."""
    pending, pending_key = [], None
    for keys, *columns in batches:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        key_codes = [
            key.dictionary_encode("encode").indices.to_numpy() for key in keys.flatten()
        ]
        group_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
        completed = []
        for start, end in pairwise([*group_starts, len(keys)]):
            if pending and not keys[start].equals(pending_key):
                completed.append(np.hstack(pending))
                pending = []
            pending.append(values[:, start:end])
            pending_key = keys[start]
        if completed:
            yield completed
    if pending:
        yield [np.hstack(pending)]


def _pooled_stats_sql(moments: str, min_values: int) -> str:
    return _stats_sql(
        _count_sql(moments), _mean_sql(moments), _stddev_sql(moments), min_values
    )


def _stats_sql(n: str, mean: str, std: str, min_values: int) -> str:
    has_min_values = f"{n} >= {min_values}"
    return f"struct({n} AS n, if({has_min_values}, {mean}, NULL) AS mean, if({has_min_values}, {std}, NULL) AS std)"


def _expanding_frame_sql(end: str) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"


def _moments_sql(window_sql: str, x: str, y: str | None = None) -> str:
    """Build SQL for the count, means, maxima and population (co)variances ``xx``, ``yy`` and ``xy``.

    Each aggregate appears only once because Spark does not deduplicate window expressions.
    """
    fields = [f"count(`{x}`) {window_sql} AS n"]
    for variable, source in ({"x": x, "y": y} if y else {"x": x}).items():
        aliases = {
            "avg": f"avg_{variable}",
            "max": f"max_{variable}",
            "var_pop": variable + variable,
        }
        fields += [
            f"{function}(`{source}`) {window_sql} AS {name}"
            for function, name in aliases.items()
        ]
    if y:
        fields.append(f"covar_pop(`{x}`, `{y}`) {window_sql} AS xy")
    return f"struct({', '.join(fields)})"


def _part_mean_sql(part: str, variable: str) -> str:
    # Use the maximum for constant values, since their average can be off in the last bit.
    return f"if({part}.{variable}{variable} = 0, {part}.max_{variable}, {part}.avg_{variable})"


def _count_sql(moments: str) -> str:
    return f"({moments}.head.n + {moments}.tail.n)"


def _mean_delta_sql(moments: str, variable: str) -> str:
    head = _part_mean_sql(f"{moments}.head", variable)
    tail = _part_mean_sql(f"{moments}.tail", variable)
    return f"coalesce({tail} - {head}, 0)"


def _tail_weight_sql(moments: str) -> str:
    return f"try_divide({moments}.tail.n, {_count_sql(moments)})"


def _mean_sql(moments: str) -> str:
    head = _part_mean_sql(f"{moments}.head", "x")
    tail = _part_mean_sql(f"{moments}.tail", "x")
    return f"coalesce({head}, {tail}) + {_mean_delta_sql(moments, 'x')} * {_tail_weight_sql(moments)}"


def _centred_sum_sql(moments: str, a: str, b: str) -> str:
    return (
        f"coalesce({moments}.head.n * {moments}.head.{a}{b}, 0)"
        f" + coalesce({moments}.tail.n * {moments}.tail.{a}{b}, 0)"
        f" + {_mean_delta_sql(moments, a)} * {_mean_delta_sql(moments, b)} * {moments}.head.n * {_tail_weight_sql(moments)}"
    )


def _stddev_sql(moments: str) -> str:
    return f"sqrt(try_divide({_centred_sum_sql(moments, 'x', 'x')}, {_count_sql(moments)} - 1))"
