"""Data-quality checks on an unfilled panel.

The order of the checks matters. Missing values are counted before gaps are filled; outliers and
staleness are measured afterwards, on the values that downstream analyses use.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bround,
    col,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from curvewright.functions.numeric import (
    FLOAT_TOLERANCE,
    ColumnOrName,
    as_column,
    spread_2s10s,
    zscore,
)
from curvewright.operators.columns import with_columns_once
from curvewright.operators.fx import with_short_volatility
from curvewright.operators.panel import fill_panel, unpivot_panel, with_row_numbers
from curvewright.operators.rolling import (
    over_clause,
    pooled_stats,
    trailing_moments,
    with_head_and_tail,
    with_rolling_stats,
)
from curvewright.operators.timeline import (
    BY_MARKET,
    BY_MARKET_SERIES,
    BY_SERIES,
    FILL_LIMIT,
    Timeline,
    with_runs,
)
from curvewright.schema import OBSERVATION_KEY, SERIES, YIELDS

MAX_MISSING_SHARE = 0.10

# Thresholds for the panel plausibility checks.
PLAUSIBLE_FX_RANGE = (0.50, 1.10)
MAX_SPREAD_BPS = 500
MAX_DAILY_RETURN = 0.10
MAX_LARGE_RETURN_PERCENT = 5
MAX_VOLATILITY = 100


class OutlierRule(NamedTuple):
    """Parameters for rolling z-score outlier detection.

    An outlier is more than ``deviations`` standard deviations from the mean of the trailing
    ``window`` rows. A window with fewer than ``min_values`` values has no outliers.
    """

    window: int = 90
    min_values: int = 10
    deviations: float = 4


OUTLIER_RULE = OutlierRule()


def with_baseline(
    rows: DataFrame, timeline: Timeline, value: str, rule: OutlierRule = OUTLIER_RULE
) -> DataFrame:
    """Add ``baseline``, the rolling ``(n, mean, std)`` used to detect outliers."""
    return with_rolling_stats(
        rows, timeline, "baseline", value, rule.window, rule.min_values
    )


def is_outlier(
    rule: OutlierRule = OUTLIER_RULE, score: ColumnOrName = "zscore"
) -> Column:
    """Return whether a z-score, by default the ``zscore`` column, indicates an outlier."""
    return F.abs(score) > rule.deviations


def series_baselines(values: DataFrame, rule: OutlierRule = OUTLIER_RULE) -> DataFrame:
    """Compute the rolling count, mean and standard deviation for every observation."""
    return with_baseline(
        BY_SERIES.colocate(values), BY_SERIES, "obs_value", rule
    ).select(
        *OBSERVATION_KEY,
        "obs_value",
        col("baseline.n").alias("n_values"),
        col("baseline.mean").alias("rolling_mean"),
        col("baseline.std").alias("rolling_std"),
    )


def score_cells(
    panel: DataFrame, rule: OutlierRule = OUTLIER_RULE, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Forward-fill and unpivot the panel, adding ``was_missing``, ``baseline`` and ``zscore``.

    A value is part of its own window, and stays in later ones even if it is an outlier.
    """
    partial_stats = _with_window_parts(panel, rule, timeline)
    # Pooling all six series before the unpivot would generate a method too large for the JVM to compile.
    cells = unpivot_panel(
        partial_stats,
        timeline,
        obs_value="{}",
        was_missing="{}_missing",
        baseline="{}_parts",
    )
    pooled = cells.withColumn("baseline", pooled_stats("baseline", rule.min_values))
    return with_columns_once(pooled, zscore=zscore("obs_value", "baseline"))


def outlier_cells(
    panel: DataFrame, rule: OutlierRule = OUTLIER_RULE, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Return the outlier cells with their rolling mean, standard deviation and z-score."""
    outliers = score_cells(panel, rule, timeline).where(is_outlier(rule))
    return outliers.select(
        *timeline.keys,
        "series_name",
        *timeline.ordering,
        "obs_value",
        col("was_missing").alias("was_filled"),
        col("baseline.mean").alias("rolling_mean"),
        col("baseline.std").alias("rolling_std"),
        "zscore",
    )


def coverage_counts(panel: DataFrame) -> DataFrame:
    """Return row and null counts and the last non-null date after filling, per market and series."""
    cells = unpivot_panel(
        _flag_missing_and_fill(panel), obs_value="{}", was_missing="{}_missing"
    )
    return _count_cells(cells)


def quality_counts(panel: DataFrame, rule: OutlierRule = OUTLIER_RULE) -> DataFrame:
    """Compute ``coverage_counts`` and the number of ``outliers`` in one pass."""
    return _count_cells(
        score_cells(panel, rule), count_if(is_outlier(rule)).alias("outliers")
    )


def fill_and_count(
    panel: DataFrame, rule: OutlierRule = OUTLIER_RULE, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Forward-fill the panel and add each market's ``quality_counts`` to its last row as ``counts``.

    Downstream analyses can run in the same pass, without a second scan, shuffle or join.
    """
    rows = _flag_missing_and_fill(panel, timeline).withColumns(
        {f"{name}_outliers": _count_outliers(name, rule, timeline) for name in SERIES}
    )
    over = over_clause(
        timeline, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    counts = (f"""struct('{name}' AS series_name, count(*) {over} AS n_rows,
                   count_if({name}_missing) {over} AS n_missing,
                   max(if({name} IS NULL, NULL, `{timeline.order}`)) {over} AS last_date,
                   {name}_outliers AS outliers)""" for name in SERIES)
    last_row_counts = when(timeline.is_last(), array(*map(expr, counts)))
    return rows.select(*panel.columns, last_row_counts.alias("counts"))


def staleness(panel: DataFrame, as_of: date) -> DataFrame:
    """Compute ``days_stale`` for every market and series; null if it has no value up to ``as_of``."""
    cells = unpivot_panel(fill_panel(panel), obs_value="{}")
    is_available = isnotnull("obs_value") & (col("obs_date") <= as_of)
    last_date = F.max(when(is_available, col("obs_date"))).alias("last_date")
    by_series = cells.groupBy(*BY_MARKET_SERIES.keys).agg(last_date)
    return by_series.select(*BY_MARKET_SERIES.keys, days_stale(as_of))


def null_pct(
    n_missing: ColumnOrName = "n_missing", n_rows: ColumnOrName = "n_rows"
) -> Column:
    """Return the percentage of missing values in ``coverage_counts``, rounded to two decimals."""
    return bround(as_column(n_missing) * 100 / as_column(n_rows), 2).alias("null_pct")


def days_stale(as_of: date | Column, last_date: ColumnOrName = "last_date") -> Column:
    """Return the calendar days from ``last_date`` in ``coverage_counts`` to ``as_of``."""
    return datediff(lit(as_of), last_date).cast("bigint").alias("days_stale")


def quality_report(counts: DataFrame, as_of: date) -> DataFrame:
    """Report ``null_pct``, ``outliers`` and ``days_stale`` from ``quality_counts``."""
    return counts.select(
        *BY_MARKET_SERIES.keys, null_pct(), "outliers", days_stale(as_of)
    )


def quality_alerts(
    counts: DataFrame, max_missing_share: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Return alerts for series in ``quality_counts`` with too many missing values or any outlier."""
    missing_share = col("n_missing") / col("n_rows")
    amounts = create_map(
        lit("missing_values"),
        when(missing_share > max_missing_share, missing_share),
        lit("outliers"),
        when(col("outliers") > 0, col("outliers").cast("double")),
    )
    alerts = counts.select(
        *BY_MARKET_SERIES.keys, explode(amounts).alias("alert", "amount")
    )
    return alerts.where(col("amount").isNotNull())


def fill_audit(panel: DataFrame, limit: int = FILL_LIMIT) -> DataFrame:
    """List each missing cell with its gap position and, if filled, its value and source date."""
    running_window = BY_MARKET.so_far
    position = col("place")
    last_known = {}
    for name in SERIES:
        last_known[f"{name}_value"] = last(name, True).over(running_window)
        last_known[f"{name}_place"] = last(when(isnotnull(name), position), True).over(
            running_window
        )
    numbered = with_row_numbers(panel).withColumn("place", struct("row_no", "obs_date"))
    cells = unpivot_panel(
        numbered.withColumns(last_known),
        gap_position="row_no - coalesce({}_place.row_no, 0)",
        value="{}_value",
        date="{}_place.obs_date",
    )
    within_limit = col("gap_position") <= limit
    return cells.where(col("gap_position") > 0).select(
        *BY_MARKET_SERIES.keys,
        "obs_date",
        "gap_position",
        when(within_limit, col("value")).alias("filled_value"),
        when(within_limit, col("date")).alias("source_date"),
    )


def stale_runs(panel: DataFrame, max_rows: int = FILL_LIMIT) -> DataFrame:
    """Find runs of more than ``max_rows`` rows in which a series was missing or unchanged.

    A policy rate is expected to stay constant, so only its missing runs are reported.
    """
    value = col("obs_value")
    timeline = BY_MARKET_SERIES
    cells = unpivot_panel(panel, obs_value="{}").withColumns(
        {
            "is_ongoing": timeline.is_last(),
            "continues": timeline.lead(value).eqNullSafe(value),
        }
    )
    return (
        with_runs(cells, timeline, value)
        .where(
            (col("is_ongoing") | ~col("continues")) & (col("run_position") > max_rows)
        )
        .where(value.isNull() | (col("series_name") != "policy_rate"))
        .select(
            *timeline.keys,
            col("run_start").alias("start_date"),
            col("obs_date").alias("end_date"),
            when(value.isNull(), "missing").otherwise("unchanged").alias("run_kind"),
            col("run_position").alias("n_rows"),
            "obs_value",
            "is_ongoing",
        )
    )


def validate_panel(
    panel: DataFrame, fx_range: tuple[float, float] = PLAUSIBLE_FX_RANGE
) -> DataFrame:
    """Count the checked and failed values per market and plausibility rule."""
    volatility = col("vol_20d")
    checks = [
        *(("yields_positive", col(name) > 0) for name in YIELDS),
        ("fx_in_range", col("fx_rate").between(*fx_range)),
        ("spread_in_range", F.abs(spread_2s10s()) < MAX_SPREAD_BPS),
        ("returns_small", F.abs("return_daily") < MAX_DAILY_RETURN),
        (
            "vol_in_range",
            (volatility > FLOAT_TOLERANCE) & (volatility < MAX_VOLATILITY),
        ),
    ]
    check_results = array(
        *(
            struct(lit(rule).alias("rule_name"), (~ok).alias("failed"))
            for rule, ok in checks
        )
    )
    below_failure_limit = (
        col("n_failed") * 100 < col("n_checked") * MAX_LARGE_RETURN_PERCENT
    )
    is_tolerated = (col("rule_name") == "returns_small") & below_failure_limit
    return (
        with_short_volatility(panel)
        .select("market_id", "obs_date", inline(check_results))
        .groupBy("market_id", "rule_name")
        .agg(
            count("failed").alias("n_checked"),
            count_if("failed").alias("n_failed"),
            F.min(when(col("failed"), col("obs_date"))).alias("first_failure"),
        )
        .withColumn("passed", (col("n_failed") == 0) | is_tolerated)
    )


def _flag_missing_and_fill(
    panel: DataFrame, timeline: Timeline = BY_MARKET
) -> DataFrame:
    flagged = panel.withColumns({f"{name}_missing": isnull(name) for name in SERIES})
    return fill_panel(flagged, timeline=timeline)


def _with_window_parts(
    panel: DataFrame, rule: OutlierRule, timeline: Timeline
) -> DataFrame:
    sources = {f"{name}_parts": [name] for name in SERIES}
    return with_head_and_tail(
        _flag_missing_and_fill(panel, timeline), timeline, sources, rule.window
    )


def _count_outliers(name: str, rule: OutlierRule, timeline: Timeline) -> Column:
    """Count the outliers in the whole series, avoiding the sort that per-row scoring needs."""

    @arrow_udf("bigint")
    def count_outliers(values: pa.Array) -> int:
        x = values.to_numpy(zero_copy_only=False)
        n, mean, sums = trailing_moments(x[np.newaxis], rule.window)
        with np.errstate(all="ignore"):
            std = np.sqrt(sums[0, 0] / (n - 1))
            # Rates that move in steps can be exactly at the threshold, so allow for rounding error.
            exceeds_threshold = (
                np.abs(x - mean[0]) / std > rule.deviations + FLOAT_TOLERANCE
            )
        return int(
            np.count_nonzero(exceeds_threshold & (n >= rule.min_values) & (std > 0))
        )

    return count_outliers(col(name).cast("double")).over(timeline.whole)


def _count_cells(cells: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return cells.groupBy(*BY_MARKET_SERIES.keys).agg(
        count("*").alias("n_rows"),
        count_if("was_missing").alias("n_missing"),
        F.max(when(isnotnull("obs_value"), col("obs_date"))).alias("last_date"),
        *extra_aggregates,
    )
