"""Data-quality jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import quality
from curvewright.operators.history import score_outlier_rules
from curvewright.operators.panel import clean_panel
from curvewright.operators.quality import OUTLIER_RULE, OutlierRule
from curvewright.operators.timeline import BY_MARKET, BY_MARKET_SERIES
from curvewright.plans.inputs import (
    DEFAULT_START_DATE,
    date_or_today,
    read_catalog,
    read_current_values,
    read_feed_panel,
    read_histories,
)
from curvewright.sources.tables import read_table, table_path


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Report the null rate, outlier count and staleness of each market's six feeds."""
    end = date_or_today(end)
    counts = quality.quality_counts(read_feed_panel(spark, data_dir, start, end))
    return quality.quality_report(counts, end)


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of nulls in each panel series before gaps are filled."""
    counts = quality.coverage_counts(read_histories(spark, data_dir))
    return counts.select(*BY_MARKET_SERIES.keys, quality.null_pct())


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in each panel series after gaps are filled."""
    counts = quality.quality_counts(read_histories(spark, data_dir))
    return counts.select(*BY_MARKET_SERIES.keys, "outliers")


def staleness(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Count calendar days from each panel series' last value, after forward fill, to ``as_of``.

    Returns six rows per market. Staleness is null for a series with no value by ``as_of``.
    """
    return quality.staleness(read_histories(spark, data_dir), date_or_today(as_of))


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel series with over 10% missing values or any outliers."""
    return quality.quality_alerts(
        quality.quality_counts(read_histories(spark, data_dir))
    )


def rolling_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = OUTLIER_RULE.window,
    min_values: int = OUTLIER_RULE.min_values,
    deviations: float = OUTLIER_RULE.deviations,
) -> DataFrame:
    """Return panel outliers: by default, values over four standard deviations from the 90-row mean."""
    rule = OutlierRule(window, min_values, deviations)
    return quality.outlier_cells(read_histories(spark, data_dir), rule)


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-row mean and standard deviation of each series in the record log."""
    return quality.series_baselines(read_current_values(spark, data_dir))


def ffill_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five-row forward fill by listing each missing value and its fill value."""
    return quality.fill_audit(read_histories(spark, data_dir))


def stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of more than five rows where a panel series is missing or unchanged."""
    return quality.stale_runs(read_histories(spark, data_dir))


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each market's panel against plausibility rules. A missing column is an error."""
    # Infer the schema: the declared one would silently read a missing column as all nulls.
    raw_panel = spark.read.parquet(table_path(data_dir, "market_panel"))
    return quality.validate_panel(BY_MARKET.colocate(clean_panel(raw_panel)))


def outlier_rule_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    windows: Sequence[int] = (30, 90, 250),
    minimums: Sequence[int] = (10, 10, 30),
    thresholds: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Score outlier rules on how well they detect initial values that were later corrected.

    ``windows`` and ``minimums`` are paired by position, and each pair is tested with every threshold.
    """
    window_configs = zip(windows, minimums, strict=True)
    rules = [
        OutlierRule(*config, threshold)
        for config in window_configs
        for threshold in thresholds
    ]
    records = read_table(spark, data_dir, "observations")
    return score_outlier_rules(records, read_catalog(spark, data_dir), rules)
