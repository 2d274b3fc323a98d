"""Jobs that process the daily record log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators import observations, panel
from curvewright.plans.inputs import (
    DEFAULT_START_DATE,
    date_or_today,
    read_catalog,
    read_current_values,
)
from curvewright.schema import OBSERVATION_KEY
from curvewright.sources.tables import read_table


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record log, keeping the latest value per series and date."""
    return read_current_values(spark, data_dir)


def label_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current values of catalogued series with their market and series name."""
    values = read_current_values(spark, data_dir)
    labelled = observations.label_series(values, read_catalog(spark, data_dir))
    return labelled.select(*observations.CATALOG_COLUMNS, "obs_date", "obs_value")


def filter_series_range(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[str] | None = None,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Return current values of catalogued series in a date range, optionally only for ``series_ids``."""
    selected = observations.filter_series(
        read_current_values(spark, data_dir), series_ids
    )
    values = observations.filter_date_range(selected, start, date_or_today(end))
    catalogued = values.join(read_catalog(spark, data_dir), "series_id", "left_semi")
    return catalogued.select(*OBSERVATION_KEY, "obs_value")


def filter_lookback(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the current values in the four-year lookback window ending on ``as_of``."""
    as_of = date_or_today(as_of)
    values = read_current_values(spark, data_dir).select(*OBSERVATION_KEY, "obs_value")
    return observations.filter_date_range(
        values, observations.lookback_start(as_of), as_of
    )


def align_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the series in the record log into one unfilled wide panel per market."""
    values = read_current_values(spark, data_dir)
    return panel.align_panel(values, read_catalog(spark, data_dir), "record_id")


def business_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Reindex each series to a Monday-to-Friday calendar to show its missing days."""
    records = read_table(spark, data_dir, "observations")
    return observations.business_calendar(records, start, date_or_today(end))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and date ranges per catalogued series, with the shape of its market's panel."""
    values = read_current_values(spark, data_dir)
    return observations.dataset_profile(values, read_catalog(spark, data_dir))


def stale_flag(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Flag catalogued series with no observed value for more than five business days."""
    values = read_current_values(spark, data_dir)
    return observations.stale_series(
        values, read_catalog(spark, data_dir), date_or_today(as_of)
    )


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency, size and latency of each series' deliveries and revisions."""
    return observations.revision_stats(read_table(spark, data_dir, "observations"))


def curve_as_known(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Return each market's point-in-time 2s10s spread at each month start, ignoring later corrections."""
    records = read_table(spark, data_dir, "observations")
    return observations.point_in_time_curve(
        records, read_catalog(spark, data_dir), start, date_or_today(end)
    )
