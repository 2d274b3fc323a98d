"""Operators on the record log: latest values, catalog labels, calendars, freshness and revisions.

A series that is polled all day can have any number of records per date. Every operator here
therefore starts with an aggregation, which reduces such a series before any shuffle or join.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from curvewright.functions.dates import month_start, business_days, count_business_days
from curvewright.functions.numeric import finite_or_null, is_finite, spread_2s10s
from curvewright.operators.timeline import BY_SERIES, Timeline
from curvewright.schema import OBSERVATION_KEY, SPREAD_LEGS

CATALOG_COLUMNS = ("series_id", "market_id", "series_name")

# A daily run reads four years of history.
LOOKBACK_DAYS = 4 * 365
STALE_AFTER_WEEKDAYS = 5
LATE_AFTER_DAYS = 5


def lookback_start(as_of: date, days: int = LOOKBACK_DAYS) -> date:
    """Return the first date of the lookback window for a run on ``as_of``."""
    return as_of - timedelta(days=days)


def filter_date_range(rows: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows dated from ``start`` to ``end`` inclusive."""
    return rows.where(col("obs_date").between(start, end))


def filter_series(rows: DataFrame, series_ids: Sequence[str] | None) -> DataFrame:
    """Keep rows of the given series, or all rows if None. The filter is pushed down to the scan."""
    return (
        rows
        if series_ids is None
        else rows.where(col("series_id").isin(list(series_ids)))
    )


def label_series(rows: DataFrame, catalog: DataFrame, *names: str) -> DataFrame:
    """Inner join the catalog to add market and series name, optionally filtering to ``names``.

    The catalog grows with the data, so the join has no hint: Spark broadcasts it only while it is
    under the size threshold, and otherwise splits skewed partitions.
    """
    return rows.join(catalog_entries(catalog, *names), "series_id")


def catalog_entries(catalog: DataFrame, *names: str) -> DataFrame:
    """Select the id, market and name of each series, optionally filtering to ``names``."""
    entries = catalog.select(*CATALOG_COLUMNS)
    return entries.where(col("series_name").isin(*names)) if names else entries


def series_pivot_aggregates(value: Column, *names: str) -> list[Column]:
    """Build aggregates that pivot labelled rows to one column per series, with its max ``value``."""
    return [
        F.max(when(col("series_name") == name, value)).alias(name) for name in names
    ]


def latest_values(records: DataFrame) -> DataFrame:
    """Return the latest value per series and date, with its ``record_id`` and the record count.

    Records without a date or value are ignored, so a later null does not overwrite a value. A later
    NaN or infinity does overwrite it, and is returned as null.
    """
    return (
        filter_valid_records(records)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            finite_or_null(max_by("obs_value", "record_id")).alias("obs_value"),
            F.max("record_id").alias("record_id"),
            count_distinct("record_id").alias("n_records"),
        )
    )


def business_calendar(records: DataFrame, start: date, end: date) -> DataFrame:
    """Return a row per series and business day in the range, flagging nulls with ``is_gap``."""
    # Repartition first: Spark would coalesce the ids into a few tasks, ignoring the explode fan-out.
    series = BY_SERIES.colocate(records.select("series_id").distinct())
    date_spine = series.withColumn("obs_date", explode(business_days(start, end)))
    values = latest_values(filter_date_range(records, start, end))
    return date_spine.join(values.hint("merge"), OBSERVATION_KEY, "left").select(
        *OBSERVATION_KEY, "obs_value", col("obs_value").isNull().alias("is_gap")
    )


def dataset_profile(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each catalogued series' row count and date range, and its market's panel dimensions.

    A series' dates are stored as bitmaps of 64 days per row. A market's dates are the bitwise OR
    of these, so no task has to hold a key for every market and date.
    """
    epoch_day = unix_date("obs_date")
    date_buckets = values.groupBy(
        "series_id", shiftright(epoch_day, 6).alias("span")
    ).agg(
        count("*").alias("n_obs"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
        bit_or(expr("shiftleft(1L, unix_date(obs_date) & 63)")).alias("days"),
    )
    series_stats = date_buckets.groupBy("series_id").agg(
        F.sum("n_obs").alias("n_obs"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    series = catalog.select(*CATALOG_COLUMNS).join(series_stats, "series_id", "left")
    n_series = count_distinct(when(isnotnull("n_obs"), col("series_id")))
    panel_shapes = (
        label_series(date_buckets, catalog)
        .groupBy("market_id", "span")
        .agg(bit_count(bit_or("days")).alias("n_rows"))
        .groupBy("market_id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(series.groupBy("market_id").agg(n_series.alias("n_series")), "market_id")
    )
    return (
        series.join(panel_shapes, "market_id", "left")
        .fillna(0, ["n_obs", "n_rows", "n_series"])
        .select(*series.columns, "n_rows", "n_series")
    )


def stale_series(
    values: DataFrame,
    catalog: DataFrame,
    as_of: date,
    max_weekdays: int = STALE_AFTER_WEEKDAYS,
) -> DataFrame:
    """Return each catalogued series' last non-null date up to ``as_of`` and whether it is stale."""
    last_seen = (
        values.where(col("obs_value").isNotNull() & (col("obs_date") <= as_of))
        .groupBy("series_id")
        .agg(F.max("obs_date").alias("last_date"))
    )
    return (
        catalog.select(*CATALOG_COLUMNS)
        .join(last_seen, "series_id", "left")
        .withColumn("weekdays_stale", count_business_days("last_date", lit(as_of)))
        .withColumn(
            "is_stale", coalesce(col("weekdays_stale") > max_weekdays, lit(True))
        )
    )


def delivery_delay() -> Column:
    """Return the calendar days from a record's ``obs_date`` to the day it was received."""
    return datediff(col("received_at").cast("date"), "obs_date").cast("bigint")


def revision_stats(
    records: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarise the number and size of revisions and the initial delivery delays per series."""
    first = min_by("obs_value", "record_id")
    final = max_by("obs_value", "record_id")
    daily_stats = (
        records.where(col("obs_date").isNotNull() & is_finite("obs_value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            count_distinct("record_id").alias("n_records"),
            F.abs(final - first).alias("revision"),
            min_by(delivery_delay(), "record_id").alias("delay"),
        )
    )
    return daily_stats.groupBy("series_id").agg(
        count("*").alias("n_dates"),
        F.sum("n_records").alias("n_records"),
        count_if(col("revision") > 0).alias("n_revised"),
        F.max("revision").alias("max_revision"),
        count_if(col("delay") > late_after_days).alias("n_late"),
        F.max("delay").alias("max_delay_days"),
    )


def latest_record() -> Column:
    """Aggregate to the record with the latest date, breaking ties by the highest ``record_id``."""
    return F.max(struct("obs_date", "record_id", "obs_value"))


def unpack_legs(rows: DataFrame, *keys: str) -> DataFrame:
    """Flatten the ``latest_record`` structs ``yield_2y`` and ``yield_10y`` and add their spread."""
    return rows.select(
        *keys,
        col("yield_2y.obs_date").alias("date_2y"),
        finite_or_null("yield_2y.obs_value").alias("yield_2y"),
        col("yield_10y.obs_date").alias("date_10y"),
        finite_or_null("yield_10y.obs_value").alias("yield_10y"),
    ).withColumn("spread_2s10s", spread_2s10s())


def point_in_time_curve(
    records: DataFrame, catalog: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Return each market's latest 2-year and 10-year yield as known at the start of each month.

    A record is known once both its observation and arrival dates are before the cutoff. Each record
    is assigned to the first such cutoff, and a running maximum carries it forward, so the log is
    scanned once regardless of the number of cutoffs.
    """
    if first_cutoff.day != 1 or first_cutoff > last_cutoff:
        raise ValueError(
            "The first cutoff must be the first of a month, and not after the last."
        )
    known_on = greatest(col("received_at").cast("date"), "obs_date")
    effective_cutoff = greatest(add_months(month_start(known_on), 1), lit(first_cutoff))
    updates = (
        filter_valid_records(records)
        .groupBy("series_id", effective_cutoff.alias("cutoff_date"))
        .agg(latest_record().alias("record"))
        .transform(label_series, catalog, *SPREAD_LEGS)
        .groupBy("market_id", "cutoff_date")
        .agg(*series_pivot_aggregates(col("record"), *SPREAD_LEGS))
    )
    months = sequence(lit(first_cutoff), lit(last_cutoff), expr("INTERVAL 1 MONTH"))
    cutoffs = (
        catalog.select("market_id")
        .distinct()
        .withColumn("cutoff_date", explode(months))
    )
    running_window = Timeline(("market_id",), "cutoff_date").so_far
    snapshots = cutoffs.join(updates, ["market_id", "cutoff_date"], "left").withColumns(
        {leg: F.max(leg).over(running_window) for leg in SPREAD_LEGS}
    )
    return unpack_legs(snapshots, "market_id", "cutoff_date")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records with a non-null date and value, including NaN and infinite values."""
    return records.where(col("obs_date").isNotNull() & col("obs_value").isNotNull())
