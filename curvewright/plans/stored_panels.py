"""Jobs that write tables bucketed by market and then join them without a shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curvewright.functions.numeric import spread_2s10s
from curvewright.operators.cross_market import with_lead_lag, with_same_day_correlation
from curvewright.operators.fx import with_returns
from curvewright.operators.observations import filter_date_range
from curvewright.operators.panel import align_panel
from curvewright.operators.reconciliation import panel_breaks, reindex
from curvewright.plans.inputs import (
    DEFAULT_START_DATE,
    date_or_today,
    read_catalog,
    read_current_values,
    read_feed_panel,
)
from curvewright.schema import PANEL_KEY, SPREAD_LEGS
from curvewright.session import cached, make_unique_path, shuffle_partitions
from curvewright.sources.editions import Edition, VersionedStore
from curvewright.sources.tables import (
    read_table,
    num_partitions_for_records,
    num_partitions_for_responses,
)


def store_by_market(
    spark: SparkSession, location: str, buckets: int | None = None, **tables: DataFrame
) -> Edition:
    """Publish tables together with identical bucketing, by default one bucket per shuffle partition."""
    draft = VersionedStore(spark, location).draft()
    for name, table in tables.items():
        draft.write(
            name, table, "by_market", buckets=buckets or shuffle_partitions(spark)
        )
    return draft.publish()


def stored_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Compute ``panel_breaks`` for the two panels last published at ``location``, using only their files."""
    panels = VersionedStore(spark, location).current()
    return panel_breaks(panels.read("log"), panels.read("provider"))


def reconcile_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the record log and provider panels, and return their mismatches.

    Each task compares a whole bucket, so the default bucket count scales with the larger input.
    """
    end = date_or_today(end)
    location = f"{output_dir or make_unique_path(spark, 'store')}/panels"
    buckets = buckets or max(
        shuffle_partitions(spark),
        num_partitions_for_records(read_table(spark, data_dir, "observations")),
        num_partitions_for_responses(read_table(spark, data_dir, "feed_payloads")),
    )
    log_values = filter_date_range(read_current_values(spark, data_dir), start, end)
    log_panel = align_panel(
        log_values, read_catalog(spark, data_dir), "record_id", buckets
    )
    provider_panel = read_feed_panel(spark, data_dir, start, end, buckets)
    store_by_market(spark, location, buckets, log=log_panel, provider=provider_panel)
    return stored_breaks(spark, location)


def stored_cross_market(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the record log's spreads and returns on separate calendars, then correlate the stored tables.

    The result uses the curve's dates. Each return is measured from the previous date in the exchange
    rate's own calendar.
    """
    location = f"{output_dir or make_unique_path(spark, 'store')}/signals"
    catalog = read_catalog(spark, data_dir)
    series_name = col("series_name")
    with cached(read_current_values(spark, data_dir).drop("n_records")) as values:
        yields = align_panel(
            values, catalog.where(series_name.isin(*SPREAD_LEGS)), "record_id"
        )
        rates = align_panel(
            values, catalog.where(series_name == "fx_rate"), "record_id"
        )
        curve = yields.select(*PANEL_KEY, spread_2s10s().alias("spread_2s10s"))
        fx = with_returns(rates).select(*PANEL_KEY, "return_daily")
        stored = store_by_market(spark, location, buckets, curve=curve, fx=fx)
    signals = reindex(stored.read("curve"), stored.read("fx"))
    return with_lead_lag(with_same_day_correlation(signals))
