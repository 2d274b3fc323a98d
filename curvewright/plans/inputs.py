"""Input readers and default dates shared by the jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators.feeds import load_observations
from curvewright.operators.observations import latest_values
from curvewright.operators.panel import align_panel, clean_panel
from curvewright.operators.timeline import BY_MARKET
from curvewright.sources.tables import (
    read_responses,
    read_table,
    num_partitions_for_responses,
    repartition_records,
)

# Default start of a date range. The default end is today.
DEFAULT_START_DATE = date(2020, 1, 1)


def date_or_today(day: date | None) -> date:
    """Return ``day``, or today's date if it is None."""
    return day or date.today()


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog that maps each series id to its market and name."""
    return read_table(spark, data_dir, "series_catalog")


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean ``market_panel`` for jobs that process rows independently."""
    return clean_panel(read_table(spark, data_dir, "market_panel"))


def read_histories(
    spark: SparkSession, data_dir: str, end: date | None = None
) -> DataFrame:
    """Read the cleaned ``market_panel`` partitioned by market, optionally up to ``end`` inclusive."""
    panel = read_panel(spark, data_dir)
    return BY_MARKET.colocate(panel.where(panel["obs_date"] <= end) if end else panel)


def read_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest value per series and date from the record log.

    The partition count scales with the size of the log.
    """
    return latest_values(
        repartition_records(read_table(spark, data_dir, "observations"))
    )


def read_feed_panel(
    spark: SparkSession, data_dir: str, start: date, end: date, min_partitions: int = 1
) -> DataFrame:
    """Build the unfilled panel for a date range from the provider's responses.

    The partition count scales with the response volume and carries over to downstream windows and
    aggregations by market.
    """
    responses = read_responses(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    observations = load_observations(responses, start, end)
    return align_panel(
        observations,
        catalog,
        "payload_id",
        max(num_partitions_for_responses(responses), min_partitions),
    )
