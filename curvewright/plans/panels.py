"""Jobs that sort, snapshot and export the panels."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.operators.panel import latest_rows, with_row_numbers
from curvewright.plans.inputs import read_histories, read_panel
from curvewright.schema import PANEL_KEY, SERIES
from curvewright.session import make_unique_path
from curvewright.sources.editions import publish_single_output
from curvewright.sources.tables import read_table


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest panel row for each market, without filling gaps."""
    return latest_rows(read_panel(spark, data_dir))


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the panels by market, then number and sort each market's rows by ascending date."""
    return with_row_numbers(read_histories(spark, data_dir)).sortWithinPartitions(
        *PANEL_KEY
    )


def sink_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the panels with their market names as CSV and read the output back."""
    location = f"{output_dir or make_unique_path(spark, 'export')}/panel_export"
    markets = read_table(spark, data_dir, "markets")
    enriched = sort_by_date(spark, data_dir).join(markets, "market_id", "left")
    table = enriched.select(*PANEL_KEY, "market_name", *SERIES, "row_no")
    return publish_single_output(table, location, "panels", "csv")
