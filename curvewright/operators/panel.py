"""The market panel: one row per market and date, one column per series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from curvewright.functions.numeric import finite_or_null
from curvewright.operators.observations import latest_values, label_series
from curvewright.operators.timeline import BY_MARKET, FILL_LIMIT, Timeline, forward_fill
from curvewright.schema import PANEL_KEY, SERIES

RECORD_CELLS_SCHEMA = ", ".join(
    f"{name} struct<record_id bigint, obs_value double>" for name in SERIES
)


def clean_panel(panel: DataFrame) -> DataFrame:
    """Validate the columns of an external panel and replace NaN and infinities with null.

    Raises:
        ValueError: If a key or value column is missing.
    """
    present = set(panel.columns)
    missing = [name for name in (*PANEL_KEY, *SERIES) if name not in present]
    if missing:
        raise ValueError(f"The panel lacks these columns: {', '.join(missing)}")
    return panel.select(*PANEL_KEY, *SERIES).withColumns(
        {name: finite_or_null(name) for name in SERIES}
    )


def align_panel(
    values: DataFrame,
    catalog: DataFrame,
    write_id: str | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Pivot each market's series into columns over the union of their dates, without filling gaps.

    ``values`` holds one row per series and date. It is partitioned by market alone, so the pivot
    and all downstream windows need no further shuffle. A task holds all rows of its markets, so
    scale ``min_tasks`` with the input size.

    If two series share a market, name and date, the row with the higher ``write_id`` is kept, such
    as the one from the later response. Without that column the greater value is kept.
    """
    return _pivot(values, catalog, col("obs_value"), write_id or "obs_value", min_tasks)


def align_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pivot the log into a panel whose cells are structs of ``record_id`` and ``obs_value``.

    The later write compares greater, so panels built from different parts of the log can be merged
    in any order.
    """
    return _pivot(
        latest_values(records), catalog, struct("record_id", "obs_value"), "record_id"
    )


def extract_record_values(record_panel: DataFrame) -> DataFrame:
    """Extract ``obs_value`` from each struct cell produced by ``align_records``."""
    return record_panel.withColumns({name: col(name)["obs_value"] for name in SERIES})


def fill_panel(
    panel: DataFrame, limit: int = FILL_LIMIT, timeline: Timeline = BY_MARKET
) -> DataFrame:
    """Forward-fill the first ``limit`` rows of every gap."""
    return forward_fill(panel, timeline, SERIES, limit)


def unpivot_panel(
    panel: DataFrame, timeline: Timeline = BY_MARKET, **columns: str
) -> DataFrame:
    """Unpivot to one row per market, date and ``series_name``.

    Each keyword maps an output column to a source template, where ``{}`` is the series name:
    ``unpivot_panel(panel, obs_value="{}", was_missing="{}_missing")``.
    """
    stack_args = (
        f"'{name}', "
        + ", ".join(template.format(name) for template in columns.values())
        for name in SERIES
    )
    # Unlike unpivot, stack preserves the panel's partitioning by market.
    stack = f"stack({len(SERIES)}, {', '.join(stack_args)}) AS (series_name, {', '.join(columns)})"
    return panel.selectExpr(*timeline.row_key, stack)


def latest_rows(df: DataFrame) -> DataFrame:
    """Return each market's latest row, without filling its nulls from earlier rows."""
    value_columns = [name for name in df.columns if name != "market_id"]
    return df.groupBy("market_id").agg(
        *(max_by(name, "obs_date").alias(name) for name in value_columns)
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each market, ordered by date."""
    return df.withColumn("row_no", BY_MARKET.row_number())


def _pivot(
    values: DataFrame,
    catalog: DataFrame,
    cell: Column,
    precedence: str,
    min_tasks: int = 1,
) -> DataFrame:
    if min_tasks > 1:
        # If the catalog is too large to broadcast, Spark shuffles the values to match its partitions.
        catalog = catalog.repartition(min_tasks, "series_id")
    labelled = BY_MARKET.colocate(label_series(values, catalog, *SERIES), min_tasks)
    ranks = {name: when(col("series_name") == name, col(precedence)) for name in SERIES}
    return labelled.groupBy(*PANEL_KEY).agg(
        *(max_by(cell, ranks[n]).alias(n) for n in SERIES)
    )
