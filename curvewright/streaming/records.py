"""Streaming jobs for responses and daily records, which may be late, duplicated or out of order.

Each micro-batch is aggregated by the batch operators and upserted into a table. Values are stored
with their source response or record id and the highest id wins, so arrival order doesn't matter.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, max_by

from curvewright.functions.numeric import finite_or_null, is_finite
from curvewright.functions.regimes import curve_regime
from curvewright.operators.feeds import load_observations
from curvewright.operators.observations import (
    LATE_AFTER_DAYS,
    delivery_delay,
    label_series,
    latest_record,
    series_pivot_aggregates,
    unpack_legs,
)
from curvewright.operators.panel import (
    RECORD_CELLS_SCHEMA,
    align_records,
    extract_record_values,
)
from curvewright.schema import OBSERVATION_KEY, PANEL_KEY, SERIES, SPREAD_LEGS
from curvewright.sources.tables import repartition_responses
from curvewright.streaming.job import StreamJob, deduplicate_stream, write_stateful


class ObservationLoader(StreamJob):
    """Load a stream of responses into a table with one observation per series and date."""

    def __init__(
        self, spark: SparkSession, folder: str, start: date, end: date
    ) -> None:
        super().__init__(spark, folder)
        self.date_range = (start, end)
        self.observations = self.table(
            "observations",
            "series_id string, obs_date date, obs_value double, payload_id bigint",
            OBSERVATION_KEY,
            merge={
                "obs_value": max_by("obs_value", "payload_id"),
                "payload_id": F.max("payload_id"),
            },
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        observations = load_observations(repartition_responses(batch), *self.date_range)
        self.observations.upsert(observations, batch_id)

    def result(self) -> DataFrame:
        return self.observations.read()


class LivePanel(StreamJob):
    """Maintain the unfilled wide panel from a record stream. Each record updates only its cell."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        self.panel = self.table(
            "panel",
            f"market_id bigint, obs_date date, {RECORD_CELLS_SCHEMA}",
            PANEL_KEY,
            merge={name: F.max(name) for name in SERIES},
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.panel.upsert(align_records(batch, self.catalog), batch_id)

    def result(self) -> DataFrame:
        return extract_record_values(self.panel.read())


class LatestCurveSnapshot(StreamJob):
    """Maintain one row per market with its latest 2- and 10-year yields, spread and regime."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        record_type = "struct<obs_date date, record_id bigint, obs_value double>"
        self.board = self.table(
            "board",
            f"market_id bigint, yield_2y {record_type}, yield_10y {record_type}",
            ["market_id"],
            merge={leg: F.max(leg) for leg in SPREAD_LEGS},
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("obs_date").isNotNull() & is_finite("obs_value"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        latest_records = (
            batch.groupBy("series_id")
            .agg(latest_record().alias("record"))
            .transform(label_series, self.catalog, *SPREAD_LEGS)
            .groupBy("market_id")
            .agg(*series_pivot_aggregates(col("record"), *SPREAD_LEGS))
        )
        self.board.upsert(latest_records, batch_id)

    def result(self) -> DataFrame:
        legs = unpack_legs(self.board.read(), "market_id")
        return legs.withColumn("curve_regime", curve_regime("spread_2s10s"))


class QualityMonitor(StreamJob):
    """Count duplicate, undated, missing-value and late records by received date and series name."""

    KEYS = ("received_date", "series_name")
    COUNTS = ("n_records", "n_copies", "n_undated", "n_missing", "n_late")

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        count_columns = ", ".join(f"{name} bigint" for name in self.COUNTS)
        self.counts = self.table(
            "counts",
            f"received_date date, series_name string, {count_columns}",
            self.KEYS,
            merge={name: F.sum(name) for name in self.COUNTS},
            max_deltas=0,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add quality flags, then union all rows with a deduplicated copy flagged ``is_first``."""
        flagged = stream.select(
            "record_id",
            "series_id",
            col("received_at").cast("date").alias("received_date"),
            isnull("obs_date").alias("is_undated"),
            isnull(finite_or_null("obs_value")).alias("is_missing"),
            (delivery_delay() > LATE_AFTER_DAYS).alias("is_late"),
        )
        deduplicated = deduplicate_stream(flagged, "record_id").withColumn(
            "is_first", lit(True)
        )
        return flagged.withColumn("is_first", lit(False)).unionByName(deduplicated)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_first = col("is_first")
        increments = (
            batch.groupBy("received_date", "series_id")
            .agg(
                count_if(is_first).alias("n_records"),
                (count_if(~is_first) - count_if(is_first)).alias("n_copies"),
                count_if(is_first & col("is_undated")).alias("n_undated"),
                count_if(is_first & col("is_missing")).alias("n_missing"),
                count_if(is_first & col("is_late")).alias("n_late"),
            )
            .join(self.catalog.select("series_id", "series_name"), "series_id", "left")
            .fillna({"series_name": "uncatalogued"})
            .groupBy(*self.KEYS)
            .agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        )
        write_stateful(self.counts.upsert, increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()
