"""Freshness monitoring and alerts for stale feeds."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from curvewright.operators.observations import CATALOG_COLUMNS
from curvewright.session import cached
from curvewright.streaming.job import StreamJob, append_if_not_empty

# Five business days plus a weekend.
STALENESS_THRESHOLD = timedelta(days=7)


class StaleFeedMonitor(StreamJob):
    """Log ``raised`` when a catalogued feed becomes stale, and ``cleared`` when it recovers.

    Staleness is measured from a series' latest ``received_at`` to wall-clock time, so processing an
    old backlog doesn't clear an alert, and a feed with no data is stale from the start. ``clock``
    must return the current time in the same time zone as ``received_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        staleness_threshold: timedelta = STALENESS_THRESHOLD,
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog.select(*CATALOG_COLUMNS)
        self.max_silence = staleness_threshold
        self.clock = clock
        self.status = self.table(
            "status",
            "series_id string, last_received_at timestamp_ntz, is_silent boolean, "
            "checked_at timestamp_ntz",
            ["series_id"],
            max_deltas=8,
        )
        self.alerts = self.log(
            "alerts",
            "series_id string, market_id bigint, series_name string, event string, "
            "last_received_at timestamp_ntz, checked_at timestamp_ntz",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add a heartbeat stream, because Spark triggers no batch while all sources are idle."""
        rate_source = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        heartbeat = rate_source.option("numPartitions", 1).load().select()
        arrivals = stream.select("series_id", "received_at")
        return arrivals.unionByName(heartbeat, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev_status = self.status.read(before=batch_id).select(
            "series_id",
            col("last_received_at").alias("heard_before"),
            col("is_silent").alias("was_silent"),
        )
        with cached(self._changed_status(batch, prev_status)) as changes:
            if self.status.version() < batch_id and changes.isEmpty():
                return
            self.status.upsert(changes, batch_id)
        # Derive alerts from the stored status so a replayed batch doesn't depend on the clock.
        transitions = (
            self.status.read()
            .join(prev_status, "series_id", "left")
            .where(col("is_silent") != coalesce("was_silent", lit(False)))
            .join(self.catalog, "series_id")
        )
        event = when(col("is_silent"), "raised").otherwise("cleared").alias("event")
        alerts = transitions.select(
            *CATALOG_COLUMNS, event, "last_received_at", "checked_at"
        )
        append_if_not_empty(self.alerts, alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _changed_status(self, batch: DataFrame, prev_status: DataFrame) -> DataFrame:
        now = lit(self.clock().isoformat()).cast("timestamp_ntz")
        latest_arrivals = batch.groupBy("series_id").agg(
            F.max("received_at").alias("heard_now")
        )
        last_received_at = greatest("heard_before", "heard_now")
        is_stale = coalesce(last_received_at < now - self.max_silence, lit(True))
        is_unchanged = is_stale.eqNullSafe(col("was_silent"))
        return (
            self.catalog.join(prev_status, "series_id", "left")
            .join(latest_arrivals, "series_id", "left")
            .where(col("heard_now").isNotNull() | ~is_unchanged)
            .select(
                "series_id",
                last_received_at.alias("last_received_at"),
                is_stale.alias("is_silent"),
                now.alias("checked_at"),
            )
        )
