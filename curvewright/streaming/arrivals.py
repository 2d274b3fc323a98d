"""Streaming jobs that compare each quote with earlier arrivals, in ``quote_id`` order.

Spark's per-key state would route all rows of a hot series to one task. These jobs instead store
their small per-series state in a table and process each batch with ``BlockedSeries``. Each batch
reads the state as of the previous batch, so a retry after a failure produces the same results.

A quote whose id is at or below its series' maximum from earlier batches is a duplicate or is out
of order. It does not affect the results and is written to the ``out_of_order`` table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    greatest,
    isnull,
    lit,
    make_dt_interval,
)

from curvewright.operators.long_series import BEFORE, RunningAggregate, BlockedSeries
from curvewright.operators.lookups import SeriesLookup
from curvewright.operators.quality import OUTLIER_RULE
from curvewright.operators.quotes import clean_quotes, price_outliers
from curvewright.schema import TABLES
from curvewright.session import cached
from curvewright.streaming.job import StreamJob, append_if_not_empty


class _OrderedQuoteJob(StreamJob):
    """Base class for jobs that store a ``last_quote_id`` high-water mark per series."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.out_of_order = self.log("out_of_order", TABLES["quotes"])

    def _set_aside(
        self, batch: DataFrame, progress: SeriesLookup, batch_id: int
    ) -> None:
        rejected = progress.join(batch).where("quote_id <= last_quote_id")
        append_if_not_empty(
            self.out_of_order, rejected.select(*batch.columns).distinct(), batch_id
        )


class OutlierAlerts(_OrderedQuoteJob):
    """Alert on quotes more than four standard deviations from their series' last 90 arrivals."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.alerts = self.log(
            "alerts", "quote_id bigint, series_id string, price double, zscore double"
        )
        self.recent = self.table(
            "recent_quotes",
            "series_id string, age int, quote_id bigint, price double",
            ["series_id", "age"],
            max_deltas=4,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        recent = self.recent.read(before=batch_id)
        last_ids = recent.where(col("age") == 1).select(
            "series_id", col("quote_id").alias("last_quote_id")
        )
        progress = SeriesLookup.of(last_ids, batch)
        self._set_aside(batch, progress, batch_id)
        new_quotes = _filter_unprocessed_quotes(clean_quotes(batch), progress).select(
            "series_id", "quote_id", "price"
        )
        with cached(
            new_quotes.unionByName(recent, allowMissingColumns=True)
        ) as combined:
            outliers = price_outliers(
                BlockedSeries.of(combined, ["series_id"], ["quote_id"])
            )
            alerts = outliers.where(isnull("age"))
            self.alerts.append(
                alerts.select("quote_id", "series_id", "price", "zscore"), batch_id
            )

            # Spark applies the rank limit before the shuffle, so a hot series doesn't cause skew.
            newest_first = Window.partitionBy("series_id").orderBy(desc("quote_id"))
            ranked = combined.withColumn("age", dense_rank().over(newest_first))
            latest = ranked.where(col("age") < OUTLIER_RULE.window).distinct()
            self.recent.upsert(latest, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class LateQuoteSplitter(_OrderedQuoteJob):
    """Route each quote exactly once to ``on_time`` or, if it is late, to ``quarantine``.

    A quote is late if its event time is more than ``max_lag_minutes`` behind that of an earlier
    arrival in its series. A watermark can't do this: it is global and silently drops late rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lag_minutes: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self.max_lag_minutes = max_lag_minutes
        self.on_time = self.log("on_time", TABLES["quotes"])
        self.quarantine = self.log(
            "quarantine", f"{TABLES['quotes']}, newest_seen timestamp_ntz"
        )
        self.progress = self.table(
            "progress",
            "series_id string, last_quote_id bigint, newest_quoted_at timestamp_ntz",
            ["series_id"],
            max_deltas=4,
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev_progress = SeriesLookup.of(self.progress.read(before=batch_id), batch)
        self._set_aside(batch, prev_progress, batch_id)
        series = BlockedSeries.of(
            batch,
            ["series_id"],
            ["quote_id"],
            lambda df: _filter_unprocessed_quotes(df, prev_progress),
        )
        quotes = (
            series.fold(newest_in_batch=RunningAggregate(F.max, "quoted_at", BEFORE))
            .with_columns(newest_seen=greatest("newest_in_batch", "newest_quoted_at"))
            .rows.select(*batch.columns, "newest_seen")
        )
        lag = col("newest_seen") - col("quoted_at")
        max_lag = make_dt_interval(mins=lit(self.max_lag_minutes))
        is_late = coalesce(lag > max_lag, lit(False))
        with cached(quotes):
            self.on_time.append(quotes.where(~is_late).drop("newest_seen"), batch_id)
            self.quarantine.append(quotes.where(is_late), batch_id)
            progress = quotes.groupBy("series_id").agg(
                F.max("quote_id").alias("last_quote_id"),
                F.max(greatest("quoted_at", "newest_seen")).alias("newest_quoted_at"),
            )
            self.progress.upsert(progress, batch_id)

    def result(self) -> DataFrame:
        return self.quarantine.read().select(
            "quote_id", "series_id", "quoted_at", "newest_seen"
        )


def _filter_unprocessed_quotes(quotes: DataFrame, progress: SeriesLookup) -> DataFrame:
    """Join each series' progress and keep the quotes above its high-water mark, if it has one."""
    last_id = col("last_quote_id")
    return progress.join(quotes, "left").where(
        last_id.isNull() | (col("quote_id") > last_id)
    )
