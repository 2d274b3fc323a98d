"""Streaming jobs for unordered quotes: OHLC bars, sessions and an as-of join of the spread legs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    max_by,
    min_by,
    struct,
    when,
)

from curvewright.functions.dates import time_bucket_start
from curvewright.operators.quotes import (
    MAX_QUOTE_AGE,
    QUOTE_ORDER,
    clean_quotes,
    asof_spreads,
    market_quotes,
    priced,
    quote_date,
)
from curvewright.operators.timeline import Timeline
from curvewright.schema import SPREAD_LEGS
from curvewright.session import cached
from curvewright.streaming.job import StreamJob, deduplicate_stream, write_stateful


class QuoteBars(StreamJob):
    """Maintain OHLC bars per series and tumbling window. A late quote updates its bar."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, minutes: int = 15) -> None:
        super().__init__(spark, folder)
        self.minutes = minutes
        self.bars = self.table(
            "bars",
            "series_id string, window_start timestamp_ntz, open_price double, high_price double, "
            "low_price double, close_price double, n_quotes bigint",
            ["series_id", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _aggregate_windows(
            stream,
            self.minutes,
            min_by("price", struct(*QUOTE_ORDER)).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", struct(*QUOTE_ORDER)).alias("close_price"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_stateful(self.bars.upsert, batch, batch_id)

    def result(self) -> DataFrame:
        return self.bars.read()


class QuoteSessions(StreamJob):
    """Sessionise each series' quotes, splitting on gaps longer than ``gap_minutes``.

    Spark's session windows merge all of a series' quotes in one task and don't support update mode.
    This job instead stores the first and last quote time per tumbling window of ``gap_minutes``. A
    session can't break inside such a window, so sessions derive from at most a few dozen rows a day.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.activity = self.table(
            "activity",
            "series_id string, window_start timestamp_ntz, first_at timestamp_ntz, "
            "last_at timestamp_ntz, n_quotes bigint",
            ["series_id", "window_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        first = F.min("quoted_at").alias("first_at")
        last = F.max("quoted_at").alias("last_at")
        return _aggregate_windows(stream, self.gap_minutes, first, last)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_stateful(self.activity.upsert, batch, batch_id)

    def result(self) -> DataFrame:
        timeline = Timeline(("series_id",), "window_start")
        gap = col("first_at") - timeline.lag("last_at")
        session_gap = when(gap > timedelta(minutes=self.gap_minutes), gap)
        return (
            self.activity.read()
            .withColumn("silence", session_gap.cast("decimal(20, 6)").cast("double"))
            .withColumn("session_no", count("silence").over(timeline.so_far))
            .groupBy("series_id", "session_no")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                F.sum("n_quotes").alias("n_quotes"),
                F.max("silence").alias("silence_seconds"),
            )
            .drop("session_no")
        )


class SpreadJoin(StreamJob):
    """As-of join each 10-year quote to its market's latest 2-year quote in the prior 30 minutes.

    A stream-stream join would emit every pair in that interval and could never update a match. This
    job instead stores both legs and recomputes the 30-minute buckets a batch may have affected.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        # Cluster by date so each file covers few dates and date filters can skip unrelated files.
        self.legs = self.table(
            "legs",
            "quote_id bigint, market_id bigint, series_name string, quoted_at timestamp_ntz, "
            "price double, quote_date date",
            ["quote_date", "quote_id"],
            is_clustered=True,
        )
        self.spreads = self.table(
            "spreads",
            "quote_id bigint, market_id bigint, quoted_at timestamp_ntz, partner_quote_id bigint, "
            "spread_2s10s double",
            ["quote_id"],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_legs = (
            market_quotes(batch, self.catalog, SPREAD_LEGS).drop("series_id").distinct()
        )
        with cached(new_legs.withColumn("quote_date", quote_date())) as incoming:
            # A new quote can affect 10-year quotes up to one bucket later, and recomputing needs
            # 2-year quotes from one bucket earlier. Only distinct dates are collected, so the list
            # stays small.
            required = _offset_time_buckets(incoming, (-1, 0, 1))
            affected = _offset_time_buckets(incoming, (0, 1))
            dates_df = required.select(col("slot").cast("date")).distinct()
            dates = [row.slot for row in dates_df.collect()]
            if not dates:
                return
            self.legs.upsert(incoming, batch_id)
            pruned_legs = self.legs.read().where(col("quote_date").isin(dates))
            with cached(_filter_by_time_buckets(pruned_legs, required)) as candidates:
                self.spreads.upsert(
                    _filter_by_time_buckets(asof_spreads(candidates), affected),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.spreads.read()


def _aggregate_windows(
    stream: DataFrame, minutes: int, *aggregates: Column
) -> DataFrame:
    """Aggregate and count deduplicated, priced quotes per series and event-time window."""
    return (
        deduplicate_stream(clean_quotes(priced(stream)), "quote_id")
        .groupBy(
            "series_id", time_bucket_start("quoted_at", minutes).alias("window_start")
        )
        .agg(*aggregates, count("*").alias("n_quotes"))
    )


def _time_bucket() -> Column:
    return time_bucket_start("quoted_at", MAX_QUOTE_AGE // timedelta(minutes=1))


def _offset_time_buckets(quotes: DataFrame, offsets: tuple[int, ...]) -> DataFrame:
    """Return each market's distinct time buckets at the given bucket offsets from its quotes."""
    shifted = array(*(_time_bucket() + offset * MAX_QUOTE_AGE for offset in offsets))
    return quotes.select("market_id", explode(shifted).alias("slot")).distinct()


def _filter_by_time_buckets(quotes: DataFrame, buckets: DataFrame) -> DataFrame:
    matched = quotes.withColumn("slot", _time_bucket()).join(
        buckets, ["market_id", "slot"], "left_semi"
    )
    return matched.select(*quotes.columns)
