"""Tests that streams match batch results across micro-batch boundaries, restarts and crashes."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from curvewright.plans import sql
from curvewright.sources import stored
from curvewright.sources.tables import stream_table
from curvewright.streaming.arrivals import LateQuoteSplitter, OutlierAlerts
from curvewright.streaming.panels import LiveLeadLag, LiveVolatility, RegimeAlerts
from curvewright.streaming.quotes import QuoteBars, QuoteSessions, SpreadJoin
from curvewright.streaming.silence import StaleFeedMonitor
from tests.support import (
    make_arrow_table,
    timestamp_at,
    collect_column,
    day,
    make_df,
    make_panel_rows,
    run_sql,
)

# Maps each stream to its input table and the column that must not decrease across batches.
INPUTS = {
    "stream_load_series": ("feed_payloads", None),
    "stream_market_panel": ("observations", None),
    "stream_latest_curve": ("observations", None),
    "stream_quality_counts": ("observations", None),
    "stream_regime_changes": ("market_panel", "obs_date"),
    "stream_fx_volatility": ("market_panel", "obs_date"),
    "stream_lead_lag": ("market_panel", "obs_date"),
    "stream_quote_bars": ("quotes", None),
    "stream_quote_sessions": ("quotes", None),
    "stream_spread_join": ("quotes", None),
    "stream_outlier_alerts": ("quotes", "quote_id"),
    "stream_late_quotes": ("quotes", "quote_id"),
}


class StreamInputDir:
    """A streaming source directory that gains one Parquet file per `deliver` call."""

    def __init__(self, folder, table):
        self.data_dir, self.table = str(folder), table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def deliver(self, rows):
        rows = make_arrow_table(self.table, rows) if isinstance(rows, list) else rows
        # Spark ignores files with a leading underscore, so it never reads a partial write.
        staging_path = self.files / "_incoming"
        pq.write_table(rows, staging_path)
        staging_path.rename(self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def run(self, job, rows):
        """Write the rows as a new input file and run the job from its checkpoint."""
        self.deliver(rows)
        return job.catch_up(stream_table(job.spark, self.data_dir, self.table))


def make_quote_row(quote_id, minute, price=1.0, series_id="S"):
    return quote_id, series_id, timestamp_at(minute), price, timestamp_at(minute)


def test_bars_include_late_quotes_and_ignore_duplicates(spark, tmp_path):
    source = StreamInputDir(tmp_path, "quotes")
    job = QuoteBars(spark, str(tmp_path / "job"))
    source.run(
        job,
        [
            make_quote_row(1, 5, 2.0),
            make_quote_row(2, 15, 3.0),
            make_quote_row(3, 9000, 4.0),
        ],
    )
    bars = (
        source.run(job, [make_quote_row(1, 5, 2.0), make_quote_row(4, 0, -1.0)])
        .orderBy("window_start")
        .collect()
    )
    assert len(bars) == 3
    assert tuple(bars[0]) == ("S", timestamp_at(0), -1.0, 2.0, -1.0, 2.0, 2)


def test_late_quote_merges_two_sessions(spark, tmp_path):
    source = StreamInputDir(tmp_path, "quotes")
    job = QuoteSessions(spark, str(tmp_path / "job"))
    sessions_df = source.run(job, [make_quote_row(1, 0), make_quote_row(2, 60)])
    assert collect_column(sessions_df, "silence_seconds", order="session_start") == [
        None,
        3600,
    ]
    assert source.run(job, [make_quote_row(3, 30)]).collect() == [
        ("S", timestamp_at(0), timestamp_at(60), 3, None)
    ]


def test_spread_join_matches_late_arriving_quotes(spark, tmp_path):
    legs = [("short", 1, "yield_2y", None), ("long", 1, "yield_10y", None)]
    job = SpreadJoin(
        spark, str(tmp_path / "job"), make_df(spark, "series_catalog", legs)
    )
    source = StreamInputDir(tmp_path, "quotes")

    def run_and_get_partner_ids(*quotes):
        return collect_column(
            source.run(job, list(quotes)), "partner_quote_id", order="quote_id"
        )

    assert run_and_get_partner_ids(
        make_quote_row(1, 40, series_id="long"), make_quote_row(2, 9, series_id="short")
    ) == [None]
    assert run_and_get_partner_ids(make_quote_row(3, 10, series_id="short")) == [3]
    assert run_and_get_partner_ids(make_quote_row(4, 41, series_id="short")) == [3]
    assert run_and_get_partner_ids(make_quote_row(5, 40, series_id="short")) == [5]


def test_each_quote_is_either_on_time_or_quarantined(spark, tmp_path):
    source = StreamInputDir(tmp_path, "quotes")
    job = LateQuoteSplitter(spark, str(tmp_path / "job"))
    source.run(
        job, [make_quote_row(1, 60), make_quote_row(2, 50), make_quote_row(3, 49)]
    )
    late_df = source.run(
        job,
        [
            make_quote_row(3, 49),
            make_quote_row(4, 0, series_id="T"),
            make_quote_row(5, 45, None),
        ],
    )
    assert collect_column(late_df, "quote_id", order="quote_id") == [3, 5]
    assert collect_column(job.on_time.read(), "quote_id", order="quote_id") == [1, 2, 4]


@pytest.mark.parametrize("job_class", [LateQuoteSplitter, OutlierAlerts])
def test_out_of_order_quote_is_quarantined(spark, tmp_path, job_class):
    source = StreamInputDir(tmp_path, "quotes")
    job = job_class(spark, str(tmp_path / "job"))
    source.run(job, [make_quote_row(1, 0), make_quote_row(3, 2)])
    assert not job.out_of_order.exists()
    source.run(job, [make_quote_row(2, 1), make_quote_row(4, 3)])
    assert job.out_of_order.read().collect() == [make_quote_row(2, 1)]


@pytest.mark.parametrize("job_class", [LiveLeadLag, LiveVolatility, RegimeAlerts])
def test_out_of_order_panel_row_is_quarantined(spark, tmp_path, job_class):
    source = StreamInputDir(tmp_path, "market_panel")
    job = job_class(spark, str(tmp_path / "job"))
    rows = make_panel_rows(
        yield_2y=[1, 1, 1, 1], yield_10y=[2, 2, 2, 2], fx_rate=[1, 100, 3, 4]
    )
    source.run(job, rows[::2])
    source.run(job, rows[1::2])
    (late_row,) = job.out_of_order.read().collect()
    assert (late_row.obs_date, late_row[-1]) == (day(1), 100)


def test_lead_lag_emits_row_after_five_subsequent_rows_arrive(spark, tmp_path):
    source = StreamInputDir(tmp_path, "market_panel")
    job = LiveLeadLag(spark, str(tmp_path / "job"))
    rows = make_panel_rows(fx_rate=range(1, 8))
    assert source.run(job, rows[:5]).isEmpty()
    assert collect_column(source.run(job, rows[4:]), "obs_date") == [day(0), day(1)]


def test_running_query_processes_new_files(spark, tmp_path):
    source = StreamInputDir(tmp_path, "market_panel")
    job = RegimeAlerts(spark, str(tmp_path / "job"))
    rows = make_panel_rows(yield_2y=[1, 1, None, 1], yield_10y=[3, 3, 3, 1])
    source.deliver(rows[:3])
    query = job.start(
        stream_table(spark, source.data_dir, source.table), every="1 second"
    )
    try:
        query.processAllAvailable()
        source.deliver(rows[3:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().collect() == [(1, day(3), "steep", "inverted", 0.0, 2)]


def test_stale_feed_alert_is_raised_once_without_input_and_cleared_by_fresh_data(
    spark, tmp_path
):
    now = [timestamp_at(0)]
    entries = [("S", 1, "fx_rate", None), ("never heard", 1, "yield_2y", None)]
    catalog_df = make_df(spark, "series_catalog", entries)
    job = StaleFeedMonitor(
        spark, str(tmp_path / "job"), catalog_df, timedelta(hours=1), lambda: now[0]
    )
    source = StreamInputDir(tmp_path, "observations")

    def run_monitor_at(minute, *received_minutes):
        now[0] = timestamp_at(minute)
        for received_minute in received_minutes:
            source.deliver(
                [(received_minute, "S", day(0), 1.0, timestamp_at(received_minute))]
            )
        alerts = job.catch_up(
            stream_table(spark, source.data_dir, source.table)
        ).collect()
        return [
            (alert.series_id, alert.event)
            for alert in alerts
            if alert.checked_at == now[0]
        ]

    assert run_monitor_at(10, 5) == [("never heard", "raised")]
    assert run_monitor_at(65) == [] and job.status.version() == 0
    assert run_monitor_at(66) == [("S", "raised")]
    assert run_monitor_at(200, 20) == []
    assert run_monitor_at(210, 205) == [("S", "cleared")]
