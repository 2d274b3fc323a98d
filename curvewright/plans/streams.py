"""Run a streaming job over all currently available input and return its output.

When rerun with the same ``output_dir``, a job resumes and processes only new files. To run a job
continuously, call ``start`` on its class in ``curvewright.streaming``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curvewright.plans.inputs import DEFAULT_START_DATE, read_catalog
from curvewright.session import make_unique_path
from curvewright.sources.tables import stream_table
from curvewright.streaming.arrivals import LateQuoteSplitter, OutlierAlerts
from curvewright.streaming.panels import LiveLeadLag, LiveVolatility, RegimeAlerts
from curvewright.streaming.quotes import QuoteBars, QuoteSessions, SpreadJoin
from curvewright.streaming.records import (
    LatestCurveSnapshot,
    LivePanel,
    ObservationLoader,
    QualityMonitor,
)
from curvewright.streaming.silence import StaleFeedMonitor

# Maximum files per micro-batch, so a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 1000


def stream_load_series(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally load feed responses into an observation table, applying corrections.

    There is no upper date bound unless ``end`` is set, because a stream can't recover dropped rows.
    """
    job = ObservationLoader(
        spark, _resolve_output_dir(spark, output_dir), start, end or date.max
    )
    return job.catch_up(stream_table(spark, data_dir, "feed_payloads", files_per_batch))


def stream_market_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the wide panel, handling late, duplicate and corrected records."""
    job = LivePanel(
        spark, _resolve_output_dir(spark, output_dir), read_catalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "observations", files_per_batch))


def stream_latest_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a snapshot of each market's latest 2s10s spread and curve regime."""
    job = LatestCurveSnapshot(
        spark, _resolve_output_dir(spark, output_dir), read_catalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "observations", files_per_batch))


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor incoming records for duplicates, missing values and late arrivals."""
    job = QualityMonitor(
        spark, _resolve_output_dir(spark, output_dir), read_catalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "observations", files_per_batch))


def stream_stale_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raise an alert when a feed goes stale, and clear it when data resumes."""
    job = StaleFeedMonitor(
        spark, _resolve_output_dir(spark, output_dir), read_catalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "observations", files_per_batch))


def stream_regime_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert whenever a market's curve regime changes."""
    job = RegimeAlerts(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "market_panel", files_per_batch))


def stream_fx_volatility(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally compute returns and realised volatility for each new day."""
    job = LiveVolatility(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "market_panel", files_per_batch))


def stream_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit each day's lead-lag correlation once the following five days are available."""
    job = LiveLeadLag(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "market_panel", files_per_batch))


def stream_quote_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate quotes and aggregate them into 15-minute bars by event time."""
    job = QuoteBars(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_quote_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Group each feed's quotes into sessions to expose gaps in activity."""
    job = QuoteSessions(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_spread_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join the 2-year and 10-year quotes into a table of fresh spreads."""
    job = SpreadJoin(
        spark, _resolve_output_dir(spark, output_dir), read_catalog(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on each incoming quote that is an outlier among the last 90 in its series."""
    job = OutlierAlerts(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_late_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Split quotes into on-time and quarantine tables, and return the quarantined rows."""
    job = LateQuoteSplitter(spark, _resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or make_unique_path(spark, "stream")
