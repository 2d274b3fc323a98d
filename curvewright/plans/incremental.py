"""Stored tables that are updated incrementally with upserts instead of full rebuilds."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    equal_null,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from curvewright.operators.curve import CURVE_COLUMNS, with_curve_measures
from curvewright.operators.feeds import load_observations
from curvewright.operators.history import backfill_reports, build_vintages
from curvewright.operators.observations import label_series, filter_valid_records
from curvewright.operators.panel import (
    RECORD_CELLS_SCHEMA,
    align_records,
    fill_panel,
    extract_record_values,
)
from curvewright.operators.report import REPORT_SCHEMA
from curvewright.operators.timeline import BY_MARKET
from curvewright.plans.inputs import (
    DEFAULT_START_DATE,
    date_or_today,
    read_catalog,
    read_current_values,
)
from curvewright.schema import OBSERVATION_KEY, PANEL_KEY, SERIES, TABLES
from curvewright.session import (
    ROWS_PER_TASK,
    cached,
    checkpoint,
    make_unique_path,
    compute_num_partitions,
)
from curvewright.sources.deliveries import taking_new_rows
from curvewright.sources.stored import VERSION, BatchLog, KeyedTable
from curvewright.sources.tables import read_responses, read_table


class ObservationStore:
    """Stores one value per series and date, and how the last load changed it.

    A merge writes only inserted and updated rows. To distinguish unchanged rows from rows absent
    from the load, it also records the load's dates as one array per series.
    """

    SCHEMA = (
        "series_id string, obs_date date, obs_value double, previous_value double, "
        "change_kind string"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, OBSERVATION_KEY)
        self.loads = KeyedTable(
            spark,
            f"{path}/loaded_dates",
            "series_id string, dates array<date>",
            ["series_id"],
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the rows of ``batch``. Incoming nulls also overwrite stored values."""
        version = max(self.table.version(), self.loads.version()) + 1
        previous_columns = col("obs_value").alias("previous_value"), lit(True).alias(
            "found"
        )
        is_new = isnull("found")
        change_kind = when(is_new, "inserted").otherwise("updated").alias("change_kind")
        with cached(batch.select(*OBSERVATION_KEY, "obs_value")) as incoming:
            dates = incoming.groupBy("series_id").agg(
                collect_list("obs_date").alias("dates")
            )
            self.loads.upsert(dates, version)
            table = self.table.read_with_version(n_tasks=self._tasks(incoming.count()))
            stored = table.select(*OBSERVATION_KEY, *previous_columns)
            changes = (
                incoming.join(stored.hint("merge"), OBSERVATION_KEY, "left")
                .where(is_new | ~equal_null("obs_value", "previous_value"))
                .select(*OBSERVATION_KEY, "obs_value", "previous_value", change_kind)
            )
            self.table.upsert(changes, version)

    def read(self) -> DataFrame:
        """Read the table, marking rows absent from the last load as ``kept``."""
        version = self.table.version()
        num_partitions = self._tasks()
        is_older = col(VERSION) < version
        last_load = self.loads.read_with_version(version + 1, num_partitions).where(
            ~is_older
        )
        keys = last_load.select("series_id", explode("dates").alias("obs_date"))
        unmodified_kind = when(col("was_loaded"), "unchanged").otherwise("kept")
        previous_value = when(is_older, col("obs_value")).otherwise(
            col("previous_value")
        )
        change_kind = when(is_older, unmodified_kind).otherwise(col("change_kind"))
        return (
            self.table.read_with_version(version + 1, num_partitions)
            .join(
                keys.withColumn("was_loaded", lit(True)).hint("merge"),
                OBSERVATION_KEY,
                "left",
            )
            .withColumns({"previous_value": previous_value, "change_kind": change_kind})
            .drop(VERSION, "was_loaded")
        )

    def _tasks(self, num_incoming_rows: int = 0) -> int:
        """Return the partition count for joining the table with a load.

        Spark shuffles the load to match the table's partitioning.
        """
        return compute_num_partitions(
            self.table.spark,
            max(self.table.count_stored(), num_incoming_rows),
            ROWS_PER_TASK,
        )


class VintageStore:
    """Stores every version of each series and date's value, with its validity interval (SCD Type 2).

    A late-arriving record can split an existing version, so the store also keeps the source records,
    keyed by id. A merge rebuilds only the histories of the affected series and dates. Adding records
    never reduces the number of versions, so upserting the changed rows is sufficient.

    Both tables are clustered by date, so a merge skips the files for other dates.
    """

    SCHEMA = (
        "series_id string, obs_date date, version_no bigint, obs_value double, n_records bigint, "
        "record_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        clustered_table = partial(KeyedTable, spark, is_clustered=True)
        self.table = clustered_table(
            path, self.SCHEMA, ["obs_date", "series_id", "version_no"]
        )
        self.records = clustered_table(
            f"{path}/records", TABLES["observations"], ["obs_date", "record_id"]
        )

    def merge(self, records: DataFrame) -> None:
        """Merge records with any ids and dates. Idempotent: merging them again writes no rows."""
        incoming = filter_valid_records(records)
        daily_counts = incoming.groupBy("obs_date").count()
        # Safe to collect: there is only one row per date.
        counts_by_date = dict(
            daily_counts.select(col("obs_date").cast("string"), "count").collect()
        )
        if not counts_by_date:
            return
        date_filter = (
            f"obs_date IN ({', '.join(f'DATE {day!r}' for day in counts_by_date)})"
        )
        had_records = self.records.exists()
        keys = self.records.keys
        new_records = incoming.join(
            self.records.read().where(date_filter), keys, "left_anti"
        )
        # Deduplication reuses the shuffle that range-partitions the table's files.
        num_partitions = compute_num_partitions(
            records.sparkSession, sum(counts_by_date.values()), ROWS_PER_TASK
        )
        self.records.upsert(
            new_records.repartitionByRange(num_partitions, *keys).distinct()
        )

        affected_records = self.records.read().where(date_filter)
        if had_records:
            affected_keys = incoming.select(*OBSERVATION_KEY).distinct()
            affected_records = checkpoint(
                affected_records.join(affected_keys, OBSERVATION_KEY, "left_semi")
            )
        rebuilt = build_vintages(affected_records)
        stored = self.table.read().where(date_filter)
        is_unchanged = [
            rebuilt[name].eqNullSafe(stored[name]) for name in rebuilt.columns
        ]
        self.table.upsert(rebuilt.join(stored, is_unchanged, "left_anti"))


class ReportHistory:
    """Stores the summary reports of past daily runs by ``as_of_date``.

    Reports are appended with their run number and become visible once ``runs`` maps their date to
    that number, so each date's reports are replaced atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.reports = BatchLog(
            spark, path, f"as_of_date date, {REPORT_SCHEMA}, run bigint"
        )
        self.runs = KeyedTable(
            spark, f"{path}/runs", "as_of_date date, run bigint", ["as_of_date"]
        )

    def replace(self, reports: DataFrame, as_of_dates: Sequence[date]) -> None:
        """Replace all reports for ``as_of_dates`` with ``reports``, leaving other dates unchanged."""
        run_id = self.reports.version() + 1
        self.reports.append(
            reports.withColumn("run", lit(run_id).cast("bigint")), run_id
        )
        rows = [(day, run_id) for day in set(as_of_dates)]
        self.runs.upsert(
            self.runs.spark.createDataFrame(rows, self.runs.schema).coalesce(1)
        )

    def read(self) -> DataFrame:
        """Read the current reports. ``runs`` has one row per date, so it is safe to broadcast."""
        current_runs = broadcast(self.runs.read())
        return (
            self.reports.read()
            .join(current_runs, ["as_of_date", "run"], "left_semi")
            .drop("run")
        )


class CurveStore:
    """Stores the yield-curve measures derived from the record log.

    Each row includes its source records. A refresh therefore reads only the new records and the
    stored rows for their markets, never the full log, and writes only the changed rows.
    """

    SCHEMA = (
        f"market_id bigint, obs_date date, records struct<{RECORD_CELLS_SCHEMA}>, spread_2s10s double, "
        "spread_5s30s double, spread_2s5s double, spread_2s30s double, term_premium double, "
        "curve_regime string, spread_2s10s_zscore double, is_inverted boolean, "
        "days_inverted bigint, change_kind string"
    )

    # A row is marked as updated when any of these columns changes.
    HEADLINE = ("spread_2s10s", "days_inverted")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, PANEL_KEY)

    def refresh(self, records: DataFrame, catalog: DataFrame) -> None:
        """Merge new, late-arriving or corrected records and propagate their effects to later rows."""
        series = label_series(records.select("series_id").distinct(), catalog)
        affected_markets = series.select("market_id").distinct()
        stored = self.table.read().join(affected_markets, "market_id", "left_semi")
        self.table.upsert(self._changed_rows(align_records(records, catalog), stored))

    def read(self) -> DataFrame:
        """Read the table with each row's ``change_kind`` from the last refresh."""
        version = self.table.version()
        change_kind = when(col(VERSION) < version, "unchanged").otherwise(
            col("change_kind")
        )
        stored = self.table.read_with_version(before=version + 1)
        return stored.select(
            *PANEL_KEY, *CURVE_COLUMNS, change_kind.alias("change_kind")
        )

    def _changed_rows(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        row_values = struct("records", *CURVE_COLUMNS)
        latest_records = {
            name: greatest(name, f"old.records.{name}") for name in SERIES
        }
        panel = (
            incoming.join(
                stored.select(*PANEL_KEY, row_values.alias("old")), PANEL_KEY, "full"
            )
            .withColumns(latest_records)
            .transform(BY_MARKET.colocate)
            .withColumn("records", struct(*SERIES))
        )
        old_headline = struct(*(f"old.{name}" for name in self.HEADLINE))
        change_kind = (
            when(isnull("old"), "inserted")
            .when(equal_null(struct(*self.HEADLINE), old_headline), "unchanged")
            .otherwise("updated")
        )
        return (
            with_curve_measures(fill_panel(extract_record_values(panel)))
            .where(~equal_null(row_values, "old"))
            .select(
                *PANEL_KEY, "records", *CURVE_COLUMNS, change_kind.alias("change_kind")
            )
        )


def upsert_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert observations from the responses and return the table with each row's ``change_kind``.

    If the table doesn't exist yet, it is first seeded from the record log.
    """
    store = ObservationStore(
        spark, f"{output_dir or make_unique_path(spark, 'store')}/observations"
    )
    if not store.table.exists():
        store.merge(read_current_values(spark, data_dir))
    store.merge(
        load_observations(read_responses(spark, data_dir), start, date_or_today(end))
    )
    return store.read()


def refresh_curve_table(
    spark: SparkSession,
    data_dir: str,
    *,
    build_before: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored curve table with all unprocessed records.

    With ``build_before``, a new table is first built from the records received before that day, so
    that ``change_kind`` reflects the remaining records. Adding a series to the catalog later does
    not backfill its earlier records; build a new table in that case.
    """
    store = CurveStore(
        spark, f"{output_dir or make_unique_path(spark, 'store')}/curves"
    )
    refresh = partial(store.refresh, catalog=read_catalog(spark, data_dir))
    _merge_new_files(store.table, refresh, data_dir, build_before)
    measures = ("spread_2s10s", "curve_regime", "spread_2s10s_zscore", "days_inverted")
    return store.read().select(*PANEL_KEY, *measures, "change_kind")


def observation_vintages(
    spark: SparkSession,
    data_dir: str,
    *,
    build_before: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all unprocessed records into the stored vintage history.

    With ``build_before``, a new history is first built from the records received before that day.
    """
    store = VintageStore(
        spark, f"{output_dir or make_unique_path(spark, 'store')}/vintages"
    )
    _merge_new_files(store.table, store.merge, data_dir, build_before)
    return store.table.read()


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of_dates: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill point-in-time reports for ``as_of_dates`` and return the full report history.

    The result summarises the 18 stored quality measures as the maximum null rate, the maximum
    staleness and the total outlier count.
    """
    as_of_dates = as_of_dates or [date.today()]
    history = ReportHistory(
        spark, f"{output_dir or make_unique_path(spark, 'store')}/reports"
    )
    records = read_table(spark, data_dir, "observations")
    catalog = read_catalog(spark, data_dir)
    history.replace(backfill_reports(records, catalog, as_of_dates), as_of_dates)

    def get_quality_columns(measure: str) -> list[Column]:
        return [col(f"data_quality.{name}_{measure}") for name in SERIES]

    return history.read().select(
        "as_of_date",
        "market_id",
        "report_date",
        "yield_curve.*",
        "fx.*",
        greatest(*get_quality_columns("null_pct")).alias("max_null_pct"),
        greatest(*get_quality_columns("days_stale")).alias("max_days_stale"),
        sum(get_quality_columns("outliers")).alias("n_outliers"),
    )


def _merge_new_files(
    table: KeyedTable,
    merge: Callable[[DataFrame], None],
    data_dir: str,
    build_before: date | None,
) -> None:
    """Merge the log files not yet processed for this table. After a failure, the next run retries them."""
    with taking_new_rows(
        table.spark, data_dir, "observations", f"{table.path}/taken"
    ) as records:
        if build_before and not table.exists():
            is_before_cutoff = col("received_at") < lit(build_before).cast(
                "timestamp_ntz"
            )
            merge(records.where(is_before_cutoff))
            records = records.where(~is_before_cutoff)
        merge(records)
