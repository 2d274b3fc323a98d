"""A month-partitioned store of current values, loaded incrementally from the record log."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    ifnull,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    trunc,
    when,
    zeroifnull,
)

from curvewright.functions.numeric import finite_or_null
from curvewright.operators.observations import (
    lookback_start,
    filter_series,
    filter_date_range,
)
from curvewright.operators.timeline import Timeline
from curvewright.plans.inputs import DEFAULT_START_DATE, date_or_today
from curvewright.schema import OBSERVATION_KEY, TABLES
from curvewright.session import (
    ROWS_PER_TASK,
    checkpoint,
    make_unique_path,
    small_splits,
    compute_num_partitions,
)
from curvewright.sources.deliveries import FILE_SCHEMA, read_unprocessed_files
from curvewright.sources.editions import Draft, VersionedStore
from curvewright.sources.folders import list_file_names

PERIOD = "period_name"
MONTH = "month"
LATEST = "is_latest"
UNDATED, WHOLE_STORE = "undated", "all"

# Per-period metrics: the row counts of a run, and the stored totals after it.
RUN_METRICS = ("n_taken", "n_rejected", "n_inserted", "n_changed")
SNAPSHOT_METRICS = ("n_stored", "value_sum")

PERIOD_WRITE_OPTIONS = {"partition_by": [PERIOD], "compression": "zstd"}

RECORD_SCHEMA = f"{TABLES['observations']}, {PERIOD} string"
VALUE_SCHEMA = f"series_id string, obs_date date, obs_value double, record_id bigint, {PERIOD} string"
LEDGER_SCHEMA = (
    f"run_no int, {PERIOD} string, n_taken bigint, n_rejected bigint, n_inserted bigint, "
    "n_changed bigint, n_stored bigint, value_sum double"
)


class MonthlyStore:
    """A store of the latest value for each series and date, across all ingested records.

    Each run publishes one version with four outputs: the log ``files`` it read, the new ``records``
    in those files, the ``values`` of the changed months, and its ``ledger`` rows. Its manifest also
    maps each month to the version that holds it. Values, ledger and progress are therefore
    committed atomically, and an interrupted run can safely be retried.

    A run reads only the new files and the months they affect, and rewrites only the months with
    upserted records. It shuffles its records once, and reshuffles only those that must be merged
    into an existing month. Only one row per month is collected to the driver.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.runs = VersionedStore(spark, location)

    def catch_up(self, data_dir: str) -> None:
        """Ingest all records of the ``observations`` table that no earlier run has processed."""
        run, months = self.runs.draft(), self._months()
        processed_files = self.runs.read_all("files", FILE_SCHEMA)
        batch = read_unprocessed_files(
            self.spark, data_dir, "observations", processed_files
        )
        run.write("files", batch.files)
        run.write("records", self._new_records(batch.rows), **PERIOD_WRITE_OPTIONS)
        metrics = self._merge(run)

        for period, row in metrics.items():
            if row["n_won"]:
                months[period] = {"edition": run.name} | {
                    name: row[name] for name in SNAPSHOT_METRICS
                }
        metrics[WHOLE_STORE] = _sum_metrics(
            metrics.values(), RUN_METRICS
        ) | _sum_metrics(months.values(), SNAPSHOT_METRICS)
        ledger = [
            (
                run.number,
                period,
                *map(row.get, RUN_METRICS),
                row["n_stored"],
                float(row["value_sum"]),
            )
            for period, row in metrics.items()
        ]
        run.write(
            "ledger", self.spark.createDataFrame(ledger, LEDGER_SCHEMA).repartition(1)
        )
        run.facts["months"] = months
        run.publish()

    def last_run(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        return self.runs.next_number() - 1

    def values(self, run_no: int | None = None) -> DataFrame:
        """Return the values and their ``record_id`` as of a run, by default the latest.

        Filtering on ``PERIOD`` prunes partitions.
        """
        return self._read_values(self._folders(run_no))

    def changes(self, since_run: int, until_run: int | None = None) -> DataFrame:
        """Return the net changes between the snapshots of ``since_run`` and ``until_run``.

        Each series and date appears at most once, as ``inserted`` or as ``changed`` from its
        ``old_value``; a value that was changed and then reverted has no row. Only the months
        rewritten between the two runs are read. Run 0 is the empty store.
        """
        old_paths = self._folders(since_run)
        new_paths = self._folders(until_run)
        old_df = self._read_values(old_paths - new_paths).select(
            *OBSERVATION_KEY,
            col("obs_value").alias("old_value"),
            lit("changed").alias("kind"),
        )
        change_kind = ifnull("kind", lit("inserted")).alias("change_kind")
        return (
            self._read_values(new_paths - old_paths)
            .join(old_df, list(OBSERVATION_KEY), "left")
            .where(isnull("kind") | ~equal_null("obs_value", "old_value"))
            .select(
                *OBSERVATION_KEY, change_kind, "old_value", "obs_value", "record_id"
            )
        )

    def superseded_folders(self, keep_runs: int = 2) -> list[str]:
        """List the value folders unreferenced by the last ``keep_runs`` runs, for a retention job."""
        if keep_runs < 1:
            raise ValueError("At least the last run must be kept.")
        written_paths = {
            f"{folder}/{name}"
            for folder in self.runs.settled_folders("values")
            for name in list_file_names(self.spark, folder)
            if name.startswith(f"{PERIOD}=")
        }
        retained_runs = range(self.last_run(), 0, -1)[:keep_runs]
        return sorted(written_paths.difference(*map(self._folders, retained_runs)))

    def read(
        self, start: date, end: date, series_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the values in an inclusive date range, scanning only the matching partitions."""
        partition_filter = col(PERIOD).between(_period(lit(start)), _period(lit(end)))
        filtered_df = filter_series(
            filter_date_range(self.values().where(partition_filter), start, end),
            series_ids,
        )
        return filtered_df.select(*OBSERVATION_KEY, "obs_value")

    def ledger(self) -> DataFrame:
        """Return each run's metrics: one row per ingested period, and one for the whole store.

        A record is rejected if its date or value is null. A series and date counts as inserted if
        it is new to the store, and as changed if its value differs from the stored one.
        """
        return self.runs.read_all("ledger", LEDGER_SCHEMA)

    def _months(self, run_no: int | None = None) -> dict[str, dict]:
        """Map each month stored as of a run to its version (``edition``) and ``SNAPSHOT_METRICS``."""
        run_no = self.last_run() if run_no is None else run_no
        return self.runs.numbered(run_no).facts["months"] if run_no else {}

    def _folders(self, run_no: int | None) -> set[str]:
        return {
            f"{self.runs.folder('values', month['edition'])}/{PERIOD}={period}"
            for period, month in self._months(run_no).items()
        }

    def _read_values(self, folders: Collection[str]) -> DataFrame:
        return self.runs.read_folders("values", sorted(folders), VALUE_SCHEMA)

    def _new_records(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop records already ingested from other files.

        Duplicates share a period, so only the batch's periods need to be checked.
        """
        period = _period(col("obs_date"))
        date_counts = batch_df.groupBy("obs_date").count()
        period_counts = dict(date_counts.groupBy(period).agg(F.sum("count")).collect())
        existing_df = self.runs.read_all("records", RECORD_SCHEMA).where(
            col(PERIOD).isin(list(period_counts))
        )
        new_df = batch_df.join(
            existing_df.select("record_id"), "record_id", "left_anti"
        )
        return _deduplicate_and_flag_latest(new_df, sum(period_counts.values()))

    def _merge(self, run: Draft) -> dict[str, dict]:
        """Upsert the run's records, write the changed months, and return per-period metrics."""
        records = run.read("records")
        ingest_counts = records.groupBy(PERIOD).agg(
            count("*").alias("n_taken"),
            count_if(_is_rejected()).alias("n_rejected"),
        )
        zero_metrics = dict.fromkeys((*RUN_METRICS, *SNAPSHOT_METRICS, "n_won"), 0)
        metrics = {
            row[PERIOD]: zero_metrics | row.asDict() for row in ingest_counts.collect()
        }

        merged_df = self._beside_stored(records.where(LATEST), metrics)
        for row in _count_changes(merged_df).collect():
            metrics[row[PERIOD]] |= row.asDict()
        changed_periods = [period for period, row in metrics.items() if row["n_won"]]
        if changed_periods:
            values = merged_df.where(col(PERIOD).isin(changed_periods)).drop(
                "old_id", "old_value"
            )
            # Sort so that reads filtered by series can skip most files using their statistics.
            sorted_df = values.sortWithinPartitions(PERIOD, *OBSERVATION_KEY)
            with small_splits(self.spark):
                run.write("values", sorted_df, **PERIOD_WRITE_OPTIONS)
        return metrics

    def _beside_stored(
        self, latest_df: DataFrame, metrics: dict[str, dict]
    ) -> DataFrame:
        """Merge a run's latest records with stored values. New months skip ``_merge_latest_records``."""
        stored_months = {
            name: month for name, month in self._months().items() if name in metrics
        }
        in_stored_month = col(PERIOD).isin(list(stored_months))
        latest_df = latest_df.select(*OBSERVATION_KEY, "obs_value", "record_id", PERIOD)
        new_months_df = latest_df.where(~in_stored_month).withColumns(
            {
                "obs_value": finite_or_null("obs_value"),
                "old_id": lit(None).cast("bigint"),
                "old_value": lit(None).cast("double"),
            }
        )
        if not stored_months:
            return new_months_df
        n_rows = sum(
            month["n_stored"] + metrics[name]["n_taken"]
            for name, month in stored_months.items()
        )
        merged_df = _merge_latest_records(
            self.values().where(in_stored_month),
            latest_df.where(in_stored_month),
            n_rows,
        )
        return new_months_df.unionByName(checkpoint(merged_df))


def catch_up_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the monthly store and return the ledger of all its runs."""
    return _refresh_store(spark, data_dir, output_dir).ledger()


def stored_series_range(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[str] | None = None,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the monthly store and read a date range, scanning only the matching partitions."""
    return _refresh_store(spark, data_dir, output_dir).read(
        start, date_or_today(end), series_ids
    )


def stored_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the monthly store and read the four-year lookback window ending at ``as_of``."""
    as_of = date_or_today(as_of)
    return _refresh_store(spark, data_dir, output_dir).read(
        lookback_start(as_of), as_of
    )


def stored_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since_run: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the monthly store and return the values inserted or changed since a run.

    ``since_run`` defaults to the previous run.
    """
    store = _refresh_store(spark, data_dir, output_dir)
    return store.changes(store.last_run() - 1 if since_run is None else since_run)


def _refresh_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> MonthlyStore:
    store = MonthlyStore(
        spark, f"{output_dir or make_unique_path(spark, 'store')}/monthly"
    )
    store.catch_up(data_dir)
    return store


def _period(date_col: Column) -> Column:
    return ifnull(substring_index(date_col.cast("string"), "-", 2), lit(UNDATED))


def _is_rejected() -> Column:
    return isnull("obs_date") | isnull("obs_value")


def _repartition_by_range(
    rows: DataFrame, n_rows: int, **extra_keys: Column
) -> DataFrame:
    """Range-partition the rows evenly by month, series, date and ``extra_keys``.

    ``MONTH`` and the extra keys are added as columns afterwards to keep them out of the shuffle.
    """
    month = trunc("obs_date", "month")
    n_partitions = compute_num_partitions(rows.sparkSession, n_rows, ROWS_PER_TASK)
    partitioned_df = rows.repartitionByRange(
        n_partitions, month, *OBSERVATION_KEY, *extra_keys.values()
    )
    return partitioned_df.withColumns({MONTH: month, **extra_keys})


def _deduplicate_and_flag_latest(records: DataFrame, n_rows: int) -> DataFrame:
    """Drop duplicates, add ``PERIOD``, and flag the ``LATEST`` record for each series and date.

    The same shuffle and sort also compact a small month into few files and split a large one.
    """
    # Rejected records never supersede others, so they can be salted by id to avoid skew.
    rejected_id = when(_is_rejected(), col("record_id"))
    keys = (PERIOD, *OBSERVATION_KEY, MONTH, "rejected_id")
    timeline = Timeline(keys, "record_id", ("obs_value", "received_at"))
    dedup_key = struct(*timeline.ordering)
    return (
        _repartition_by_range(records, n_rows, rejected_id=rejected_id)
        .withColumn(PERIOD, _period(col(MONTH)))
        .withColumn("next_write", timeline.lead(dedup_key))
        .where(~equal_null(dedup_key, "next_write"))
        .select(
            *records.columns,
            PERIOD,
            (isnull("next_write") & ~_is_rejected()).alias(LATEST),
        )
        # Normalise -0.0 to 0.0, since duplicates may differ in the sign of zero.
        .withColumn("obs_value", col("obs_value") + 0.0)
        .sortWithinPartitions(PERIOD, *OBSERVATION_KEY)
    )


def _merge_latest_records(
    stored_df: DataFrame, latest_df: DataFrame, n_rows: int
) -> DataFrame:
    """Return the latest record per series and date, with the stored ``old_id`` and ``old_value``.

    The aggregation uses the same partitioning as the write, which avoids a second shuffle.
    """
    old_df = stored_df.withColumn("is_old", lit(True))
    return (
        _repartition_by_range(
            old_df.unionByName(latest_df, allowMissingColumns=True).drop(PERIOD), n_rows
        )
        .groupBy(MONTH, *OBSERVATION_KEY)
        .agg(
            finite_or_null(max_by("obs_value", "record_id")).alias("obs_value"),
            F.max("record_id").alias("record_id"),
            F.max(when(col("is_old"), col("record_id"))).alias("old_id"),
            F.max(when(col("is_old"), col("obs_value"))).alias("old_value"),
        )
        .withColumn(PERIOD, _period(col(MONTH)))
        .drop(MONTH)
    )


def _count_changes(merged_df: DataFrame) -> DataFrame:
    is_new = isnull("old_id")
    return merged_df.groupBy(PERIOD).agg(
        count_if(~equal_null("record_id", "old_id")).alias("n_won"),
        count_if(is_new).alias("n_inserted"),
        count_if(~is_new & ~equal_null("obs_value", "old_value")).alias("n_changed"),
        count("*").alias("n_stored"),
        zeroifnull(F.sum("obs_value")).alias("value_sum"),
    )


def _sum_metrics(rows: Collection[dict], names: Sequence[str]) -> dict:
    return {name: sum(row[name] for row in rows) for name in names}
