"""Historical views of the record log: vintages, report backfills and outlier rule evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from curvewright.functions.numeric import (
    FLOAT_TOLERANCE,
    finite_or_null,
    is_finite,
    zscore,
)
from curvewright.operators.blocks import IS_SPLIT
from curvewright.operators.long_series import RunningAggregate, BlockedSeries
from curvewright.operators.observations import (
    LOOKBACK_DAYS,
    label_series,
    lookback_start,
    filter_valid_records,
    filter_date_range,
)
from curvewright.operators.quality import OutlierRule
from curvewright.operators.report import latest_measures, summary_reports
from curvewright.operators.rolling import with_rolling_stats
from curvewright.operators.timeline import BY_MARKET, BY_SERIES, Timeline
from curvewright.schema import OBSERVATION_KEY, SERIES

# A z-score must exceed its threshold by this margin, so rounding error can't trigger a flag.
THRESHOLD_MARGIN = 1e-6

BY_RUN_AND_MARKET = Timeline(("as_of_date", "market_id"))


def build_vintages(records: DataFrame) -> DataFrame:
    """Collapse consecutive equal values into versions, per series and date in record ID order.

    A version is valid from the receipt of its first record until the next version's (SCD Type 2).
    A frequently polled date can have unboundedly many records, so it is split into blocks. All
    other dates are processed in the task that sorts them, so their records are shuffled only once.
    ``records`` is counted and sampled first, so it should be cheap to read.
    """
    cleaned = filter_valid_records(records).withColumn(
        "obs_value", finite_or_null("obs_value")
    )
    blocked = BlockedSeries.of(cleaned, OBSERVATION_KEY, ["record_id"])
    unsplit, split = (
        blocked.where(condition).trailing(1, _flag_changes)
        for condition in (~col(IS_SPLIT), IS_SPLIT)
    )
    return _versions_within_block(unsplit).unionByName(_versions_across_blocks(split))


def _flag_changes(rows: DataFrame, timeline: Timeline) -> DataFrame:
    is_unchanged = timeline.lag("obs_value").eqNullSafe(col("obs_value"))
    return rows.withColumn("opens", timeline.lag("record_id").isNull() | ~is_unchanged)


def _versions_within_block(blocked: BlockedSeries) -> DataFrame:
    timeline = blocked.timeline
    positions = {
        "place": timeline.row_number(),
        "end": count("*").over(timeline.whole) + 1,
    }
    version_starts = blocked.rows.withColumns(positions).where("opens")
    return version_starts.select(
        *OBSERVATION_KEY,
        timeline.row_number().alias("version_no"),
        "obs_value",
        (coalesce(timeline.lead("place"), "end") - col("place")).alias("n_records"),
        "record_id",
        col("received_at").alias("valid_from"),
        timeline.lead("received_at").alias("valid_to"),
    )


def _versions_across_blocks(blocked: BlockedSeries) -> DataFrame:
    versioned = blocked.fold(
        own_version=RunningAggregate(F.sum, col("opens").cast("bigint"))
    )
    # A version's first record is also emitted for the previous version, to set its valid_to.
    version = col("own_version")
    is_start = col("opens")
    target_versions = array_compact(
        array(version, when(is_start & (version > 1), version - 1))
    )
    in_version = col("version_no") == version

    def get_start_value(name: str, condition: Column) -> Column:
        return F.max(when(is_start & condition, col(name)))

    return (
        versioned.rows.withColumn("version_no", explode(target_versions))
        .groupBy(*OBSERVATION_KEY, "version_no")
        .agg(
            get_start_value("obs_value", in_version).alias("obs_value"),
            count_if(in_version).alias("n_records"),
            get_start_value("record_id", in_version).alias("record_id"),
            get_start_value("received_at", in_version).alias("valid_from"),
            get_start_value("received_at", ~in_version).alias("valid_to"),
        )
    )


def backfill_reports(
    records: DataFrame, catalog: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Rebuild ``summary_reports`` for each as-of date, using only the records received by then.

    Each record is shuffled once, tagged with the first run it is visible to. It is replicated for
    later runs only within its market's partition, so extra dates add no shuffle. The six series are
    pivoted into columns first, so they are replicated as a single row.
    """
    run_dates = array(*map(lit, sorted(set(as_of_dates))))
    first_run = get(
        F.filter(
            run_dates, lambda run_date: col("received_at").cast("date") <= run_date
        ),
        0,
    )

    def is_visible(run_date: Column) -> Column:
        return (run_date >= col("first_run")) & datediff(run_date, "obs_date").between(
            0, LOOKBACK_DAYS
        )

    changes = (
        filter_date_range(
            filter_valid_records(records),
            lookback_start(min(as_of_dates)),
            max(as_of_dates),
        )
        .where(col("received_at").cast("date") <= max(as_of_dates))
        .groupBy(*OBSERVATION_KEY, first_run.alias("first_run"))
        .agg(
            max_by("obs_value", "record_id").alias("obs_value"),
            F.max("record_id").alias("id"),
        )
    )
    record_ids = {name: when(col("series_name") == name, col("id")) for name in SERIES}
    latest_values = (
        finite_or_null(max_by(name, f"{name}_id")).alias(name) for name in SERIES
    )
    panels = (
        BY_MARKET.colocate(label_series(changes, catalog, *SERIES))
        .groupBy(*BY_MARKET.row_key, "first_run")
        .agg(
            *(max_by("obs_value", record_ids[name]).alias(name) for name in SERIES),
            *(F.max(record_ids[name]).alias(f"{name}_id") for name in SERIES),
        )
        .withColumn("as_of_date", explode(F.filter(run_dates, is_visible)))
        .groupBy(*BY_RUN_AND_MARKET.row_key)
        .agg(*latest_values)
    )
    latest_rows = latest_measures(panels, BY_RUN_AND_MARKET)
    return summary_reports(latest_rows, col("as_of_date"), timeline=BY_RUN_AND_MARKET)


def score_outlier_rules(
    records: DataFrame, catalog: DataFrame, rules: Sequence[OutlierRule]
) -> DataFrame:
    """Score how well each rule flags initial values that were later corrected, per series name."""
    observations = (
        records.where(isnotnull("obs_date") & is_finite("obs_value"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            min_by("obs_value", "record_id").alias("first"),
            max_by("obs_value", "record_id").alias("last"),
        )
    )
    rows = BY_SERIES.colocate(label_series(observations, catalog))
    rule_results = []
    for window, min_values, threshold in dict.fromkeys(rules):
        score_col = f"zscore_{window}_{min_values}"
        if score_col not in rows.columns:
            rows = with_rolling_stats(
                rows, BY_SERIES, score_col, "first", window, min_values
            )
            rows = rows.withColumn(
                score_col, zscore("first", score_col, min_deviation=FLOAT_TOLERANCE)
            )
        settings = {
            "window_rows": window,
            "min_values": min_values,
            "threshold": threshold,
        }
        is_flagged = (F.abs(score_col) > threshold + THRESHOLD_MARGIN).alias("flagged")
        rule_results.append(
            struct(*(lit(x).alias(name) for name, x in settings.items()), is_flagged)
        )

    is_corrected = col("first") != col("last")
    return (
        rows.select("series_name", "first", "last", inline(array(*rule_results)))
        .groupBy("series_name", "window_rows", "min_values", "threshold")
        .agg(
            count("*").alias("n_values"),
            count_if("flagged").alias("n_flagged"),
            count_if(is_corrected).alias("n_corrected"),
            count_if(is_corrected & col("flagged")).alias("n_caught"),
        )
        .withColumn("flag_precision", try_divide("n_caught", "n_flagged"))
        .withColumn("flag_recall", try_divide("n_caught", "n_corrected"))
    )
