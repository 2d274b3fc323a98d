"""Parse feed responses into clean observations and report on feed health."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from curvewright.functions.dates import count_business_days
from curvewright.functions.numeric import finite_or_null, is_finite
from curvewright.functions.parsing import parse_date, parse_number
from curvewright.operators.columns import with_columns_once
from curvewright.operators.observations import CATALOG_COLUMNS, label_series
from curvewright.operators.timeline import Timeline
from curvewright.sources.replies import parse_responses, extract_requested_values
from curvewright.sources.tables import num_partitions_for_responses

# Verdicts that cause an element to be rejected. A non-finite value is loaded as null instead.
REJECTION_REASONS = ("bad_date", "missing_value", "bad_value")


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop redelivered responses, keeping one row per ``payload_id``."""
    return responses.dropDuplicates(["payload_id"])


def validate_elements(responses: DataFrame) -> DataFrame:
    """Return every element with its raw text, parsed date and value, and validation ``verdict``.

    The verdict is the first match among ``bad_date``, ``missing_value``, ``bad_value``,
    ``not_finite`` and ``ok``. ``obs_value`` is null unless the verdict is ``ok``.
    """
    verdict = (
        when(col("obs_date").isNull(), "bad_date")
        .when(coalesce(trim("raw_value"), lit("")) == "", "missing_value")
        .when(col("number").isNull(), "bad_value")
        .when(is_finite("number"), "ok")
        .otherwise("not_finite")
    )
    value = when(col("obs_date").isNotNull(), finite_or_null("number"))
    typed = _typed_elements(deduplicate_responses(responses))
    return typed.withColumns({"obs_value": value, "verdict": verdict}).drop("number")


def load_observations(responses: DataFrame, start: date, end: date) -> DataFrame:
    """Return one observation per series and date in the range, with its source ``payload_id``.

    Keeps the last element of the latest response. Invalid elements are dropped first, so they never
    override a valid one. A non-finite value counts as valid and becomes null if selected. Duplicate
    responses can't change the result, so they are left in to avoid shuffling the response bodies.
    """
    valid = _typed_elements(responses).where(
        col("obs_date").between(start, end) & col("number").isNotNull()
    )
    return aggregate_elements(
        valid,
        num_partitions_for_responses(responses),
        ["obs_date"],
        finite_or_null(max_by("number", arrival_order())).alias("obs_value"),
        F.max("payload_id").alias("payload_id"),
    )


def aggregate_elements(
    elements: DataFrame, n_partitions: int, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``series_id`` and ``keys`` in ``n_partitions``, regardless of session config.

    Each series' groups are salted into one bucket per core. A skewed series can then use every
    core, while a later aggregation by series gets at most one row per bucket, regardless of the
    partition count.
    """
    n_buckets = elements.sparkSession.sparkContext.defaultParallelism
    return (
        elements.withColumn("_lane", pmod(xxhash64(*keys), lit(n_buckets)))
        .repartition(n_partitions, "series_id", "_lane")
        .groupBy("series_id", *keys, "_lane")
        .agg(*aggregates)
        .drop("_lane")
    )


def arrival_order() -> Column:
    """Return a numeric sort key that orders elements by response, then by position within it."""
    # Use a wide decimal because a struct would force a sort-based aggregation.
    return col("payload_id").cast("decimal(20)") * 2**31 + col("pos")


def with_types(elements: DataFrame) -> DataFrame:
    """Parse the raw text into ``obs_date`` and ``number``, with nulls where parsing fails."""
    return with_columns_once(
        elements, obs_date=parse_date("raw_date"), number=parse_number("raw_value")
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Return each response's ``outcome`` and ``n_elements`` without shuffling its body."""
    n_elements = when(col("outcome") == "served", size("elements")).otherwise(0)
    return (
        parse_responses(responses)
        .select(
            "payload_id",
            "series_id",
            "fetched_at",
            "outcome",
            n_elements.alias("n_elements"),
        )
        .distinct()
    )


def missing_series(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Return catalog series that were never served, with the outcome of their last request."""
    return missing_series_from_outcomes(catalog, response_outcomes(responses))


def missing_series_from_outcomes(catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute ``missing_series`` from precomputed response outcomes."""
    attempts = outcomes.groupBy("series_id").agg(
        bool_or(col("outcome") == "served").alias("was_served"),
        max_by("outcome", "payload_id").alias("reason"),
        count("*").alias("n_replies"),
    )
    return (
        catalog.join(attempts, "series_id", "left")
        .fillna({"was_served": False, "reason": "never_fetched", "n_replies": 0})
        .where(~col("was_served"))
        .select("series_id", "market_id", "series_name", "reason", "n_replies")
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count responses, series and elements per day and outcome, with each outcome's daily share."""
    counts = (
        response_outcomes(responses)
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"), "outcome")
        .agg(
            count("*").alias("n_replies"),
            count_distinct("series_id").alias("n_series"),
            F.sum("n_elements").alias("n_elements"),
        )
    )
    daily_total = F.sum("n_replies").over(Window.partitionBy("fetch_date"))
    return counts.withColumn("share", col("n_replies") / daily_total)


def refetch_plan(
    catalog: DataFrame, responses: DataFrame, start: date, end: date
) -> DataFrame:
    """Find the gaps in the date range that no usable response covers, for each catalog series.

    A response with at least one valid element covers its entire requested range. ``n_attempts``
    counts the unusable responses whose requested range overlaps the gap. Both are computed in one
    sweep-line pass over the range boundaries, so each series needs at most one row per calendar
    day, regardless of the number of responses.
    """
    is_valid = isnotnull("obs_date") & is_finite("number")
    usable = (
        _typed_elements(responses)
        .where(is_valid)
        .select("payload_id", lit(1).alias("usable"))
    )
    range_start = greatest("start_date", lit(start))
    range_end = least("end_date", lit(end))
    is_usable = zeroifnull("usable")

    def make_event(event_date: Column, **deltas: Column) -> Column:
        fields = {
            "from_date": event_date,
            "cover": 0,
            "opened": 0,
            "closed": 0,
        } | deltas
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    start_event = make_event(range_start, cover=is_usable, opened=1 - is_usable)
    end_event = make_event(range_end + 1, cover=-is_usable, closed=1 - is_usable)
    events = (
        responses.select("payload_id", "series_id", "start_date", "end_date")
        .distinct()
        .where(range_start <= range_end)
        .join(usable.distinct(), "payload_id", "left")
        .select("series_id", inline(array(start_event, end_event)))
        .union(catalog.select("series_id", inline(array(make_event(lit(start))))))
        .groupBy("series_id", "from_date")
        .agg(*(F.sum(name).alias(name) for name in ("cover", "opened", "closed")))
    )
    timeline = Timeline(("series_id",), "from_date")
    running_totals = {
        name: F.sum(name).over(timeline.so_far)
        for name in ("cover", "opened", "closed")
    }
    gaps = (
        events.where(col("from_date") <= end)
        .withColumns(
            {
                **running_totals,
                "to_date": coalesce(timeline.lead("from_date") - 1, lit(end)),
            }
        )
        .withColumn("gap", count_if(col("cover") > 0).over(timeline.so_far))
        .where(col("cover") == 0)
        .groupBy("series_id", "gap")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            (F.max("opened") - F.min("closed")).alias("n_attempts"),
        )
    )
    n_weekdays = count_business_days(col("from_date") - 1, "to_date").alias(
        "n_weekdays"
    )
    return label_series(gaps, catalog).select(
        *CATALOG_COLUMNS, "from_date", "to_date", n_weekdays, "n_attempts"
    )


def _typed_elements(responses: DataFrame) -> DataFrame:
    return with_types(extract_requested_values(responses))
