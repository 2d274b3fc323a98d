"""Jobs that process the provider's responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from curvewright.operators import feeds
from curvewright.operators.file_register import parse_file_contents, build_file_manifest
from curvewright.operators.observations import filter_series
from curvewright.operators.panel import fill_panel
from curvewright.plans.inputs import (
    DEFAULT_START_DATE,
    date_or_today,
    read_catalog,
    read_feed_panel,
)
from curvewright.session import cached, make_unique_path
from curvewright.sources.editions import VersionedStore
from curvewright.sources.replies import (
    RAW_COLUMNS,
    extract_all_values,
    land_responses,
    read_landed_responses,
)
from curvewright.sources.reply_files import read_response_files
from curvewright.sources.tables import read_responses, read_table


def scan_observations_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses as text files and flatten them into raw, untyped observations."""
    landing_path = make_unique_path(spark, "landing")
    land_responses(
        feeds.deduplicate_responses(read_table(spark, data_dir, "feed_payloads")),
        landing_path,
    )
    return extract_all_values(read_landed_responses(spark, landing_path))


def ingest_reply_files(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "*",
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a directory of response bodies, one per file, and return the file manifest.

    Here ``data_dir`` is that directory. Three outputs are published together under ``reply_files``
    in the output directory: ``raw_observations``, ``register`` (the manifest) and ``unreadable_files``.
    """
    draft = VersionedStore(
        spark, f"{output_dir or make_unique_path(spark, 'ingest')}/reply_files"
    ).draft()
    with cached(
        parse_file_contents(read_response_files(spark, data_dir, pattern))
    ) as contents:
        observations = contents.where(isnotnull("series_id"))
        draft.write("raw_observations", observations.select("file_name", *RAW_COLUMNS))
        draft.write("register", build_file_manifest(contents))
    unreadable = draft.read("register").where(col("outcome") == "unreadable")
    draft.write("unreadable_files", unreadable.select("file_name", "n_bytes"), "json")
    return draft.publish().read("register")


def clean_observations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cast and validate every response element, and quarantine the invalid ones.

    Each run writes the partitions ``area=accepted`` and ``area=quarantine`` to a new directory
    ``elements-<time>``. Quarantined elements keep their raw text for reporting to the provider.
    """
    path = make_unique_path(spark, "elements", output_dir)
    is_rejected = col("verdict").isin(*feeds.REJECTION_REASONS)
    raw_text = {
        name: when(is_rejected, col(name)) for name in ("raw_date", "raw_value")
    }
    area = when(is_rejected, "quarantine").otherwise("accepted")
    validated = feeds.validate_elements(read_table(spark, data_dir, "feed_payloads"))
    routed = validated.withColumns({**raw_text, "area": area})
    routed.write.partitionBy("area").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).drop(*raw_text, "area")


def load_series(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[str] | None = None,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Return one clean observation per series and date in the range.

    Each comes from the latest response that provides one. With ``series_ids``, only the responses
    for those series are read and parsed.
    """
    responses = filter_series(read_responses(spark, data_dir), series_ids)
    return feeds.load_observations(responses, start, date_or_today(end)).drop(
        "payload_id"
    )


def market_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Align each market's six feeds by date into one panel and forward-fill short gaps."""
    return fill_panel(read_feed_panel(spark, data_dir, start, date_or_today(end)))


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogued series whose feed is absent, failed, unreadable or empty."""
    return feeds.missing_series(
        read_catalog(spark, data_dir), read_responses(spark, data_dir)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served, failed, unreadable and empty responses per day."""
    return feeds.feed_health(read_responses(spark, data_dir))


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    series_ids: Sequence[str] | None = None,
    start: date = DEFAULT_START_DATE,
    end: date | None = None,
) -> DataFrame:
    """Return the date ranges to refetch because no usable response covers them."""
    catalog = filter_series(read_catalog(spark, data_dir), series_ids)
    responses = filter_series(read_responses(spark, data_dir), series_ids)
    return feeds.refetch_plan(catalog, responses, start, date_or_today(end))
