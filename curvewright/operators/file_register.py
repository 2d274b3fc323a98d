"""Build a manifest of the provider's files, using only each file's own contents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    unix_date,
    when,
)

from curvewright.functions.numeric import is_finite
from curvewright.operators.feeds import with_types
from curvewright.sources.replies import (
    explode_elements,
    explode_members,
    parse_responses,
    quote_json_numbers,
)

FILE_COLUMNS = ("file_name", "payload_id", "n_bytes")
MEASURES = ("n_elements", "n_ok", "first_date", "last_date", "closing_value")


def parse_file_contents(files: DataFrame) -> DataFrame:
    """Parse ``read_response_files`` output into raw observations with an ``is_readable`` file flag.

    Each body is parsed once. A file or element with no series keeps a row with a null
    ``series_id``, so every input file is represented in the result.
    """
    # Only successful responses are saved as files, so the status is always 200.
    parsed = parse_responses(
        quote_json_numbers(files).withColumn("http_status", lit(200))
    )
    flagged = parsed.select(
        *FILE_COLUMNS, (col("outcome") != "unreadable").alias("is_readable"), "elements"
    )
    return explode_members(explode_elements(flagged))


def build_file_manifest(contents: DataFrame) -> DataFrame:
    """Return the element counts, date range and closing value per file and series.

    ``contents`` is the output of ``parse_file_contents``. The dates and closing value use only
    elements with a valid date and a finite number. A file with no series gets one row with an empty
    ``series_id`` and the outcome ``no_series`` or ``unreadable``.
    """
    typed = with_types(contents)
    valid_date = when(is_finite("number"), col("obs_date"))
    sort_key = unix_date(valid_date).cast("bigint") * 2**31 + col("pos")
    by_series = typed.groupBy(*FILE_COLUMNS, "is_readable", "series_id").agg(
        count("series_id").alias("n_elements"),
        count(valid_date).alias("n_ok"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        max_by("number", sort_key).alias("closing_value"),
    )
    has_series_id = isnotnull("series_id")
    outcome = when(has_series_id, "loaded").when(col("is_readable"), "no_series")
    file_has_series = bool_or(has_series_id).over(Window.partitionBy("file_name"))
    return (
        by_series.withColumn("has_series", file_has_series)
        .where(has_series_id | ~col("has_series"))
        .withColumn("outcome", outcome.otherwise("unreadable"))
        .fillna({"series_id": ""})
        .select("file_name", "payload_id", "series_id", "outcome", "n_bytes", *MEASURES)
    )
