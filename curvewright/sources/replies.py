"""Land the provider's JSON responses and parse them into raw observations.

A response body looks like ``{"observations": [{"d": "2024-01-02", "<series id>": {"v": "3.10"}}]}``.
Series ids are JSON keys and elements have no fixed schema, so elements are read as variants: the
body is parsed once, and a malformed element doesn't affect the others. Variants don't support
duplicate keys, so a body that has them is reparsed as strings, keeping each key's last occurrence.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    from_json,
    get,
    isnotnull,
    lit,
    map_concat,
    map_entries,
    map_filter,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from curvewright.schema import TABLES

MIN_ERROR_STATUS = 400

# Spark stops parsing after the first JSON value, so it would accept a body with trailing garbage.
# To detect this, the body is wrapped in an array and must be followed directly by a sentinel
# object. The envelope and sentinel keys are random, so a body can't spoof them.
BODIES, END_MARKER = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("bodies", "end"))

RAW_COLUMNS = ("payload_id", "pos", "series_id", "raw_date", "raw_value")

MEMBERS_SCHEMA = "map<string, struct<v string>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
UNQUOTED_NUMBER = r'("[dv]"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)'


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to a landing directory as JSON Lines, one line per response."""
    responses.write.mode("append").json(landing_dir)


def read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory as ``feed_payloads`` rows, dropping malformed lines."""
    return spark.read.schema(TABLES["feed_payloads"]).json(
        landing_dir, mode="DROPMALFORMED"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body_text`` with the response's parsed ``elements`` and its ``outcome``.

    The outcome is ``request_failed`` without a successful status, ``unreadable`` unless the body
    is one well-formed JSON object, ``empty`` if it has no elements, and otherwise ``served``.
    """
    is_success = coalesce(col("http_status") < MIN_ERROR_STATUS, lit(False))
    fast_parse = _parse_with_envelope(
        when(is_success, col("body_text")), "observations array<variant>"
    )
    # Prefix every JSON string with an underscore to distinguish it from an object read as a string.
    prefixed_body = regexp_replace("body_text", JSON_STRING, '"_$1"')
    fast_elements = _extract_single_body("quick")["observations"]
    fallback_body = when(is_success & fast_elements.isNull(), prefixed_body)
    fallback_parse = _parse_with_envelope(fallback_body, "_observations array<string>")
    fallback_elements = transform(
        _extract_single_body("slow")["_observations"], _normalize_element
    )
    outcome = (
        when(~is_success, "request_failed")
        .when(size("elements") > 0, "served")
        .when(isnotnull("elements") | _extract_single_body("slow").isNotNull(), "empty")
        .otherwise("unreadable")
    )
    return (
        responses.withColumn("quick", fast_parse)
        .withColumn("slow", fallback_parse)
        .withColumn("elements", coalesce(fast_elements, fallback_elements))
        .withColumn("outcome", outcome)
        .drop("body_text", "quick", "slow")
    )


def extract_requested_values(responses: DataFrame) -> DataFrame:
    """Return one row per element, with its raw date and the requested series' raw value."""
    return _parse_and_explode_elements(responses).select(
        "payload_id",
        "pos",
        "series_id",
        "raw_date",
        requested_value_expr().alias("raw_value"),
    )


def extract_all_values(responses: DataFrame) -> DataFrame:
    """Return one row per element and series, requested or not, preserving the original text."""
    values = explode_members(
        _parse_and_explode_elements(quote_json_numbers(responses)).drop("series_id")
    )
    return values.where(isnotnull("series_id")).select(*RAW_COLUMNS)


def quote_json_numbers(responses: DataFrame) -> DataFrame:
    """Quote numeric dates and values in ``body_text`` so the parser won't turn 3.10 into 3.1."""
    return responses.withColumn(
        "body_text", regexp_replace("body_text", UNQUOTED_NUMBER, '$1"$2"')
    )


def explode_elements(parsed_responses: DataFrame) -> DataFrame:
    """Explode ``elements`` into one row each, with ``pos``, ``raw_date`` and ``members``.

    A response with no elements produces one row with nulls in these columns.
    """
    return (
        parsed_responses.select(
            "*", posexplode_outer("elements").alias("pos", "element")
        )
        .withColumn("raw_date", try_variant_get("element", "$.d", "string"))
        .withColumn("members", try_variant_get("element", "$", MEMBERS_SCHEMA))
        .drop("elements", "element")
    )


def explode_members(elements: DataFrame) -> DataFrame:
    """Explode ``members`` into one row per ``series_id``, with its ``raw_value``.

    An element with no series produces one row with nulls in these columns.
    """
    series_members = map_filter("members", lambda key, _: key != "d")
    return (
        elements.select("*", explode_outer(series_members).alias("series_id", "member"))
        .withColumn("raw_value", col("member.v"))
        .drop("members", "member")
    )


def requested_value_expr() -> Column:
    """Return an expression for the raw value of the requested ``series_id`` in ``members``."""
    return try_element_at("members", col("series_id"))["v"]


def _parse_and_explode_elements(responses: DataFrame) -> DataFrame:
    # For an inner explode Spark infers a filter on the array, which would parse each body again.
    parsed_responses = parse_responses(
        responses.where(col("http_status") < MIN_ERROR_STATUS)
    )
    return explode_elements(parsed_responses).where(col("pos").isNotNull())


def _parse_with_envelope(body: Column, body_schema: str) -> Column:
    envelope_json = concat(
        lit(f'{{"{BODIES}":['), body, lit(f',{{"{END_MARKER}":true}}]}}')
    )
    schema = f"{BODIES} array<struct<{body_schema}, {END_MARKER} boolean>>"
    return from_json(envelope_json, schema, STRICT_JSON)[BODIES]


def _extract_single_body(envelope_col: str) -> Column:
    has_end_marker = get(envelope_col, 1)[END_MARKER]
    return when(has_end_marker, get(envelope_col, 0))


def _normalize_element(element: Column) -> Column:
    """Convert an element's underscore-prefixed JSON to a variant of only its date and values."""

    def strip_prefix(text: Column) -> Column:
        return regexp_replace(text, r"\A_", "")

    def upsert_member(members: Column, entry: Column) -> Column:
        member_key = strip_prefix(entry["key"])
        value = struct(
            strip_prefix(from_json(entry["value"], "_v string")["_v"]).alias("v")
        )
        raw_date = strip_prefix(entry["value"]).cast("variant")
        member = when(member_key == "d", raw_date).otherwise(to_variant_object(value))
        other_members = map_filter(members, lambda key, _: key != member_key)
        return map_concat(other_members, create_map(member_key, member))

    entries = map_entries(from_json(element, "map<string, string>"))
    empty_map = create_map().cast("map<string, variant>")
    return to_variant_object(aggregate(entries, empty_map, upsert_member))
