"""File formats for published outputs. Each format round-trips losslessly.

A format's ``write`` writes to a new directory and returns the file schema to pass to ``read``.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curvewright.schema import PANEL_KEY
from curvewright.sources.buckets import read_by_market, write_by_market

CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}

# Multiline CSV files aren't splittable across tasks, so cap the size of each file.
MAX_ROWS_PER_FILE = 2_000_000


def write_dated_csv(table: DataFrame, folder: str) -> StructType:
    """Write a table keyed by market and date as CSV.

    The date is the first column and is sorted ascending within each market. Nulls are written as
    empty fields and empty strings as a pair of quotes.
    """
    reordered = table.select("obs_date", *table.drop("obs_date").columns)
    (
        reordered.sortWithinPartitions(*PANEL_KEY)
        .write.options(**CSV_DIALECT, maxRecordsPerFile=MAX_ROWS_PER_FILE)
        .csv(folder, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )
    return reordered.schema


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_dated_csv``, failing on a header mismatch or malformed field."""
    # Spark reads an empty field as nullValue, and any string equal to nullValue as null.
    # A random sentinel that won't occur in the data keeps empty strings distinct from nulls.
    return spark.read.options(**CSV_DIALECT).csv(
        folder,
        schema,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json(documents: DataFrame, folder: str) -> StructType:
    """Write one JSON line per row, with explicit nulls."""
    documents.write.json(folder, ignoreNullFields=False)
    return documents.schema


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON Lines written by ``write_json``, failing on malformed records."""
    return spark.read.json(folder, schema, mode="FAILFAST")


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> StructType:
    """Write Parquet, partitioned by the ``partition_by`` columns."""
    rows.write.parquet(folder, partitionBy=list(partition_by), compression=compression)
    return rows.schema


def read_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Read Parquet written by ``write_parquet``. Filters on ``partition_by`` prune partitions."""
    return spark.read.schema(schema).parquet(folder).select(schema.names)


class Format(NamedTuple):
    """The writer and reader for a file format. Both accept the same keyword options."""

    write: Callable[..., StructType]
    read: Callable[..., DataFrame]


FORMATS = {
    "csv": Format(write_dated_csv, read_csv),
    "json": Format(write_json, read_json),
    "parquet": Format(write_parquet, read_parquet),
    "by_market": Format(write_by_market, read_by_market),
}
