"""Incrementally read the files added to an input table since a job last ran.

Progress is tracked as a set of processed files rather than a timestamp or id high-water mark,
which would skip files that arrive out of order. A rewritten file counts as new, so consumers must
tolerate duplicate rows.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from curvewright.schema import TABLES
from curvewright.sources.folders import read_folders
from curvewright.sources.stored import BatchLog
from curvewright.sources.tables import table_path

FILE_SCHEMA = "path string, n_bytes bigint, modified_ms bigint"

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class FileBatch(NamedTuple):
    """A snapshot listing of ``files`` and the ``rows`` read from exactly those files."""

    files: DataFrame
    rows: DataFrame


def list_files(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Recursively list the input tables' files as ``FILE_SCHEMA`` rows, without opening them."""
    roots = [table_path(data_dir, table) for table in tables]
    return spark.read.load(roots, "binaryFile", recursiveFileLookup=True).select(
        "path",
        col("length").alias("n_bytes"),
        unix_millis("modificationTime").alias("modified_ms"),
    )


def read_unprocessed_files(
    spark: SparkSession, data_dir: str, table: str, processed_files: DataFrame
) -> FileBatch:
    """Read the files of an input table that are not in ``processed_files``.

    Their paths are collected on the driver, as in any file scan.
    """
    root = table_path(data_dir, table)
    all_files = list_files(spark, data_dir, table)
    new_files = all_files.join(
        processed_files, all_files.columns, "left_anti"
    ).toArrow()
    escaped_paths = [
        GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in new_files["path"].to_pylist()
    ]
    files_snapshot = spark.createDataFrame(new_files, FILE_SCHEMA).coalesce(1)
    return FileBatch(
        files_snapshot, read_folders(spark, escaped_paths, TABLES[table], root)
    )


@contextmanager
def taking_new_rows(
    spark: SparkSession, data_dir: str, table: str, ledger_path: str
) -> Iterator[DataFrame]:
    """Yield rows from unprocessed files, and record those files in the ledger on success.

    The files are reprocessed after a failure, so the ``with`` block must be idempotent.
    """
    ledger = BatchLog(spark, ledger_path, FILE_SCHEMA)
    batch = read_unprocessed_files(spark, data_dir, table, ledger.read())
    yield batch.rows
    ledger.append(batch.files, ledger.version() + 1)
