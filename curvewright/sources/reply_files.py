"""Read a directory of raw provider response bodies, one per file."""

import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    try_validate_utf8,
    zeroifnull,
)

from curvewright.session import checkpoint, compute_num_partitions
from curvewright.sources.folders import glob_to_regex, get_fs_and_path

FILE_ID_PATTERN = r"(?:\A|/)(-?\d+)(?:\.[^/]*)?\z"
URI_PREFIX_PATTERN = r"\A[^:/]+:(//[^/]*)?"

ENTRY_SCHEMA = "file_name string, is_folder boolean, n_bytes bigint"

# Target input size per task, and per Arrow batch held in memory.
FILES_PER_TASK = 50_000
BYTES_PER_TASK = 32 * 2**20
FILES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20


def read_response_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read files whose names match ``pattern``, one row each, without shuffling bodies.

    Following Spark's convention, names starting with a dot or an underscore are ignored, so a
    downloader can use such names for incomplete files.

    A locally mounted directory is listed and read on the executors, each subdirectory being listed
    by one task. Other file systems use Spark's built-in reader, which keeps the listing on the driver.

    Returns:
        ``file_name``: The path relative to ``input_dir``.
        ``payload_id``: The file name without extensions, parsed as an integer; null if not one.
        ``n_bytes``: The file size.
        ``body_text``: The file content; null if it is not valid UTF-8.
    """
    fs, hadoop_path = get_fs_and_path(spark, input_dir)
    uri = fs.makeQualified(hadoop_path).toUri()
    root = uri.getPath().rstrip("/")
    if uri.getScheme() == "file" and fs.isDirectory(hadoop_path):
        files = _read_mounted_files(spark, root, pattern)
    else:
        files = _scan_files(spark, input_dir, root, pattern)
    payload_id = regexp_extract("file_name", FILE_ID_PATTERN, 1).try_cast("bigint")
    return files.select(
        "file_name", payload_id.alias("payload_id"), "n_bytes", "body_text"
    )


def _read_mounted_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    matches_pattern = substring_index("file_name", "/", -1).rlike(
        glob_to_regex(spark, pattern)
    )
    files = _walk(spark, root).where(matches_pattern)
    n_files, n_bytes = files.agg(count("*"), zeroifnull(F.sum("n_bytes"))).first()
    n_partitions = max(
        compute_num_partitions(spark, n_files, FILES_PER_TASK),
        compute_num_partitions(spark, n_bytes, BYTES_PER_TASK),
    )
    file_names = files.select("file_name").repartition(n_partitions, "file_name")
    return file_names.mapInArrow(
        partial(_read_file_contents, root), "file_name string, content binary"
    ).select(
        "file_name",
        length("content").cast("bigint").alias("n_bytes"),
        try_validate_utf8(col("content").cast("string")).alias("body_text"),
    )


def _walk(spark: SparkSession, root: str) -> DataFrame:
    """List the non-hidden files under ``root`` using a breadth-first traversal."""
    folders = spark.range(1).select(lit("").alias("prefix"))
    levels = []
    while n_folders := folders.count():
        n_partitions = min(
            n_folders, compute_num_partitions(spark, n_folders, FILES_PER_TASK)
        )
        entries = folders.repartition(n_partitions).mapInArrow(
            partial(_list_entries, root), ENTRY_SCHEMA
        )
        levels.append(checkpoint(entries))
        folders = levels[-1].where("is_folder").selectExpr("file_name || '/' AS prefix")
    return reduce(DataFrame.union, levels).where("NOT is_folder")


def _list_entries(
    root: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "file_name": prefix + e.name,
            "is_folder": e.is_dir(),
            "n_bytes": e.stat().st_size,
        }
        for batch in folders
        for prefix in batch["prefix"].to_pylist()
        for e in os.scandir(f"{root}/{prefix}")
        if not _is_hidden_file(e.name) and (e.is_file() or e.is_dir())
    )
    while chunk := list(islice(rows, FILES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _is_hidden_file(name: str) -> bool:
    """Apply Spark's hidden-file rule, which keeps partition directories and hides partial copies."""
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _read_file_contents(
    root: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for name in (name for batch in files for name in batch["file_name"].to_pylist()):
        with open(f"{root}/{name}", "rb", buffering=0) as file:
            content = file.read()
        rows.append({"file_name": name, "content": content})
        n_bytes += len(content)
        if n_bytes >= BYTES_PER_BATCH or len(rows) >= FILES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _scan_files(
    spark: SparkSession, input_dir: str, root: str, pattern: str
) -> DataFrame:
    files = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    body = try_validate_utf8(col("content").cast("string"))
    path = regexp_replace("path", URI_PREFIX_PATTERN, "").alias("path")
    non_empty_files = files.select(
        path, col("length").alias("n_bytes"), body.alias("body_text")
    )

    # The scan skips empty files, so recover them from Spark's input file listing.
    listing = pa.table(
        {"path": pa.array(map(unquote, files.inputFiles()), pa.string())}
    )
    empty_paths = (
        spark.createDataFrame(listing)
        .select(path)
        .join(non_empty_files, "path", "left_anti")
    )
    empty_files = empty_paths.withColumns({"n_bytes": lit(0), "body_text": lit("")})

    relative_path = substr("path", lit(len(root) + 2))
    return non_empty_files.unionByName(empty_files).select(
        relative_path.alias("file_name"), "n_bytes", "body_text"
    )
