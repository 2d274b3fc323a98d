"""Helpers for committed directories and small files on any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker, even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob and have a ``_SUCCESS`` marker, sorted by path."""
    fs, marker_glob = get_fs_and_path(spark, f"{pattern}/_SUCCESS")
    markers = fs.globStatus(marker_glob) or []
    return sorted(
        marker.getPath().toString().removesuffix("/_SUCCESS") for marker in markers
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: str, root: str
) -> DataFrame:
    """Read the given Parquet files or directories under ``root``. ``paths`` may be empty.

    ``schema`` may include partition columns derived from the directory names below ``root``.
    """
    if not paths:
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins to it.
        return spark.createDataFrame([], schema).limit(0)
    fs, hadoop_path = get_fs_and_path(spark, root)
    options = {"basePath": root} if fs.isDirectory(hadoop_path) else {}
    df = spark.read.schema(schema).options(**options).parquet(*paths)
    return df.select(StructType.fromDDL(schema).names)


def list_file_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not put {path} in place.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a Hadoop glob to an equivalent anchored regular expression."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
