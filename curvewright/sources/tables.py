"""Read and partition input tables, each a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from curvewright.schema import OBSERVATION_KEY, TABLES
from curvewright.session import (
    ROWS_PER_TASK,
    shuffle_partitions,
    compute_num_partitions,
)

# Approximate compressed size of one million response elements.
RESPONSE_BYTES_PER_TASK = 4 * 2**20

# Spark's default estimate for a source of unknown size is far above this threshold.
MAX_SIZE_ESTIMATE_BYTES = 2**42


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed_payloads`` with enough partitions to parse it on every core."""
    return repartition_responses(read_table(spark, data_dir, "feed_payloads"))


def repartition_responses(responses: DataFrame) -> DataFrame:
    """Repartition raw responses evenly, scaling the partition count with source file size.

    Response bodies compress so well that one file split can take minutes to parse and contain more
    dates than a task can group in memory. Hash partitioning by id avoids the sort that round-robin
    partitioning would require.
    """
    return responses.repartition(num_partitions_for_responses(responses), "payload_id")


def num_partitions_for_responses(responses: DataFrame) -> int:
    """Return a partition count that limits each task to about a million response elements."""
    return num_partitions_for_files(responses, RESPONSE_BYTES_PER_TASK)


def num_partitions_for_files(df: DataFrame, bytes_per_task: int) -> int:
    """Return a partition count targeting ``bytes_per_task`` of source data per partition.

    Sizes come from the query plan statistics of ``df``, so no files are opened.
    """
    spark = df.sparkSession
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    if n_bytes > MAX_SIZE_ESTIMATE_BYTES:
        n_bytes = shuffle_partitions(spark) * bytes_per_task
    return compute_num_partitions(spark, n_bytes, bytes_per_task)


def repartition_records(records: DataFrame) -> DataFrame:
    """Range-partition records by series and date, scaling the partition count with row count.

    Grouping by series and date then needs no shuffle, and grouping by series has few keys per task.
    """
    return records.repartitionByRange(
        num_partitions_for_records(records), *OBSERVATION_KEY
    )


def num_partitions_for_records(records: DataFrame) -> int:
    """Return a partition count that limits each task to about a million records."""
    return compute_num_partitions(records.sparkSession, records.count(), ROWS_PER_TASK)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, with its declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob for a file or folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
