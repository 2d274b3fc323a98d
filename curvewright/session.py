"""SparkSession setup, plus checkpointing and caching helpers for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# For aggregates with a few narrow columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A task that sorts or groups this many narrow rows needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# Approximate size of ROWS_PER_TASK narrow rows in Parquet.
SMALL_SPLIT_BYTES = 8 * 2**20

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Joins on series id rely on these two AQE settings once the catalog is too large to broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up checkpoints that no DataFrame references, such as those from earlier loop iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily run alone generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on the spark-submit master, or locally with ``local_cores`` threads."""
    builder = SparkSession.builder.appName("curvewright").config(map=DEFAULT_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            SHUFFLE_PARTITIONS_KEY, local_cores
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or one per core if unset in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def compute_num_partitions(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return ``amount / per_task`` rounded up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(amount / per_task / cores))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="curvewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique, time-sortable path under ``parent`` (default: the shared directory)."""
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    return (
        f"{parent or get_shared_dir(spark)}/{label}-{timestamp}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and hint a broadcast join if small, else sort-merge."""
    return rows.hint("broadcast" if rows.count() <= MAX_BROADCAST_ROWS else "merge")


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Prepare an aggregate with one row per key for joining back to a table with skewed keys.

    The checkpoint helps even if the aggregate is too large to broadcast: Spark splits skewed join
    partitions only if neither side comes directly from an aggregation.
    """
    return broadcast_if_small(checkpoint(rows))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Make actions in the ``with`` block use input splits small enough to sort in memory."""
    previous_value = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def prefetched(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but warm the cache in the background while the block builds a large plan."""
    with cached(rows), ThreadPoolExecutor(1) as pool:
        count_future = pool.submit(
            inheritable_thread_target(rows.sparkSession)(rows.count)
        )
        yield rows
        count_future.result()
