"""Base class and shared helpers for streaming jobs: storage, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curvewright.session import SHUFFLE_PARTITIONS_KEY, shuffle_partitions
from curvewright.sources.stored import BatchLog, KeyedTable

# State grows without bound when there is no watermark, so store it on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one ``folder``.

    Subclasses define streaming transformations in ``prepare`` and write each micro-batch in
    ``write_batch``. Spark replays an uncommitted batch after a restart, so writes go through
    ``KeyedTable`` or ``BatchLog``, which are idempotent by batch id.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a query that runs until stopped, with ``every`` as the trigger interval."""
        return self._launch(stream, processingTime=every)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the output."""
        self._launch(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a keyed table for upserts under this job's folder."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, **options)

    def log(self, name: str, schema: str) -> BatchLog:
        """Return an append-only table under this job's folder."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def _launch(self, stream: DataFrame, **trigger) -> StreamingQuery:
        defaults = {
            **STATE_DEFAULTS,
            SHUFFLE_PARTITIONS_KEY: str(shuffle_partitions(self.spark)),
        }
        with _session_defaults(self.spark, defaults):
            return (
                self.prepare(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.write_batch)
                .trigger(**trigger)
                .start()
            )


def write_stateful(
    write: Callable[[DataFrame, int], bool], df: DataFrame, batch_id: int
) -> None:
    """Append or upsert the output of stateful operators.

    These operators commit their state only when their output is consumed, so a batch that was
    already written must still be evaluated, using the ``noop`` sink.
    """
    if not write(df, batch_id):
        df.write.format("noop").mode("append").save()


def append_if_not_empty(log: BatchLog, df: DataFrame, batch_id: int) -> None:
    """Append ``df`` only if it has rows, to avoid empty folders in a rarely written log."""
    if not df.isEmpty():
        log.append(df, batch_id)


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate by ``id_column`` over the lifetime of the stream.

    Streaming ``dropDuplicates`` has no map-side step, so a burst of duplicates of one row would all
    go to one task. Deduplicating within each Arrow batch first prevents that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set missing session configs. A query retains the configs it started with."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
