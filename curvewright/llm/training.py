"""Shared training utilities: distributed aggregation and bounded sampling of labelled rows."""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, ifnull, lit, xxhash64

from curvewright.llm import frames
from curvewright.session import checkpoint

# Partial sums are shuffled in blocks of this many elements to spread the merge across tasks.
BLOCK_LENGTH = 1 << 14

# Aggregates one partition's record batches into integer vectors keyed by name.
PartialSum = Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]]

# Maps an array of texts to distinct (text index, feature index) pairs.
Featuriser = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def sum_vectors(df: DataFrame, partial_sum: PartialSum) -> dict[str, np.ndarray]:
    """Sum named vectors across partitions. The caller must bound their number and length.

    The vectors are integers, so the result does not depend on partitioning.
    """
    schema = "name string, start int, block binary"

    def to_record_batch(name: str, start: int, block: np.ndarray) -> pa.RecordBatch:
        columns = [
            [name],
            pa.array([start], pa.int32()),
            [block.astype(np.int64).tobytes()],
        ]
        return pa.record_batch(columns, names=["name", "start", "block"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in frames.split_batch(batch))
        for name, total in partial_sum(chunks).items():
            for start in range(0, len(total), BLOCK_LENGTH):
                yield to_record_batch(name, start, total[start : start + BLOCK_LENGTH])

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for name, start, block in zip(*batch.columns):
                totals[name.as_py(), start.as_py()] += np.frombuffer(
                    block.as_buffer(), np.int64
                )
        for key, total in totals.items():
            yield to_record_batch(*key, total)

    frames.configure_arrow_batch_size(df.sparkSession)
    blocks_df = df.mapInArrow(aggregate_partition, schema).repartition("name", "start")
    sums = defaultdict(list)
    for row in (
        blocks_df.mapInArrow(merge_blocks, schema)
        .toArrow()
        .sort_by("start")
        .to_pylist()
    ):
        sums[row["name"]].append(np.frombuffer(row["block"], np.int64))
    return {name: np.concatenate(sums[name]) for name in sorted(sums)}


def prepare_labelled_texts(examples: DataFrame) -> DataFrame:
    """Checkpoint ``text`` and ``label`` for rows labelled 0 or 1, as training reads them repeatedly.

    Null texts become empty strings. Adds ``draw``, a hash of both, as a pseudo-random sort key.
    """
    label = col("label").try_cast("double")
    columns = ifnull("text", lit("")).alias("text"), label.cast("int").alias("label")
    labelled_df = examples.where(label.isin(0, 1)).select(*columns)
    return checkpoint(labelled_df.withColumn("draw", xxhash64("text", "label")))


def count_features_by_class(
    labelled_df: DataFrame, featurise: Featuriser, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency per class, and the number of texts per class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        feature_counts = np.zeros(2 * n_features, np.int64)
        class_counts = np.zeros(2, np.int64)
        for batch in batches:
            labels, (text_indices, features) = batch["label"].to_numpy(), featurise(
                batch["text"]
            )
            np.add.at(feature_counts, labels[text_indices] * n_features + features, 1)
            np.add.at(class_counts, labels, 1)
        return {"features": feature_counts, "texts": class_counts}

    sums = sum_vectors(labelled_df, count_partition) or count_partition(iter(()))
    return sums["features"].reshape(2, n_features), sums["texts"]


def bounded_sample(
    df: DataFrame, size: Column, max_rows: int, max_size: int
) -> DataFrame:
    """Sample rows in ``draw`` order, up to ``max_rows`` distinct draws totalling at most ``max_size``.

    Selection is independent of row order, duplicates and partitioning. It uses only draws and
    sizes, of which at most ``max_rows`` are moved to a single partition and broadcast.
    """
    sizes_df = df.select("draw", size.alias("size")).distinct()
    candidates_df = (
        sizes_df.where(col("size") <= max_size).orderBy("draw").limit(max_rows)
    )
    cumulative_df = candidates_df.withColumn(
        "total", F.sum("size").over(Window.orderBy("draw"))
    )
    sample_keys_df = cumulative_df.where(col("total") <= max_size).select("draw")
    return df.join(broadcast(sample_keys_df), "draw", "left_semi")


def collect(sample_df: DataFrame) -> pa.Table:
    """Collect a ``bounded_sample`` without ``text``, deduplicated and sorted by ``draw``."""
    return sample_df.drop("text").distinct().toArrow().sort_by("draw")


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
