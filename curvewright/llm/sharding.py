"""Assign records to weighted shards by rendezvous hashing, using only built-in functions.

Each (key, shard) pair is hashed to an exponentially distributed score whose rate is the shard's
weight, and the key goes to the lowest-scoring shard (Schindelhauer and Schomaker, 2005). Shards
therefore receive keys in proportion to their weights, and adding, removing or reweighting a shard
moves keys only to or from that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from curvewright.llm import frames
from curvewright.session import checkpoint

# Hash bits used for the uniform fraction; with the 0.5 offset they fill a double's significand.
FRACTION_BITS = 52


def equal_shard_weights(count: int) -> dict[int, float]:
    """Return equal weights for ``count`` shards, numbered from 0."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_key(key: str | Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key, chosen among the shards with a positive weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is a
    valid key, and ties go to the lower shard id.
    """
    if not any(weights.values()) or not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(shard: int, weight: float) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, lit(shard)), 64 - FRACTION_BITS)
        score = -ln((bits + 0.5) / 2.0**FRACTION_BITS) / float(weight)
        return struct(score.alias("wait"), lit(shard).alias("shard"))

    scores = [
        score_shard(shard, weight) for shard, weight in weights.items() if weight > 0
    ]
    return array_min(array(*scores))["shard"]


def assign_shards(
    df: DataFrame,
    key: str,
    weights: Mapping[int, float],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    Slots are ordered by key, nulls first, and then by ``tie_breakers``. Rows that tie on all of
    these, such as duplicates, get consecutive slots.

    No task has to hold a whole shard or key: rows are sorted globally, and each partition numbers
    its rows from an offset. Each partition boundary adds at most one offset, so the broadcast
    table has fewer rows than the number of partitions plus shards.
    """
    row_id_col, partition_col, offset_col = (
        frames.unique_column_name(df, name) for name in ("place", "part", "shift")
    )
    sort_cols = ["shard", key, *tie_breakers, row_id_col]
    row_id = monotonically_increasing_id()
    # Checkpoint so that a retried task gives tied rows the same ids they were sorted by.
    sharded = checkpoint(
        df.withColumns({"shard": shard_for_key(key, weights), row_id_col: row_id})
    )
    ordered = sharded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered = checkpoint(
        ordered.withColumns({row_id_col: row_id, partition_col: spark_partition_id()})
    )

    partition_stats = numbered.groupBy("shard", partition_col).agg(
        F.min(row_id_col).alias("first"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - col("n")
    offsets = partition_stats.select(
        "shard", partition_col, (n_preceding - col("first")).alias(offset_col)
    )
    joined = numbered.join(broadcast(offsets), ["shard", partition_col])
    return joined.withColumn("slot", col(row_id_col) + col(offset_col)).drop(
        row_id_col, partition_col, offset_col
    )


def find_moved_records(
    df: DataFrame,
    key: str,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
) -> DataFrame:
    """Return the rows that change shard, with ``from_shard`` and ``to_shard``. Does not shuffle."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(key, old_weights),
            "to_shard": shard_for_key(key, new_weights),
        }
    )
    return assignments.where(col("from_shard") != col("to_shard"))


def write_shards(
    df: DataFrame, key: str, weights: Mapping[int, float], path: str
) -> None:
    """Write the ``assign_shards`` output to a new directory as Parquet, partitioned by shard."""
    assign_shards(df, key, weights).write.partitionBy("shard").parquet(path)
