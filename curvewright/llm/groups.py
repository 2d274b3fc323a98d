"""Skew-aware aggregation over mostly small groups, and a scratch table to materialise its input."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col

from curvewright.llm import frames
from curvewright.session import prepare_lookup, make_unique_path, shuffle_partitions
from curvewright.sources.folders import get_fs_and_path

# A key is hot if it appears at least this often in a sample of SAMPLES_PER_TASK rows per task.
HOT_KEY_MIN_SAMPLES = 10
SAMPLES_PER_TASK = 100


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` in a temporary directory on shared storage, and delete it on exit.

    Anything derived from the table must be materialised before the context exits.
    """
    spark = rows.sparkSession
    scratch_dir = make_unique_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        fs, path = get_fs_and_path(spark, scratch_dir)
        fs.delete(path, True)


def with_small_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column,
    unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add group aggregates like ``frames.with_group_aggregates``, in one shuffle instead of two.

    When most keys are unique, partial aggregation barely reduces the row count, so the rows are
    shuffled once and aggregated with a window function. Only hot keys, detected by sampling, are
    salted; the sample does not affect the result.

    Args:
        df: Input that is cheap to re-read and contains the first of the ``keys``.
        keys: The grouping columns. The last must functionally determine the others.
        salt_by: The column hashed to salt a hot key's rows.
        aggregates: Aggregate expressions keyed by output column name.
        having: The condition a group must satisfy to be kept.
        unpack: Expands each input row into the rows to aggregate, after the shuffle.
    """
    sample_size = SAMPLES_PER_TASK * shuffle_partitions(df.sparkSession)
    sample = df.select(keys[0]).sample(
        min(sample_size / max(df.count(), 1), 1.0), seed=0
    )
    hot_keys = prepare_lookup(
        sample.groupBy(keys[0]).count().where(col("count") >= HOT_KEY_MIN_SAMPLES)
    )

    non_skewed = unpack(df.join(hot_keys, keys[0], "left_anti").repartition(keys[0]))
    window = Window.partitionBy(*keys)
    windowed = non_skewed.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if hot_keys.isEmpty():
        return windowed.where(having)
    agg_cols = [agg.alias(name) for name, agg in aggregates.items()]
    skewed = unpack(df.join(hot_keys, keys[0], "left_semi"))
    salted = frames.with_group_aggregates(skewed, keys[-1], salt_by, agg_cols, having)
    return windowed.where(having).unionByName(salted)
