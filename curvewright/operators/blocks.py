"""Split long series into blocks of roughly equal size, even when their rows are skewed over time.

A small sample identifies the long series and their split points. It affects only partitioning,
never results. The number of split points depends on the session's shuffle partitions rather than
the data volume, which bounds the amount of data collected and broadcast here.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from curvewright.operators.timeline import Timeline
from curvewright.session import checkpoint, shuffle_partitions

BLOCK = "_block"
IS_SPLIT = "_is_cut"

# Multiple blocks per task balance the load; a minimum size limits overhead at block boundaries.
BLOCKS_PER_TASK = 8
MIN_BLOCK_ROWS = 4096
SAMPLES_PER_BLOCK = 16


def target_block_count(spark: SparkSession) -> int:
    """Return the approximate number of blocks to split a large table into."""
    return shuffle_partitions(spark) * BLOCKS_PER_TASK


def draw_sample(rows: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_BLOCK`` rows per target block."""
    n_blocks = target_block_count(rows.sparkSession)
    rows_per_block = max(MIN_BLOCK_ROWS, SAMPLES_PER_BLOCK, rows.count() / n_blocks)
    return rows.sample(SAMPLES_PER_BLOCK / rows_per_block, seed=0)


def with_blocks(rows: DataFrame, timeline: Timeline, sample: DataFrame) -> DataFrame:
    """Add each row's ``BLOCK`` index within its series and an ``IS_SPLIT`` flag for that series.

    The input rows are not shuffled. Split series are checkpointed, and a filter on ``IS_SPLIT``
    reads only the checkpoint. Identical rows cannot be split across blocks, so rows that the sample
    shows to be heavily duplicated are deduplicated.
    """
    split_points = _choose_split_points(sample, timeline)
    # Collect the split points so that every branch of the plan and every retry uses the same ones.
    collected = split_points.toArrow()
    unsplit = rows.withColumns({IS_SPLIT: lit(False), BLOCK: lit(0)})
    keys = list(timeline.keys)
    if not collected.num_rows:
        return unsplit
    long_series = rows.sparkSession.createDataFrame(collected, split_points.schema)
    if any(collected["_common"].to_pylist()):
        rows = _reduce_duplicates(
            rows, long_series.select(explode("_common").alias("_row"))
        )
    joined = rows.join(broadcast(long_series.drop("_common")), keys)
    assigned = _search_split_points(
        joined, timeline, max(len(points) for points in collected["_cuts"])
    )
    checkpointed = checkpoint(
        assigned.select(*rows.columns, lit(True).alias(IS_SPLIT), BLOCK)
    )
    return checkpointed.unionByName(
        unsplit.join(broadcast(long_series.select(keys)), keys, "left_anti")
    )


def _choose_split_points(sample: DataFrame, timeline: Timeline) -> DataFrame:
    """Find evenly spaced split points (``_cuts``) and duplicates (``_common``) per long series."""
    is_split_point = col("_n") % SAMPLES_PER_BLOCK == 0
    split_points = sort_array(
        collect_set(when(is_split_point, struct(*timeline.ordering)))
    )
    duplicates = collect_set(when(col("_is_tied"), struct(*sample.columns)))
    return (
        sample.withColumns(
            {"_n": timeline.row_number(), "_is_tied": timeline.is_tied()}
        )
        .groupBy(*timeline.keys)
        .agg(split_points.alias("_cuts"), duplicates.alias("_common"))
        .where(size("_cuts") > 0)
    )


def _reduce_duplicates(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    unmatched = rows.join(
        broadcast(duplicates), struct(*rows.columns) == col("_row"), "left_anti"
    )
    return unmatched.unionByName(duplicates.select("_row.*"))


def _search_split_points(
    rows: DataFrame, timeline: Timeline, max_splits: int
) -> DataFrame:
    """Assign blocks by binary search of ``_cuts``, one projection per step to stay in codegen."""
    rows = rows.withColumns({BLOCK: lit(0), "_place": struct(*timeline.ordering)})
    for step in (2**power for power in reversed(range(max_splits.bit_length()))):
        is_at_or_after_split = f"get(_cuts, {BLOCK} + {step - 1}) <= _place"
        rows = rows.withColumn(
            BLOCK, expr(f"{BLOCK} + if({is_at_or_after_split}, {step}, 0)")
        )
    return rows
