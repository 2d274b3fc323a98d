"""Mine (anchor, positive, hard negative) triplets for contrastive training.

A row's score is its inner product with the anchor, after integer quantisation. Positives are the
top-scoring rows with the anchor's label. A hard negative has a different label and scores within a
window below its positive: high enough to be informative, but not so high that it is likely
mislabelled.

Both searches are exact. Rows are hash-partitioned into shards and anchors into blocks, both of
bounded size, and a threshold join runs on every (shard, block) pair, or *cell*. Positives are
searched per label, so a hot label simply has more shards. Each shard emits only its top k matches,
and no vectors pass through the driver.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from curvewright.llm import arrays
from curvewright.llm.integer_vectors import (
    MAX_SQUARED_LENGTH,
    SCALE,
    is_usable,
    quantise,
)
from curvewright.llm.threshold_join import Matches, top_k_per_window
from curvewright.session import prepare_lookup, checkpoint

# Approximate number of vector components per shard of rows, and per block of anchors.
CELL_VALUES = 1 << 20

MATCHES_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


class MiningConfig(NamedTuple):
    """Positives per anchor, negatives per positive, and their window as percentages of its score."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90


DEFAULT_MINING_CONFIG = MiningConfig()


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = DEFAULT_MINING_CONFIG,
    scale: int = SCALE,
) -> DataFrame:
    """Mine triplets for the anchors in ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Matches are ranked by descending score, with ties broken by the smaller id. Window bounds are
    inclusive, so a positive that scores 0 gets negatives that score 0, and one below 0 gets none.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the first by label and vector. Shorter vectors, including empty
    ones, are zero-padded. Other columns are ignored. The result is empty if there are no anchors.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    rows = checkpoint(_prepare_vectors(vectors, is_anchor))
    sizes = (
        count("*"),
        count_if("is_anchor"),
        greatest(F.max(size("embedding")), lit(1)),
    )
    n_rows, n_anchors, width = rows.agg(*sizes).first()
    rows_per_cell = max(CELL_VALUES // width, 1)
    search = partial(_search_windows, scale=scale, width=width)

    by_label = _with_label_grids(rows, rows_per_cell)
    full_range = array(_score_window(lit(-MAX_SQUARED_LENGTH), lit(MAX_SQUARED_LENGTH)))
    queries = by_label.where("is_anchor").withColumn("windows", full_range)
    positives = search(queries, by_label, rule.positives, must_differ="vec_id")

    global_grid = {
        "grid": lit("all"),
        "shard": lit(max(math.ceil(n_rows / rows_per_cell), 1)).cast("bigint"),
        "block": lit(max(math.ceil(n_anchors / rows_per_cell), 1)).cast("bigint"),
    }
    candidates = rows.withColumns(global_grid)
    anchors = candidates.where("is_anchor").join(
        _negative_score_windows(positives, rule), "vec_id"
    )
    return search(anchors, candidates, rule.negatives, must_differ="label").select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _prepare_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    content = struct(
        "label", "embedding", coalesce(is_anchor, lit(False)).alias("is_anchor")
    )
    return (
        vectors.where(isnotnull("vec_id") & isnotnull("label") & is_usable())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(content).alias("content"))
        .select("vec_id", "content.*")
    )


def _with_label_grids(rows: DataFrame, rows_per_cell: int) -> DataFrame:
    """Assign each label a ``grid`` with shard and block counts, dropping labels without anchors."""
    grids = rows.groupBy("label").agg(
        ceil(count("*") / rows_per_cell).alias("shard"),
        ceil(count_if("is_anchor") / rows_per_cell).alias("block"),
    )
    joined = rows.join(prepare_lookup(grids.where(col("block") > 0)), "label")
    return joined.withColumn("grid", col("label"))


def _score_window(
    low: Column,
    high: Column,
    positive_id: Column | None = None,
    score: Column | None = None,
) -> Column:
    fields = {
        "low": low,
        "high": high,
        "positive_id": positive_id,
        "positive_score": score,
    }
    return struct(
        *(lit(value).cast("bigint").alias(name) for name, value in fields.items())
    )


def _negative_score_windows(positives: DataFrame, rule: MiningConfig) -> DataFrame:
    """Collect the negatives' score ``windows``, one per positive, keyed by anchor ``vec_id``."""

    def compute_bound(round_fn: Callable[[Column], Column], percent: int) -> Column:
        return round_fn(col("score").cast("decimal(19)") * percent / 100)

    bounds = compute_bound(ceil, rule.low_percent), compute_bound(
        floor, rule.high_percent
    )
    windows = collect_list(_score_window(*bounds, col("vec_id"), col("score"))).alias(
        "windows"
    )
    return (
        positives.groupBy("anchor_id")
        .agg(windows)
        .withColumnRenamed("anchor_id", "vec_id")
    )


def _search_windows(
    anchors: DataFrame,
    rows: DataFrame,
    k: int,
    must_differ: str,
    scale: int,
    width: int,
) -> DataFrame:
    """Return the top ``k`` rows per anchor score window, as ``MATCHES_SCHEMA`` plus ``rank``."""

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(
            block, shard.sort_by("vec_id"), k, must_differ, scale, width
        )

    cells = _group_by_cell(anchors, "block", "shard").cogroup(
        _group_by_cell(rows, "shard", "block")
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        desc("score"), "vec_id"
    )
    matches = cells.applyInArrow(search_cell, MATCHES_SCHEMA)
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _group_by_cell(rows: DataFrame, own: str, other_axis: str) -> GroupedData:
    """Group rows by cell, hash-partitioning on axis ``own`` and replicating along ``other_axis``.

    Both columns hold the grid's dimensions on input, and are replaced with cell indices.
    """
    bucketed = rows.withColumn(own, pmod(xxhash64("vec_id"), col(own)))
    replicated = bucketed.withColumn(
        other_axis, explode(sequence(lit(0), col(other_axis) - 1))
    )
    return replicated.toDF(*replicated.columns).groupBy("grid", "shard", "block")


def _search_cell(
    block: pa.Table, shard: pa.Table, k: int, must_differ: str, scale: int, width: int
) -> pa.Table:
    windows = block["windows"].combine_chunks().flatten()
    counts = pc.list_value_length(block["windows"]).to_numpy()
    by_window = []
    if len(block) and len(shard):
        # Pad anchors that have fewer windows than the others with the empty range [1, 0].
        low, high = (np.full((counts.max(), len(block)), bound) for bound in (1, 0))
        indices = arrays.concat_ranges(0, counts), arrays.parent_indices(counts)
        low[indices], high[indices] = windows.field("low"), windows.field("high")
        anchor_keys = pc.unique(block[must_differ])
        query_codes, row_codes = (
            pc.index_in(side[must_differ], anchor_keys).fill_null(-1).to_numpy()
            for side in (block, shard)
        )
        queries, rows = (
            quantise(side["embedding"], scale, width) for side in (block, shard)
        )
        by_window = top_k_per_window(
            queries, rows, low, high, k, lambda i, j: query_codes[i] != row_codes[j]
        )
    all_matches = Matches.joined(*by_window)
    window_indices = arrays.parent_indices(
        np.array([len(matches.row) for matches in by_window], int)
    )
    matched_windows = windows.take(
        arrays.lengths_to_offsets(counts)[all_matches.query] + window_indices
    )
    return pa.table(
        {
            "anchor_id": block["vec_id"].take(all_matches.query),
            "positive_id": matched_windows.field("positive_id"),
            "positive_score": matched_windows.field("positive_score"),
            "vec_id": shard["vec_id"].take(all_matches.row),
            "score": all_matches.score,
        }
    )
