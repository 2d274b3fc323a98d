"""Pairwise comparison of the markets in a group, using matrix products instead of a self-join.

A small group is processed in a single task. A large group is hashed into buckets (the ``part``
column) of a fixed target size, and each pair of buckets forms a *tile* that is processed
independently. A task never holds more than two buckets, and only the pairs that a comparison keeps
are materialised as rows. An optional *candidate filter* prunes a market from the tiles in which it
has no candidate pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
)

from curvewright.operators.grouped import Columns, map_groups
from curvewright.session import prepare_lookup, checkpoint, shuffle_partitions

MARKETS_PER_PART = 512

# Takes the members of the large groups, each with its bucket in ``part``. Returns ``market_id`` and
# ``part`` rows that map each market of a candidate pair to the other market's bucket.
CandidateFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Tile:
    """The ``members`` to compare, and their indices for a result matrix's rows and columns."""

    members: pa.Table
    left: np.ndarray
    right: np.ndarray

    @property
    def market_ids(self) -> np.ndarray:
        """The members' ids, in ascending order."""
        return self.members["market_id"].to_numpy()

    @property
    def is_diagonal(self) -> bool:
        """Whether the tile compares a bucket with itself."""
        return self.left[0] == self.right[0]

    def distinct_pairs(self) -> np.ndarray:
        """Return a mask over the result matrix that selects each pair of distinct markets once."""
        if self.is_diagonal:
            return self.left[:, None] < self.right
        return np.ones((len(self.left), len(self.right)), dtype=bool)

    def symmetric(self, result: np.ndarray, fill_value: float | bool) -> np.ndarray:
        """Expand ``result`` to a symmetric matrix, with ``fill_value`` for pairs not compared."""
        matrix = np.full((len(self.members),) * 2, fill_value)
        matrix[np.ix_(self.left, self.right)] = result
        matrix[np.ix_(self.right, self.left)] = result.T
        np.fill_diagonal(matrix, fill_value)
        return matrix

    def pair_ids(self, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ids of the selected pairs in matrix order, with ``market_a < market_b``."""
        rows, columns = np.nonzero(mask)
        left_ids = self.market_ids[self.left[rows]]
        right_ids = self.market_ids[self.right[columns]]
        return {
            "market_a": np.minimum(left_ids, right_ids),
            "market_b": np.maximum(left_ids, right_ids),
        }


def compare_in_tiles(
    members: DataFrame,
    keys: Sequence[str],
    compare: Callable[[Tile], Columns],
    schema: str,
    candidate_filter: CandidateFilter | None = None,
    widening: int = 1,
) -> DataFrame:
    """Run ``compare`` on tiles that together cover each group's pairs of markets exactly once.

    ``members`` has one row per group and ``market_id``. It is read twice, first to size the groups.
    With a ``candidate_filter``, a large group's tiles contain only the markets it assigns to them.
    ``widening`` multiplies the bucket size, which reduces replication and suits narrow rows.
    """
    tile_keys = [*keys, "_left", "_right"]
    tiled_df = (
        _with_parts(members, keys, widening * MARKETS_PER_PART, candidate_filter)
        .withColumn("_other", explode("_others"))
        .withColumns(
            {"_left": least("_part", "_other"), "_right": greatest("_part", "_other")}
        )
        .drop("_n_parts", "_others", "_other")
        .repartition(shuffle_partitions(members.sparkSession), *tile_keys)
    )

    def compare_buckets(tile: pa.Table) -> Columns | None:
        tile = tile.sort_by("market_id")
        buckets = tile["_part"].to_numpy()
        left = np.flatnonzero(buckets == tile["_left"][0].as_py())
        right = np.flatnonzero(buckets == tile["_right"][0].as_py())
        return compare(Tile(tile, left, right)) if len(left) and len(right) else None

    return map_groups(tiled_df, tile_keys, compare_buckets, schema)


def pack_histories(rows: DataFrame, *fields: str) -> DataFrame:
    """Aggregate each market into a ``history`` struct of arrays: ``day`` numbers and each field."""
    entries = collect_list(struct(unix_date("obs_date").alias("day"), *fields))
    history = struct(*(entries[name].alias(name) for name in ("day", *fields)))
    return rows.groupBy("market_id").agg(history.alias("history"))


def unpack_histories(
    histories: pa.Array | pa.ChunkedArray, *fields: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct days and a markets-by-days matrix per field, with NaN where missing."""

    def flatten_field(field: str) -> np.ndarray:
        return pc.list_flatten(pc.struct_field(histories, field)).to_numpy(
            zero_copy_only=False
        )

    lengths = pc.list_value_length(pc.struct_field(histories, "day")).to_numpy()
    rows = np.repeat(np.arange(len(histories)), lengths)
    days, columns = np.unique(flatten_field("day"), return_inverse=True)
    matrices = [np.full((len(histories), len(days)), np.nan) for _ in fields]
    for field, matrix in zip(fields, matrices):
        matrix[rows, columns] = flatten_field(field)
    return days, matrices


def _with_parts(
    members: DataFrame,
    keys: Sequence[str],
    bucket_size: int,
    candidate_filter: CandidateFilter | None,
) -> DataFrame:
    """Add each market's bucket (``_part``) and the buckets to compare it with (``_others``)."""
    bucket_counts = members.groupBy(*keys).agg(
        ceil(count("*") / bucket_size).alias("_n_parts")
    )
    is_large = col("_n_parts") > 1
    n_buckets = coalesce("_n_parts", lit(1))
    large_groups = prepare_lookup(bucket_counts.where(is_large))
    # Buckets are contiguous hash ranges, so a wide bucket overlaps only a few narrow ones.
    bucket = shiftright(shiftrightunsigned(xxhash64("market_id"), 33) * n_buckets, 31)
    bucketed_df = members.join(large_groups, list(keys), "left").withColumn(
        "_part", bucket
    )
    if candidate_filter is None or large_groups.isEmpty():
        return bucketed_df.withColumn("_others", sequence(lit(0), n_buckets - 1))
    bucketed_df = checkpoint(bucketed_df)
    candidates = candidate_filter(
        bucketed_df.where(is_large).drop("_n_parts").withColumnRenamed("_part", "part")
    )
    candidate_buckets = candidates.groupBy("market_id").agg(
        collect_set("part").alias("_others")
    )
    others = when(is_large, col("_others")).otherwise(array("_part"))
    return bucketed_df.join(
        candidate_buckets.hint("merge"), "market_id", "left"
    ).withColumn("_others", others)
