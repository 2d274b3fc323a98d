"""Split oversized posting lists into sublists, so that list length does not grow with the table.

The broadcast graph has a bounded number of centroids. When that leaves a list oversized, an
executor fits a second-level graph to a sample of that list. These graphs stay in a DataFrame and
are cogrouped with their vectors, so the driver holds only one size per list.
"""

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curvewright.llm import arrays
from curvewright.llm.centroids import (
    CentroidGraph,
    as_matrix,
    distinct_unit_vectors,
    unit_vectors,
)
from curvewright.session import checkpoint

# Split lists that exceed this multiple of the target size. Replication alone stays below it.
MAX_OVERSIZE = 16

# Maps a list's graph and unit vectors to (vector index, sublist index) pairs, ordered by vector.
ListSelector = Callable[[CentroidGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Sublists:
    """The second level of a vector index.

    Attributes:
        graphs: One row per split ``list``, with its ``graph`` and the id of its ``first`` sublist.
        n_lists: The total number of list and sublist ids.
        most_parts: An upper bound on the number of sublists per list.
        group_size: The number of vectors that a task may hold.
    """

    graphs: DataFrame
    n_lists: int
    most_parts: int
    group_size: int

    @classmethod
    def fit(
        cls, postings: DataFrame, n_lists: int, list_size: int, sample_size: int
    ) -> Self | None:
        """Fit a graph for each oversized list in ``lists``, or return None if there are none."""
        entries = _explode_lists(postings)
        oversized = (
            entries.groupBy("list")
            .count()
            .where(col("count") > MAX_OVERSIZE * list_size)
        )
        sizes = oversized.toArrow().sort_by("list")
        if not len(sizes):
            return None
        n_sublists = np.minimum(
            sizes["count"].to_numpy() // list_size, math.ceil(sample_size / 4)
        )
        offsets = n_lists + arrays.lengths_to_offsets(n_sublists)
        plans = sizes.append_column("parts", [n_sublists]).append_column(
            "first", [offsets[:-1]]
        )

        def fit_graph(sample: pa.Table) -> pa.Table:
            points = distinct_unit_vectors(sample["embedding"])
            graph = pickle.dumps(
                tuple(CentroidGraph.fit(points, sample["parts"][0].as_py()))
            )
            return sample.select(["list", "first"])[:1].append_column(
                "graph", [[graph]]
            )

        to_split = entries.join(
            broadcast(postings.sparkSession.createDataFrame(plans)), "list"
        )
        is_sampled = pmod(xxhash64("vec_id", "embedding"), col("count")) < sample_size
        samples = to_split.where(is_sampled).groupBy("list")
        graphs = samples.applyInArrow(
            fit_graph, "list bigint, first bigint, graph binary"
        )
        return cls(
            checkpoint(graphs), int(offsets[-1]), int(n_sublists.max()), sample_size
        )

    def refine(self, df: DataFrame, selector: ListSelector) -> DataFrame:
        """Return one row per vector and list, replacing split ``lists`` with selected sublists."""

        def refine_group(vectors: pa.Table, graph_table: pa.Table) -> pa.Table:
            vector_indices = sublist_indices = np.empty(0, np.int64)
            if len(vectors):
                graph = CentroidGraph(*pickle.loads(graph_table["graph"][0].as_py()))
                vector_indices, sublist_indices = selector(
                    graph, unit_vectors(as_matrix(vectors["embedding"]))
                )
            lists = arrays.group_by_parent(
                graph_table["first"][0].as_py() + sublist_indices,
                vector_indices,
                len(vectors),
            )
            return vectors.select(["vec_id", "embedding"]).append_column("lists", lists)

        # Both broadcast tables have at most one narrow row per first-level list.
        entries = _explode_lists(df)
        split_ids = broadcast(self.graphs.select("list"))
        n_groups = ceil(count("*") / self.group_size).alias("n_groups")
        group_counts = (
            entries.join(split_ids, "list", "left_semi").groupBy("list").agg(n_groups)
        )
        group_counts = broadcast(checkpoint(group_counts))
        vector_salt = pmod(xxhash64("vec_id"), col("n_groups"))
        all_salts = explode(sequence(lit(0), col("n_groups") - 1))
        vectors, graphs = (
            side.join(group_counts, "list")
            .withColumn("group", salt)
            .groupBy("list", "group")
            for side, salt in ((entries, vector_salt), (self.graphs, all_salts))
        )
        unsplit = entries.join(split_ids, "list", "left_anti")
        unsplit = unsplit.select("vec_id", "embedding", array("list").alias("lists"))
        refined = vectors.cogroup(graphs).applyInArrow(
            refine_group, unsplit.schema.toNullable()
        )
        return unsplit.union(refined)


def _explode_lists(df: DataFrame) -> DataFrame:
    return df.select("vec_id", "embedding", explode("lists").alias("list"))
