"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and a path of length n converges in roughly log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from curvewright.session import prepare_lookup, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Both ``edges`` and the result have the columns ``node`` and ``parent``, with ``parent < node``.
    The root (smallest node) of a component appears only as a parent.
    """
    edges = checkpoint(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("role") == "node").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.where(col("has_parent") & (col("degree") > 1)).isEmpty()


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return edges.join(
        prepare_lookup(min_parents.withColumnRenamed("node", join_key)),
        join_key,
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    parent = coalesce("smallest", "parent").alias("parent")
    return _with_min_parent(edges, "parent").select("node", parent).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    node = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = _with_min_parent(edges, "node")
    return joined.select(node.alias("node"), col("smallest").alias("parent")).distinct()
