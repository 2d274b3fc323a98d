"""Cluster near duplicates: min-max LSH finds candidates, and exact Jaccard similarity verifies them.

Documents with identical shingle sets are deduplicated first. Two remaining documents are connected
by an edge if they share an LSH bucket and meet the similarity threshold. Candidate pairs are never
materialised, because one bucket may hold a third of the corpus. Instead, documents are partitioned
into *parts* and compared in bounded-size *tiles*, each of which returns a spanning forest of its
edges:

1. Each candidate is assigned to a tile with its likely matches. This takes linear work and usually
   connects each duplicate cluster, regardless of its size.
2. A bucket is unresolved if it still spans multiple components. Its documents are compared with the
   parts of the other components, so every edge that could merge two components is checked. Pages
   generated from one template would need an all-pairs comparison, so buckets larger than a part
   are first pruned of documents that provably have too many unique shingles to match.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from curvewright.llm import arrays, frames
from curvewright.llm.minmax import Banding, shingle_sets
from curvewright.operators.components import connected_components
from curvewright.session import prepare_lookup, broadcast_if_small, checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_RATE = 1e-5

# Approximate number of shingles per part; a tile holds one or two parts. Short documents are given
# a minimum weight, which also bounds the number of documents per part.
PART_SHINGLES = 400_000
MIN_WEIGHT = 400

# A bucket is considered hot if its weight exceeds this fraction of a part.
HOT_BUCKET_FRACTION = 0.25


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents match if their Jaccard similarity is at least ``threshold``, using exact arithmetic.
    The false negative rate is ``miss_rate`` at the threshold and far lower for more similar pairs.
    Each component is identified by its smallest ``doc_id``, which is the document that is kept.
    ``part_shingles`` affects memory usage but never the result.

    Null and blank texts have no shingles and match nothing. Rows that share an id are treated as
    one document with the matches of all its texts. Rows with a null id match nothing and are kept.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle must have a word."
        )
    sketch_batch = partial(
        _compute_sketches, shingle_words, Banding.for_threshold(threshold, miss_rate)
    )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    verify = partial(_verify_candidates, threshold=exact_threshold)
    texts = docs.select(col("doc_id").cast("bigint"), "text")

    schema = (
        "doc_id bigint, n_shingles bigint, set_key array<bigint>, buckets array<bigint>"
    )
    sketches = checkpoint(frames.map_slices(texts, sketch_batch, schema))
    exact_duplicates = checkpoint(_find_exact_duplicates(sketches))
    deduplicated = sketches.join(
        broadcast_if_small(exact_duplicates), ["doc_id", "set_key"], "left_anti"
    )
    weight = greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight")
    banded = deduplicated.select("doc_id", weight, explode("buckets").alias("bucket"))
    members = checkpoint(
        _unresolved_buckets(banded.withColumn("component", col("doc_id")))
    )

    assignments = checkpoint(_assign_parts(members, part_shingles))
    candidate_texts = texts.join(
        broadcast_if_small(assignments.select("doc_id")), "doc_id", "left_semi"
    )
    schema = "doc_id bigint, shingles array<bigint>, buckets array<bigint>"
    sets = checkpoint(
        frames.map_slices(candidate_texts.distinct(), sketch_batch, schema)
    )

    parents = connected_components(
        verify(_build_candidate_tiles(assignments, part_shingles), sets)
    )
    members = checkpoint(
        _unresolved_buckets(_with_component(members, parents, "component"))
    )
    edges = parents.unionByName(
        exact_duplicates.select(col("doc_id").alias("node"), "parent")
    )
    if not members.isEmpty():
        members = _prune_hot_buckets(members, sets, exact_threshold, part_shingles)
        edges = edges.unionByName(
            verify(_remaining_tiles(members, part_shingles), sets)
        )

    sizes = sketches.select("doc_id", "n_shingles")
    marked = _with_component(sizes, connected_components(edges), "component_id")
    return marked.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_near_duplicates`` keeps, with columns unchanged.

    Kept rows with a non-null id are also deduplicated on ``doc_id`` and ``text``.
    """
    join_key = frames.unique_column_name(docs, "dropped_id")
    marked = mark_near_duplicates(docs, shingle_words, threshold)
    id_counts = marked.groupBy(col("doc_id").alias(join_key), "kept").count()
    affected = prepare_lookup(id_counts.where(~col("kept") | (col("count") > 1)))
    join_condition = col("doc_id") == col(join_key)
    unique_docs = docs.join(affected.select(join_key), join_condition, "left_anti")
    repeated_ids = affected.where("kept").select(join_key)
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(repeated_ids, join_condition, "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(
    shingle_words: int, banding: Banding, doc_ids: pa.Array, texts: pa.Array
) -> dict:
    shingles, sizes = shingle_sets(texts, shingle_words)
    digest_terms = np.vstack(
        [
            np.zeros(2, np.uint64),
            np.column_stack([shingles, arrays.splitmix64(shingles)]),
        ]
    )
    set_keys = np.diff(
        np.cumsum(digest_terms, axis=0)[arrays.lengths_to_offsets(sizes)], axis=0
    )
    return {
        "doc_id": doc_ids,
        "n_shingles": sizes,
        "set_key": arrays.to_list_array(
            set_keys.view(np.int64).ravel(), np.full(len(sizes), 2)
        ),
        "shingles": arrays.to_list_array(shingles.view(np.int64), sizes),
        "buckets": banding.keys(shingles, sizes),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return documents with the same 128-bit shingle set digest as a ``parent`` with a smaller id."""
    keyed = sketches.where(col("n_shingles") > 0).select("doc_id", "set_key")
    aggregates = [F.min("doc_id").alias("parent"), F.max("doc_id").alias("last")]
    grouped = frames.with_group_aggregates(
        keyed, "set_key", "doc_id", aggregates, expr("parent < last")
    )
    return grouped.where(col("parent") < col("doc_id")).drop("last")


def _with_component(rows: DataFrame, parents: DataFrame, name: str) -> DataFrame:
    joined = rows.join(
        broadcast_if_small(parents), col("doc_id") == col("node"), "left"
    )
    return joined.withColumn(name, coalesce("parent", "doc_id")).drop("node", "parent")


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple components, with the smallest one as ``home``."""
    aggregates = [
        F.min("component").alias("home"),
        F.max("component").alias("last"),
        F.sum("weight").alias("bucket_weight"),
    ]
    valid_members = members.select("bucket", "doc_id", "component", "weight").dropna(
        subset="doc_id"
    )
    return frames.with_group_aggregates(
        valid_members, "bucket", "doc_id", aggregates, expr("home < last")
    )


def _random_part_index(group: Column, weight: Column, part_shingles: int) -> Column:
    """Hash-partition a group's documents into ``ceil(weight / part_shingles)`` parts."""
    salt = pmod(xxhash64("doc_id", group), ceil(weight / part_shingles))
    return xxhash64(group, salt)


def _assign_parts(members: DataFrame, part_shingles: int) -> DataFrame:
    """Return one row per document, with its largest bucket and a ``part`` within its ``home`` group.

    The ``home`` component is partitioned separately. Otherwise a few documents from other components
    would be spread over all parts of a huge component, forcing every pair of parts to be compared.
    """
    docs = members.groupBy("doc_id", "component").agg(
        F.min("home").alias("home"),
        F.max("weight").alias("weight"),
        F.max("bucket_weight").alias("bucket_weight"),
        max_by("bucket", "bucket_weight").alias("bucket"),
    )
    is_merged_into_home = (col("component") == col("home")) & (
        col("component") != col("doc_id")
    )
    grouped = docs.withColumn("group", xxhash64("home", is_merged_into_home))
    aggregates = [F.sum("weight").alias("group_weight")]
    weighted = frames.with_group_aggregates(
        grouped, "group", "doc_id", aggregates, lit(True)
    )
    return weighted.withColumn(
        "part", _random_part_index(col("group"), col("group_weight"), part_shingles)
    )


def _build_candidate_tiles(assignments: DataFrame, part_shingles: int) -> DataFrame:
    """Build one tile per part, plus extra tiles that repartition hot buckets to connect their parts."""
    weight = col("bucket_weight")
    hot_bucket_tile = _random_part_index(col("bucket"), weight, part_shingles)
    tiles = array_compact(
        array(
            "part", when(weight > HOT_BUCKET_FRACTION * part_shingles, hot_bucket_tile)
        )
    )
    return assignments.select("doc_id", "component", explode(tiles).alias("tile"))


def _prune_hot_buckets(
    members: DataFrame, sets: DataFrame, threshold: Fraction, part_shingles: int
) -> DataFrame:
    """From each bucket larger than a part, drop documents that cannot match any other member.

    Sets of sizes ``n`` and ``m`` match only if they share at least ``(n + m) * t / (1 + t)``
    shingles. Shingles unique to a set cannot be shared, which gives an upper bound on the size of
    its matches. A set is kept only if its bound is at least the bucket's minimum size and its size
    is at most the bucket's maximum bound.
    """
    is_oversized = col("bucket_weight") > part_shingles
    hot_members = members.where(is_oversized)
    if hot_members.isEmpty():
        return members
    hot_sets = sets.join(
        prepare_lookup(hot_members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    # Rows may share an id, so include the shingles in the set's key.
    keyed_sets = hot_sets.withColumns(
        {"set": xxhash64("doc_id", "shingles"), "size": F.size("shingles")}
    )
    unshared_counts = (
        keyed_sets.select("set", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set").alias("set"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("set")
        .count()
    )
    size = col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = (size - zeroifnull("count")) * (
        numerator + denominator
    ) / numerator - size
    by_doc = keyed_sets.join(unshared_counts, "set", "left").groupBy("doc_id")
    doc_bounds = by_doc.agg(
        F.min(size).alias("size"), F.max(max_match_size).alias("bound")
    )
    with_doc_bounds = checkpoint(hot_members.join(prepare_lookup(doc_bounds), "doc_id"))
    aggregates = [F.min(size).alias("least_size"), F.max("bound").alias("widest_bound")]
    with_bucket_bounds = frames.with_group_aggregates(
        with_doc_bounds, "bucket", "doc_id", aggregates, lit(True)
    )
    candidates = with_bucket_bounds.where(
        "least_size <= bound AND size <= widest_bound"
    ).select(members.columns)
    return checkpoint(members.where(~is_oversized).union(candidates))


def _remaining_tiles(members: DataFrame, part_shingles: int) -> DataFrame:
    """Pair each document with every part that has a same-bucket candidate from another component."""
    parts = _assign_parts(members, part_shingles).select("doc_id", "part")
    with_parts = members.select("bucket", "doc_id", "component").join(
        prepare_lookup(parts), "doc_id"
    )
    salted = frames.with_salt(with_parts, "doc_id")
    bucket_parts = salted.groupBy("bucket", col("part").alias("other")).agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    bucket_parts = bucket_parts.join(
        salted.groupBy("bucket").agg(frames.collect_salts(salted)), "bucket"
    )
    doc_part_pairs = salted.join(
        frames.explode_salts(bucket_parts), ["bucket", "salt"]
    ).where((col("low") != col("component")) | (col("high") != col("component")))
    tile = xxhash64(least("part", "other"), greatest("part", "other"))
    return doc_part_pairs.select("doc_id", "component", tile.alias("tile")).distinct()


def _verify_candidates(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the verified edges between components in each tile, as ``node`` and smaller ``parent``."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _Tile(tile, threshold).join_components(old_labels)
        node, parent = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        )
        return pa.table({"node": node, "parent": parent})

    tiled_sets = sets.join(prepare_lookup(tiles), "doc_id").drop("doc_id")
    return tiled_sets.groupBy("tile").applyInArrow(
        build_spanning_forest, "node bigint, parent bigint"
    )


class _Tile:
    """The bucket keys and full shingle sets of a bounded number of documents."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        shingles, self.sizes = arrays.flatten_lists(rows["shingles"])
        encoded = pa.array(shingles).dictionary_encode()
        self.sets = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(encoded.dictionary), bool)
        self.buckets = arrays.flatten_lists(rows["buckets"])[0].reshape(len(rows), -1)
        self.threshold = threshold

    def join_components(self, components: np.ndarray) -> np.ndarray:
        """Merge matching components under their smallest label, skipping same-component pairs."""
        labels = components.copy()
        for doc in range(1, len(labels)):
            others = np.flatnonzero(labels[:doc] != labels[doc])
            candidates = others[(self.buckets[others] == self.buckets[doc]).any(axis=1)]
            if len(candidates):
                matched_labels = np.append(
                    labels[candidates[self._are_similar(doc, candidates)]], labels[doc]
                )
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _are_similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        self.marks[self.sets[doc]] = True
        is_shared = self.marks[
            np.concatenate([self.sets[candidate] for candidate in candidates])
        ]
        self.marks[self.sets[doc]] = False
        intersection = np.add.reduceat(
            is_shared,
            arrays.lengths_to_offsets(self.sizes[candidates])[:-1],
            dtype=np.int64,
        )
        union = self.sizes[doc] + self.sizes[candidates] - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
