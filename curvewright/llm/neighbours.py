"""Approximate nearest neighbour search by cosine, using balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query runs a beam search over a broadcast centroid graph and scans
the lists within a pruning ratio of the nearest centroid's distance. The ratio and beam width are
calibrated by measuring recall against brute force, so queries scan few lists on clustered data and
many on unclustered data. Oversized lists are split into ``sublists``, searched in the same way.

Queries and postings are cogrouped into bounded-size *cells*. Short lists are packed into a *page*,
so a query is sent once per page rather than once per list. A page with many vectors or queries is
split into multiple cells, never truncated.

Vectors are rows of ``vec_id`` and ``embedding``. A row is ignored if its id is null, or if its
vector is null, zero, or has a null or non-finite component. Cosine similarity is undefined between
vectors of different dimensions, so each dimensionality is indexed and searched separately.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from curvewright.llm import arrays, frames
from curvewright.llm.centroids import (
    BEAM_WIDTH,
    CentroidGraph,
    as_matrix,
    distinct_unit_vectors,
    rescale_vectors,
    unit_vectors,
)
from curvewright.llm.sublists import ListSelector, Sublists
from curvewright.session import prepare_lookup, checkpoint

LIST_SIZE = 64
MAX_LISTS = 16_384
MIN_LISTS_OPENED = 8

# Replicate a vector to at most this many lists, within this ratio of its nearest centroid distance.
REPLICAS = 8
REPLICA_RATIO = 1.4

# Maximum number of values sampled to fit centroids: 65,536 vectors of 64 dimensions.
MAX_SAMPLE_VALUES = 1 << 22

# Number of sampled vectors searched by brute force to calibrate the pruning ratio.
PROBES = 256
TARGET_RECALL = 0.98

# Additional recall loss tolerated in the beam search, and again in sublist selection.
RECALL_SLACK = 0.005

# Approximate cap on embedding values per cell, applied separately to postings and queries.
CELL_VALUES = 1 << 20

# Number of queries and postings compared in one matrix multiplication.
BLOCK_QUERIES, BLOCK_POSTINGS = 256, 2048

MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A search index over vectors of one dimensionality.

    Attributes:
        rows: Each vector with its assigned ``lists`` from the centroid ``graph``.
        postings: The same rows, with split lists replaced by their ``sublists``.
        probes: Sample vectors used as queries to measure recall.
    """

    rows: DataFrame
    postings: DataFrame
    graph: Broadcast
    sublists: Sublists | None
    probes: pa.Table
    dimensions: int
    lists_per_page: int


class SearchPlan(NamedTuple):
    """The pruning ratio, beam width, minimum sublists to scan, and recall measured on the probes."""

    ratio: float = 1.0
    beam: int = BEAM_WIDTH
    min_sublists: int = MIN_LISTS_OPENED
    recall: float = 1.0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index and search ``vectors``, returning ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, with ties broken by the smaller
    id. A query never matches its own id, and gets fewer than ``k`` rows only if no more exist. Rows
    that share an id count once, with their best score. The result is empty if no vector is usable.
    """
    matches = [
        _search_cells(index, queries, k, calibrate(index, k, target_recall))
        for index in build_indexes(vectors)
    ]
    if not matches:
        return _merge_top_k(vectors.sparkSession.createDataFrame([], MATCHES_SCHEMA), k)
    return _merge_top_k(reduce(DataFrame.union, matches), k)


def build_indexes(
    vectors: DataFrame,
    list_size: int = LIST_SIZE,
    replicas: int = REPLICAS,
    max_lists: int = MAX_LISTS,
    max_sample_values: int = MAX_SAMPLE_VALUES,
) -> Iterator[VectorIndex]:
    """For each dimensionality, fit centroids on a bounded sample and index every usable row.

    ``max_lists`` caps the size of the broadcast graph; tables that need more lists use sublists.
    """
    usable = checkpoint(_select_usable_vectors(vectors))
    for dimensions, count in sorted(
        usable.groupBy(F.size("embedding")).count().collect()
    ):
        rows = usable.where(F.size("embedding") == dimensions)
        sample_size = max(max_sample_values // dimensions, 1)
        sample = _sample_rows(rows, count, sample_size)
        target_lists = min(math.ceil(count / list_size), max_lists)
        fitted_graph = CentroidGraph.fit(
            distinct_unit_vectors(sample["embedding"]), target_lists
        )
        graph = vectors.sparkSession.sparkContext.broadcast(tuple(fitted_graph))

        postings = assigned = checkpoint(
            _assign_lists(
                rows,
                graph,
                lambda root_graph, unit_vecs: root_graph.assign(
                    unit_vecs, replicas, REPLICA_RATIO
                ),
            )
        )
        n_lists = len(fitted_graph.centroids)
        if sublists := Sublists.fit(assigned, n_lists, list_size, sample_size):
            refined = sublists.refine(
                assigned, lambda subgraph, unit_vecs: subgraph.assign(unit_vecs, 1, 1)
            )
            postings = checkpoint(refined)
            n_lists = sublists.n_lists
        lists_per_page = max(
            CELL_VALUES * n_lists // (count * replicas * dimensions), 1
        )
        probes = sample.take(np.arange(min(PROBES, len(sample))))
        yield VectorIndex(
            assigned, postings, graph, sublists, probes, dimensions, lists_per_page
        )


def calibrate(
    index: VectorIndex, k: int, target_recall: float = TARGET_RECALL
) -> SearchPlan:
    """Return the cheapest plan whose recall@k on the probes is approximately ``target_recall``.

    The pruning ratio is chosen assuming an exhaustive centroid search. The beam is then widened
    until it reaches that recall, and the sublist count is raised until an end-to-end search does too.
    """
    ground_truth = _exact_neighbours(index, k)
    if len(ground_truth) == 0:
        return SearchPlan()
    graph = CentroidGraph(*index.graph.value)
    unit_vecs = unit_vectors(as_matrix(index.probes["embedding"]))
    list_ids, replica_counts = arrays.flatten_lists(ground_truth["lists"])
    probe_list_pairs = (
        np.repeat(ground_truth["query_id"].to_numpy(), replica_counts),
        list_ids,
    )
    starts = arrays.lengths_to_offsets(replica_counts)[:-1]
    required_ratios = np.minimum.reduceat(
        graph.needed_ratios(unit_vecs, _min_lists(k))[probe_list_pairs], starts
    )
    ratio = float(np.quantile(required_ratios, target_recall, method="higher")) * (
        1 + 1e-9
    )

    def evaluate_beam(beam: int) -> SearchPlan:
        is_selected = np.zeros((len(unit_vecs), len(graph.centroids)), bool)
        is_selected[graph.select(unit_vecs, ratio, _min_lists(k), beam)] = True
        recall = np.logical_or.reduceat(is_selected[probe_list_pairs], starts).mean()
        return SearchPlan(ratio, beam, _min_lists(k), float(recall))

    plan = evaluate_beam(BEAM_WIDTH)
    while plan.recall < target_recall - RECALL_SLACK and plan.beam < len(
        graph.centroids
    ):
        plan = evaluate_beam(2 * plan.beam)
    return _tune_min_sublists(index, k, plan, ground_truth) if index.sublists else plan


def search(
    index: VectorIndex, queries: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    """Return the top ``k`` matches under ``plan`` for each query with the index's dimensionality."""
    return _merge_top_k(_search_cells(index, queries, k, plan), k)


def _exact_neighbours(index: VectorIndex, k: int) -> pa.Table:
    """Find each probe's neighbours and their ``lists`` by brute force; ``query_id`` is its row index."""
    probes = index.probes

    def search_batch(ids: pa.Array, embeddings: pa.Array, lists: pa.Array) -> dict:
        rows = pa.table({"vec_id": ids, "embedding": embeddings})
        all_indices = np.arange(len(probes)), np.arange(len(rows))
        probe, row, score = _top_k_pairs(probes, rows, [all_indices], k)
        neighbours = {"vec_id": ids.take(row), "lists": lists.take(row)}
        return {"query_id": probe, "score": score, **neighbours}

    candidates = frames.map_slices(
        index.rows, search_batch, f"{MATCHES_SCHEMA}, lists array<bigint>"
    )
    return _rank_matches(candidates, k).toArrow()


def _tune_min_sublists(
    index: VectorIndex, k: int, plan: SearchPlan, ground_truth: pa.Table
) -> SearchPlan:
    probes = index.rows.sparkSession.createDataFrame(index.probes)
    probe_ids = index.probes["vec_id"].take(ground_truth["query_id"])
    expected = set(zip(probe_ids.to_pylist(), ground_truth["vec_id"].to_pylist()))
    while True:
        retrieved = (
            search(index, probes, k, plan).select("query_id", "vec_id").collect()
        )
        recall = len(expected.intersection(map(tuple, retrieved))) / len(expected)
        if (
            recall >= plan.recall - RECALL_SLACK
            or plan.min_sublists >= index.sublists.most_parts
        ):
            return plan._replace(recall=recall)
        plan = plan._replace(min_sublists=2 * plan.min_sublists)


def _search_cells(
    index: VectorIndex, queries: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    """Return the top ``k`` matches per query and cell, as ``MATCHES_SCHEMA`` rows."""

    def make_selector(min_lists: int) -> ListSelector:
        return lambda graph, unit_vecs: graph.select(
            unit_vecs, plan.ratio, min_lists, plan.beam
        )

    def search_cell(cell_queries: pa.Table, cell_postings: pa.Table) -> pa.Table:
        query, row, score = _top_k_pairs(
            cell_queries,
            cell_postings,
            _iter_list_groups(cell_queries, cell_postings),
            k,
        )
        ids = cell_queries["vec_id"].take(query), cell_postings["vec_id"].take(row)
        return pa.table([*ids, score], names=["query_id", "vec_id", "score"])

    usable = _select_usable_vectors(queries).where(
        F.size("embedding") == index.dimensions
    )
    routed = checkpoint(
        _assign_lists(usable, index.graph, make_selector(_min_lists(k)))
    )
    if index.sublists:
        routed = checkpoint(
            index.sublists.refine(routed, make_selector(plan.min_sublists))
        )
    paged_queries, paged_postings = (
        _explode_by_page(rows, index.lists_per_page)
        for rows in (routed, index.postings)
    )
    cell_size = CELL_VALUES / index.dimensions
    grid = prepare_lookup(
        _count_page_splits(paged_queries, cell_size, "row").join(
            _count_page_splits(paged_postings, cell_size, "column"), "page"
        )
    )
    cells = _group_by_cell(paged_queries, grid, "row", "column").cogroup(
        _group_by_cell(paged_postings, grid, "column", "row")
    )
    return cells.applyInArrow(search_cell, MATCHES_SCHEMA)


def _assign_lists(
    rows: DataFrame, graph: Broadcast, selector: ListSelector
) -> DataFrame:
    def assign_batch(embeddings: pa.Array) -> dict:
        row_indices, list_ids = selector(
            CentroidGraph(*graph.value), unit_vectors(as_matrix(embeddings))
        )
        return {"lists": arrays.group_by_parent(list_ids, row_indices, len(embeddings))}

    return frames.with_batch_columns(
        rows, ["embedding"], assign_batch, "lists array<bigint>"
    )


def _select_usable_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    usable = vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return usable.select(col("vec_id").cast("bigint"), "embedding").distinct()


def _sample_rows(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Sample at most ``size`` of ``count`` rows in hash order, filtering before the sort."""
    row_hash = xxhash64("vec_id", "embedding")
    return (
        rows.where(pmod(row_hash, lit(count)) < size)
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )


def _min_lists(k: int) -> int:
    """Return the minimum number of lists to scan.

    Each list is the nearest list of some vector, so ``k + 1`` lists hold at least ``k`` vectors
    other than the query.
    """
    return max(MIN_LISTS_OPENED, k + 1)


def _explode_by_page(rows: DataFrame, lists_per_page: int) -> DataFrame:
    """Explode each row into one row per page it references, keeping only that page's ``lists``."""
    page_expr = f"list div {lists_per_page}"
    paged = rows.withColumn(
        "page", expr(f"explode(array_distinct(transform(lists, list -> {page_expr})))")
    )
    return paged.withColumn("lists", expr(f"filter(lists, list -> {page_expr} = page)"))


def _count_page_splits(rows: DataFrame, size: float, name: str) -> DataFrame:
    return rows.groupBy("page").agg(ceil(F.count("*") / size).alias(name))


def _group_by_cell(
    rows: DataFrame, grid: DataFrame, own: str, other: str
) -> GroupedData:
    """Group by grid cell, salting rows on the ``own`` axis and replicating them along ``other``."""
    salt = pmod(xxhash64("vec_id", "embedding"), col(own))
    salted = rows.join(grid, "page").withColumn(own, salt)
    replicated = salted.withColumn(other, explode(sequence(lit(0), col(other) - 1)))
    return replicated.toDF(*replicated.columns).groupBy("page", "row", "column")


def _iter_list_groups(
    queries: pa.Table, postings: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices and posting indices for each list present on both sides of a cell."""
    (query_lists, query_list_counts), (posting_lists, posting_list_counts) = (
        arrays.flatten_lists(table["lists"]) for table in (queries, postings)
    )
    query_indices = arrays.parent_indices(query_list_counts)
    posting_indices = arrays.parent_indices(posting_list_counts)
    for list_id in np.intersect1d(query_lists, posting_lists):
        yield query_indices[query_lists == list_id], posting_indices[
            posting_lists == list_id
        ]


def _top_k_pairs(
    queries: pa.Table,
    rows: pa.Table,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return query indices, row indices and scores for each query's top ``k`` across its groups."""
    ids = rows["vec_id"].to_numpy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_indices, row_indices in groups:
        for query_block, row_block in product(
            _split_into_blocks(query_indices, BLOCK_QUERIES),
            _split_into_blocks(row_indices, BLOCK_POSTINGS),
        ):
            query, row, score = _candidate_pairs(
                queries.take(query_block), rows.take(row_block), k
            )
            matches.append(
                _keep_top_k(query_block[query], row_block[row], score, ids, k)
            )
    return _keep_top_k(*map(np.concatenate, zip(*matches)), ids, k)


def _split_into_blocks(places: np.ndarray, size: int) -> list[np.ndarray]:
    return np.array_split(places, math.ceil(len(places) / size))


def _candidate_pairs(
    queries: pa.Table, rows: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return a superset of each query's top ``k`` pairs with exact scores, excluding its own id.

    Candidates are selected by matrix multiplication. Its rounding depends on row position, so
    scores are recomputed by summing in component order, which makes identical vectors tie exactly.
    """
    ids = rows["vec_id"].to_numpy()
    left, right = (
        rescale_vectors(as_matrix(side["embedding"])).T.copy()
        for side in (queries, rows)
    )
    left_norms, right_norms = (np.sqrt(sum(side * side)) for side in (left, right))
    approx_scores = (left / left_norms).T @ (right / right_norms)
    approx_scores[queries["vec_id"].to_numpy()[:, None] == ids] = -np.inf
    n_candidates = min(k + len(ids) - len(arrays.distinct(ids)), len(ids))
    cutoffs = (
        np.maximum(np.partition(approx_scores, -n_candidates)[:, -n_candidates], -2)
        - 1e-9
    )
    query, row = np.nonzero(approx_scores >= cutoffs[:, None])
    dot_products = sum(
        left_values[query] * right_values[row]
        for left_values, right_values in zip(left, right)
    )
    return query, row, dot_products / (left_norms[query] * right_norms[row])


def _keep_top_k(
    query: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Keep each query's top ``k`` pairs, deduplicating by id and breaking ties by the smaller id."""
    order = np.lexsort((ids[row], -score, query))
    pair_keys = query * len(row) + np.unique(ids[row], return_inverse=True)[1]
    order = order[np.sort(np.unique(pair_keys[order], return_index=True)[1])]
    top_k = order[arrays.concat_ranges(0, np.bincount(query[order])) < k]
    return query[top_k], row[top_k], score[top_k]


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _rank_matches(deduplicated, k).select("query_id", "rank", "vec_id", "score")
