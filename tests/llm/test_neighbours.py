"""Test the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from curvewright.llm import centroids, neighbours, queries
from curvewright.llm.centroids import CentroidGraph, unit_vectors
from tests.llm import corpus
from tests.support import make_df


def make_vectors_df(spark, rows):
    return make_df(spark, "vec_id bigint, embedding array<double>", rows)


def generate_clustered_vectors(count, num_clusters, cluster_std):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 16))
    return centres[rng.integers(num_clusters, size=count)] + rng.normal(
        0, cluster_std, (count, 16)
    )


def recall(results, points, query_ids, k=5):
    """Validate each row's score and rank, then return recall@k."""
    normalized, hits = unit_vectors(points), 0
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        rows, cosines = (
            sorted(row for row in results if row.query_id == query_id),
            normalized @ normalized[query_id],
        )
        cosines[query_id] = -math.inf
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose(
            [row.score for row in rows],
            [cosines[row.vec_id] for row in rows],
            atol=1e-12,
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-cosines)[:k]))
    return hits / len(results)


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    points = unit_vectors(
        np.vstack(
            [
                generate_clustered_vectors(3000, 1, 0.1),
                generate_clustered_vectors(1000, 30, 0.1),
            ]
        )
    )
    vector_ids, list_ids = CentroidGraph.fit(points, 64).assign(
        points, replicas=4, ratio=1.2
    )
    replica_counts = np.bincount(vector_ids)
    assert replica_counts.min() == 1 and 1 < replica_counts.max() <= 4
    assert np.bincount(list_ids).max() < 4 * len(list_ids) / 64


def test_graph_search_probes_lists_selected_by_full_centroid_scan():
    points = unit_vectors(generate_clustered_vectors(8000, 200, 0.5))
    graph = CentroidGraph.fit(points, 1000)
    probed = set(zip(*graph.select(points[:100], ratio=2, min_lists=4)))
    expected = set(
        zip(*np.nonzero(graph.needed_ratios(points[:100], min_lists=4) <= 2))
    )
    assert (
        len(probed & expected) >= 0.98 * len(expected) and len(probed) < 100 * 1000 / 10
    )


def generate_near_duplicate_vectors(num_clusters, num_originals):
    """Generate shuffled 64-d vectors in well-separated clusters, each with four near-duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 64))[
        rng.integers(num_clusters, size=num_originals)
    ]
    points = np.repeat(centres + rng.normal(0, 0.3, centres.shape), 5, axis=0)
    return rng.permutation(points + rng.normal(0, 0.05, points.shape))


def test_graph_search_finds_nearest_centroid_in_large_graph():
    points = unit_vectors(generate_near_duplicate_vectors(160, 6000))
    graph = CentroidGraph.fit(points, 6000)
    probed = set(zip(*graph.select(points[:300], ratio=1, min_lists=1)))
    nearest = enumerate((points[:300] @ graph.centroids.T).argmax(axis=1))
    assert (
        len(graph.centroids) > 5000 and len(probed.intersection(nearest)) >= 0.99 * 300
    )


def test_calibration_widens_beam_until_target_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BEAM_WIDTH", 8)
    monkeypatch.setattr(centroids, "LINKS_PER_LAYER", 1)
    points = generate_near_duplicate_vectors(150, 600)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    (index,) = neighbours.build_indexes(vectors_df, list_size=5)
    plan = neighbours.calibrate(index, k=5)
    results = neighbours.search(
        index, vectors_df.where("vec_id % 20 = 0"), 5, plan
    ).collect()
    assert plan.beam > 8 and plan.recall >= 0.975
    assert recall(results, points, range(0, 3000, 20)) >= 0.95


def test_posting_lists_stay_bounded_when_graph_size_is_capped(spark):
    points = generate_clustered_vectors(6000, 300, 0.4)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    (index,) = neighbours.build_indexes(
        vectors_df, list_size=16, max_lists=4, max_sample_values=16_000
    )
    list_sizes = (
        index.postings.select(explode("lists")).groupBy("col").count().collect()
    )
    assert (
        len(index.graph.value[0]) == 4
        and max(count for _, count in list_sizes) < 8 * 16
    )
    plan = neighbours.calibrate(index, k=5)
    results = neighbours.search(
        index, vectors_df.where("vec_id % 20 = 0"), 5, plan
    ).collect()
    assert recall(results, points, range(0, 6000, 20)) >= 0.95


@pytest.mark.parametrize("clusters, cell_postings", [(20, 2000), (3000, 25)])
def test_recall_on_clustered_and_unclustered_vectors_with_small_cells(
    spark, monkeypatch, clusters, cell_postings
):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 16 * cell_postings)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    points = generate_clustered_vectors(3000, clusters, 0.4)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    results = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    ).collect()
    assert recall(results, points, range(0, 3000, 20)) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_VALUES", 16 * 50)
    points = generate_clustered_vectors(900, 900, 0.4)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    results = sorted(
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.where("vec_id IN (6, 600)"), k=3
        ).collect()
    )
    assert [row.vec_id for row in results] == [0, 3, 9, 0, 3, 6]


def test_handles_edge_case_rows_column_collisions_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0]),
        (2, [0, 1]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1, 0])]
    )
    vectors_df = corpus.with_collision_columns(vectors_df).withColumn("score", lit("x"))
    results = sorted(
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.where("vec_id NOT IN (1, 2)")
        ).collect()
    )
    assert results == [(0, 1, 1, pytest.approx(0.5**0.5)), (0, 2, 2, 0)]


def test_queries_only_match_vectors_of_same_dimension(spark):
    vectors_df = make_vectors_df(
        spark, enumerate([[1, 0, 0], [1, 0], [0, 1], [2, 0], [3, 4, 0]])
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 2"), k=1
    )
    assert sorted(result_df.collect()) == [(0, 1, 4, 0.6), (1, 1, 3, 1.0)]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = neighbours.nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_job_meets_recall_target(spark, sample_dir):
    table = corpus.table(sample_dir, "embeddings").sort_by("vec_id")
    points = np.array(table["embedding"].to_pylist())
    results = queries.embedding_neighbours(spark, sample_dir).collect()
    assert recall(results, points, range(0, len(points), 50)) >= 0.95
