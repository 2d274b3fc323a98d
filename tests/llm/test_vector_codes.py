"""Test product quantization against a pure-Python integer implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as matrices
from pyspark.sql.functions import lit

from curvewright.llm import part_trie, queries, vector_codes
from curvewright.llm.part_trie import PartTrie
from tests.llm import corpus
from tests.support import make_arrow_table, make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def nearest(subvector, codebook):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, entry)) for entry in codebook
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_quantization(vectors, num_subvectors=16, num_entries=64):
    """Return the codebooks and each vector's (code, error). ``vectors`` must be sorted by ID."""
    subvector_dim = len(vectors[0]) // num_subvectors
    codebooks = []
    codes = []
    for start in range(0, num_subvectors * subvector_dim, subvector_dim):
        subvectors = [
            [math.floor(256 * x) for x in vector[start : start + subvector_dim]]
            for vector in vectors
        ]
        codebook = subvectors[:num_entries]
        for _ in range(2):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[nearest(subvector, codebook)[0]].append(subvector)
            codebook = [
                [sum(values) // len(cluster) for values in zip(*cluster)] or entry
                for entry, cluster in zip(codebook, clusters)
            ]
        codebooks.append(codebook)
        codes.append([nearest(subvector, codebook) for subvector in subvectors])
    by_vector = [list(zip(*assignments)) for assignments in zip(*codes)]
    return codebooks, [(bytes(entries), sum(errors)) for entries, errors in by_vector]


def fit_and_encode(vectors_df, **options):
    codebooks = vector_codes.fit_codebooks(vectors_df, **options)
    return codebooks, vector_codes.encode_vectors(vectors_df, codebooks)


@given(st.data(), st.integers(1, 5), st.integers(1, 4))
def test_trie_search_matches_codebook_scan(data, subvector_dim, nodes_per_step):
    subvectors, codebook = (
        data.draw(
            matrices(
                np.int64, (data.draw(sizes), subvector_dim), elements=st.integers(-2, 2)
            )
        )
        for sizes in (st.integers(1, 40), st.integers(1, 6))
    )
    trie = PartTrie(subvectors)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(part_trie, "NODES_PER_STEP", nodes_per_step)
        entries, distances = trie.nearest(codebook)
    expected = [
        nearest(subvector, codebook.tolist()) for subvector in subvectors.tolist()
    ]
    assert list(zip(entries[trie.leaf_of], distances[trie.leaf_of])) == expected
    for entry, (count, *sums) in enumerate(trie.totals(codebook)):
        cluster = subvectors[entries[trie.leaf_of] == entry]
        assert (count, sums) == (len(cluster), cluster.sum(axis=0).tolist())


def test_trie_has_one_node_per_distinct_prefix():
    subvectors = np.array([[1, 2, 3], [1, 2, 4], [0, 2, 3], [1, 2, 3], [1, 5, 3]])
    trie = PartTrie(subvectors)
    assert [level.tolist() for level in trie.values] == [
        [0, 1],
        [2, 2, 5],
        [3, 3, 4, 3],
    ]
    assert trie.weights.tolist() == [1, 2, 1, 1]


@pytest.mark.parametrize("partitions, trie_bytes", [(1, 1 << 20), (7, 500)])
def test_codes_match_brute_force_with_ties_and_skew_across_partitionings(
    spark, monkeypatch, partitions, trie_bytes
):
    monkeypatch.setattr(vector_codes, "TRIE_BYTES", trie_bytes)
    points = np.random.default_rng(0).integers(-4, 4, (300, 12)) / 100
    points[::3] = points[0]
    vectors_df = make_df(spark, SCHEMA, enumerate(points.tolist())).repartition(
        partitions
    )
    codebooks, encoded_df = fit_and_encode(vectors_df, parts=4, entries=8)
    expected_entries, expected_codes = brute_force_quantization(points.tolist(), 4, 8)
    assert codebooks.entries.tolist() == expected_entries
    assert [
        (row.code, row.error) for row in sorted(encoded_df.collect())
    ] == expected_codes


def test_reconstruction_error_matches_reported_error(spark):
    points = np.random.default_rng(1).normal(size=(50, 8))
    vectors_df = make_df(spark, SCHEMA, enumerate(points.tolist()))
    codebooks, encoded_df = fit_and_encode(vectors_df, parts=2, entries=4)
    for row in vector_codes.decode_vectors(encoded_df, codebooks).collect():
        residual = np.floor(256 * np.array(row.embedding)) - 256 * np.array(row.decoded)
        assert residual @ residual == row.error
    null_code_df = vector_codes.decode_vectors(
        make_df(spark, "code binary", [(None,)]), codebooks
    )
    assert null_code_df.collect() == [(None, [])]


def test_handles_edge_case_rows_and_column_collisions(spark):
    invalid_vectors = [None, [1, None], [1, math.nan], [-math.inf, 1]]
    valid_rows = [
        (0, [1, 2, 3]),
        (0, [1, 2, 3]),
        (1, []),
        (2, [-0.001]),
        (None, [1, 1, 1]),
    ]
    vectors_df = make_df(
        spark, SCHEMA, [*enumerate(invalid_vectors, start=-9), *reversed(valid_rows)]
    )
    vectors_df = corpus.with_collision_columns(vectors_df).withColumn("code", lit("x"))
    codebooks, encoded_df = fit_and_encode(vectors_df, parts=2, entries=3)
    expected_entries, expected_codes = brute_force_quantization(
        [(vector + [0] * 4)[:4] for _, vector in valid_rows], 2, 3
    )
    results = encoded_df.collect()
    assert codebooks.entries.tolist() == expected_entries
    expected = Counter(
        (vec_id, *code) for (vec_id, _), code in zip(valid_rows, expected_codes)
    )
    assert corpus.to_multiset(results, "vec_id", "code", "error") == expected
    corpus.assert_collision_columns_preserved(results)


@pytest.mark.parametrize("rows", [[], [(0, None)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    assert fit_and_encode(make_df(spark, SCHEMA, rows))[1].collect() == []


def test_rejects_values_too_large_for_exact_error_computation(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        fit_and_encode(make_df(spark, SCHEMA, [(0, [1e300])]))


def test_job_sums_errors_by_label_with_nulls_as_one_group(spark, sample_dir, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"], row["label"] or None)
        for row in corpus.table(sample_dir, "embeddings").sort_by("vec_id").to_pylist()
    ]
    pq.write_table(
        make_arrow_table(f"{SCHEMA}, label int", rows), tmp_path / "embeddings.parquet"
    )
    codebooks, codes = brute_force_quantization([vector for _, vector, _ in rows])
    codebooks_csv = ",".join(
        str(x) for codebook in codebooks for entry in codebook for x in entry
    )
    error_by_label = Counter()
    for (_, _, label), (_, error) in zip(rows, codes):
        error_by_label[label] += error
    assert sorted(queries.compressed_vectors(spark, str(tmp_path)).collect()) == [
        (
            vec_id,
            code.hex(),
            error,
            error_by_label[label],
            hashlib.sha256(codebooks_csv.encode()).hexdigest(),
        )
        for (vec_id, _, label), (code, error) in zip(rows, codes)
    ]
