"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curvewright.llm import arrays, near_duplicates, queries
from curvewright.llm.minmax import Banding, shingle_sets, compute_signatures
from curvewright.llm.near_duplicates import (
    PART_SHINGLES,
    mark_near_duplicates,
    remove_near_duplicates,
)
from tests.llm import corpus
from tests.support import assert_same_rows


def brute_force_near_duplicates(texts, shingle_size, threshold_pct):
    tokenized = [text.encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[n : n + shingle_size])
            for n in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            pair_labels = labels[a], labels[b]
            labels = [
                min(pair_labels) if label in pair_labels else label for label in labels
            ]
    return [(n, len(shingles[n]), label, n == label) for n, label in enumerate(labels)]


def add_typos(words, rng, num_typos):
    typo_indices = set(rng.sample(range(len(words)), num_typos))
    return [
        f"typo{rng.random()}" if n in typo_indices else word
        for n, word in enumerate(words)
    ]


def generate_overlapping_sets(trials, shared, own):
    """Generate pairs of sets with ``shared`` common elements and ``own`` unique to each set."""
    values = arrays.splitmix64(np.arange(trials * (shared + 2 * own))).reshape(
        trials, -1
    )
    return (
        values[:, own:].ravel(),
        values[:, :-own].ravel(),
        np.full(trials, shared + own),
    )


def test_min_max_estimate_is_unbiased_with_lower_variance_than_minhash():
    left, right, sizes = generate_overlapping_sets(20_000, shared=2, own=1)
    matches = compute_signatures(left, sizes, 32) == compute_signatures(
        right, sizes, 32
    )
    min_max = matches[:, :32].mean(axis=1)
    minhash = matches[:, ::2].mean(axis=1)
    assert min_max.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max.var() < 0.8 * minhash.var()


def test_miss_rate_at_threshold_is_close_to_target():
    banding = Banding.for_threshold(0.8, miss_rate=0.01)
    left, right, sizes = generate_overlapping_sets(4000, shared=160, own=20)
    keys = [
        arrays.flatten_lists(banding.keys(side, sizes))[0] for side in (left, right)
    ]
    missed = (keys[0] != keys[1]).reshape(-1, banding.bands).all(axis=1)
    assert 0.002 < missed.mean() < 0.02


def test_short_texts_yield_one_shingle_and_normalization_is_ascii_only():
    texts = ["a b", "A\tB ", "a b c d", "a a a a a a", "é", "É", "a\u00a0b", " ", None]
    shingles, sizes = shingle_sets(pa.array(texts), 3)
    assert sizes.tolist() == [1, 1, 2, 1, 1, 1, 1, 0, 0]
    assert shingles[0] == shingles[1] and len(set(shingles)) == len(shingles) - 1


@pytest.mark.parametrize("part_shingles", [PART_SHINGLES, 4000])
def test_clusters_chains_and_near_misses_match_brute_force_across_tile_sizes(
    spark, part_shingles
):
    rng = random.Random(0)
    base = corpus.words(1, 100)
    chain = [corpus.words(2, 100)]
    for _ in range(40):
        chain.append(add_typos(chain[-1], rng, 2))
    cluster = [add_typos(base, rng, rng.randint(0, 4)) for _ in range(150)]
    near_misses = [
        add_typos(corpus.words(3, 100), rng, rng.choice([1, 2, 2, 2]))
        for _ in range(60)
    ]
    texts = [" ".join(words) for words in chain + cluster + near_misses]
    texts += [corpus.generate_text(n, 30) for n in range(4, 40)]
    rng.shuffle(texts)
    docs_df = corpus.make_documents_df(spark, texts)
    marked_df = mark_near_duplicates(docs_df, 3, 0.85, part_shingles=part_shingles)
    assert sorted(marked_df.collect()) == brute_force_near_duplicates(texts, 3, 85)


def test_templated_pages_below_threshold_are_pruned_before_comparison(
    spark, monkeypatch
):
    def spy_remaining_tiles(*args):
        tiles_df = original_remaining_tiles(*args)
        candidate_ids.update(row.doc_id for row in tiles_df.collect())
        return tiles_df

    candidate_ids = set()
    original_remaining_tiles = near_duplicates._remaining_tiles
    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    texts = [
        f"{corpus.generate_text(0, 340)} {corpus.generate_text(n, 45)}"
        for n in range(1, 301)
    ]
    texts += [f"{texts[n]} and more" for n in (7, 250)]
    marked_df = mark_near_duplicates(
        corpus.make_documents_df(spark, texts), 3, 0.85, part_shingles=700
    )
    assert sorted(marked_df.collect()) == brute_force_near_duplicates(texts, 3, 85)
    assert candidate_ids <= {7, 250, 300, 301}


def test_similarity_threshold_is_inclusive(spark):
    first = corpus.words(1, 22)
    second = corpus.words(2, 23)
    texts = [" ".join(words) for words in (first, first[:19], second, second[:19])]
    marked_df = mark_near_duplicates(corpus.make_documents_df(spark, texts), 3, 0.85)
    assert [row.component_id for row in sorted(marked_df.collect())] == [0, 0, 2, 3]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = corpus.make_edge_case_rows()
    duplicates = [
        (6, corpus.generate_text(1, 80)),
        (7, corpus.generate_text(4, 80).upper().replace("É", "é")),
        (8, rows[-1][1] + " end"),
    ]
    docs_df = corpus.with_collision_columns(
        corpus.make_documents_df(spark, rows + duplicates)
    )
    deduplicated = remove_near_duplicates(docs_df).collect()
    corpus.assert_collision_columns_preserved(deduplicated)
    assert corpus.to_multiset(deduplicated, "doc_id", "text") == Counter(
        {*rows[:-1], duplicates[0], duplicates[2]}
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(corpus.make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql("near_duplicate_groups", sample_dir, "documents")
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
